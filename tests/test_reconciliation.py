"""The monthly split of the sales fact's revenue, against a row-by-row classification."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stratum.functions.repair import AMOUNT_MAX, MONEY_MAX, QUANTITY_MAX
from stratum.operators import star
from stratum.operators.reconciliation import CLASSES, revenue_reconciliation
from stratum.plans import jobs
from tests.conftest import data_dir
from tests.helpers import AS_OF, golden_raw, raw_frame


def _reason(staged, ods):
    """Class of a transaction's latest row."""
    quantity, price = staged.quantity or "", staged.unit_price or ""
    count = int(quantity) if re.fullmatch("[0-9]+", quantity) else 0
    cents = Decimal(price) if re.fullmatch(r"[0-9]+\.?[0-9]*", price) else Decimal(0)
    cents = cents.quantize(Decimal("0.01"), ROUND_HALF_UP)
    if count > QUANTITY_MAX or cents > MONEY_MAX or ods.quantity * ods.unit_price > AMOUNT_MAX:
        return "capped"
    return "confirmed" if count and cents else "defaulted"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_fact_row_has_one_class(spark, scale):
    folder = data_dir(scale)
    staged = {r.id: r for r in jobs.stage_transactions(spark, folder).collect()}
    ods = {r.id: r for r in jobs.cleanse_transactions(spark, folder).collect()}
    latest = {r.id for r in jobs.deduplicated_sales(spark, folder).select("id").collect()}
    customers, products = jobs.dim_customer(spark, folder), jobs.dim_product(spark, folder)
    want, seen = defaultdict(lambda: defaultdict(Decimal)), set()
    for r in star.fact_rows(jobs.cleanse_transactions(spark, folder), customers, products).collect():
        if r.id in seen:
            name = "repeated_keys"
        else:
            name = _reason(staged[r.id], ods[r.id]) if r.id in latest else "superseded"
        seen.add(r.id)
        want[r.transaction_date and r.transaction_date.replace(day=1)][name] += r.amount
    got = {r.month: r for r in jobs.revenue_reconciliation(spark, folder).collect()}
    assert got.keys() == want.keys()
    for month, row in got.items():
        assert {name: row[name] for name in CLASSES} == {name: want[month][name] for name in CLASSES}
        assert row.revenue == sum(want[month].values())


def test_capped_and_repeated_sales(spark):
    # Made-up sales: one beyond every cap, one with a usable value equal to the default, one sent twice.
    sales = [
        ("T1", "C1", "P1", "99999999999", "99999999999999", "2024-02-03"),
        ("T2", "C1", "P1", "1", "10.00", "2024-02-04"),
        ("T3", "C1", "P1", "2", "3.00", "2024-02-04"),
        ("t3", "C1", "P1", "x", "3.00", "2024-03-04"),
    ]
    raw = golden_raw(spark) | {"transactions": raw_frame(spark, "transactions", sales)}
    staged = jobs.st.stage_all(raw, AS_OF)
    ods = jobs.cl.cleanse_all(staged, AS_OF)
    twice = ods["customers"].unionByName(ods["customers"])
    for bound in (0, 1000):
        rows = revenue_reconciliation(staged["transactions"], twice, ods["products"], AS_OF, bound).collect()
        february, march = sorted(rows, key=lambda r: r.month)
        cap = AMOUNT_MAX
        assert tuple(february)[1:] == (2 * (cap + 16), cap + 16, Decimal(6), cap, 0, Decimal(10))
        assert tuple(march)[1:] == (6, 3, 0, 0, 3, 0)


def test_no_sales_no_months(spark):
    raw = {name: df.limit(0) for name, df in golden_raw(spark).items()}
    staged = jobs.st.stage_all(raw, AS_OF)
    ods = jobs.cl.cleanse_all(staged, AS_OF)
    assert revenue_reconciliation(staged["transactions"], ods["customers"], ods["products"], AS_OF).count() == 0
