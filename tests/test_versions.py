"""Versions, column profiles and incremental loads against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.plans import jobs
from stratum.plans.pipeline import Pipeline
from stratum.sources.raw import read_raw, read_raw_tables
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF, golden_raw

EARLIEST = datetime(1, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def _arrived(spark, folder, entity, ods):
    """Cleansed rows with their arrival time, ordered by it."""
    times = read_raw(spark, folder, entity).select("id", "created_timestamp")
    return sorted(ods.join(times, "id").collect(), key=lambda r: (r.created_timestamp or EARLIEST, r.id))


def test_customer_history(spark, folder):
    want = set()
    per_customer = defaultdict(list)
    for r in _arrived(spark, folder, "customers", jobs.cleanse_customers(spark, folder)):
        age = int(r.age) if r.age.strip().isdigit() else None
        per_customer[r.customer_id.lower()].append(
            ((r.first_name, r.last_name, age, r.gender, r.city, r.state), r.created_timestamp)
        )
    for ref, rows in per_customer.items():
        runs = [(values, next(run)[1]) for values, run in groupby(rows, key=lambda x: x[0])]
        for i, (values, start) in enumerate(runs):
            last = i + 1 == len(runs)
            want.add((ref, i + 1, *values, start, None if last else runs[i + 1][1], last))
    got = jobs.customer_history(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_deduplicated_sales(spark, folder):
    dates = {r.id: r.d for r in jobs.cleanse_transactions(spark, folder).select(
        "id", jobs.versions.parse_sale_date("transaction_date").alias("d")).collect()}
    customers = {r[0].lower() for r in jobs.cleanse_customers(spark, folder).select("customer_id").collect()}
    products = {r[0].lower() for r in jobs.cleanse_products(spark, folder).select("product_id").collect()}
    per_sale = defaultdict(list)
    for r in _arrived(spark, folder, "transactions", jobs.cleanse_transactions(spark, folder)):
        stated = (r.customer_id.lower(), r.product_id.lower(), int(r.quantity), r.unit_price, dates[r.id])
        per_sale[r.transaction_id.lower()].append((r.id, stated))
    want = {
        (ref, rows[-1][0], *rows[-1][1], rows[-1][1][0] in customers, rows[-1][1][1] in products,
         len(rows), len({s for _, s in rows}) > 1)
        for ref, rows in per_sale.items()
    }
    got = jobs.deduplicated_sales(spark, folder)
    assert got.where("not amount <=> least(quantity * unit_price, 999999999999.99)").isEmpty()
    got = got.drop("amount").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_column_profile(spark, folder):
    want = set()
    for name, df in read_raw_tables(spark, folder).items():
        rows = df.collect()
        for column in ENTITIES[name].business_columns:
            values = [r[column] for r in rows if r[column] is not None]
            blank = [v for v in values if not v.strip(" ")]
            padded = [v for v in values if v.strip(" ") and v != v.strip(" ")]
            top = min(Counter(values).items(), key=lambda x: (-x[1], x[0])) if values else (None, 0)
            sizes = [len(v) for v in values] or [None]
            want.add((f"raw_{name}", column, len(rows), len(rows) - len(values), len(blank), len(padded),
                      len(set(values)), min(sizes), max(sizes), *top))
    got = jobs.profile_raw_tables(spark, folder)
    assert {tuple(r) for r in got.collect()} == want


def test_profile_lists_columns_of_empty_tables(spark):
    empty = {name: df.where("false") for name, df in golden_raw(spark).items()}
    rows = jobs.profile.profile_columns(empty).collect()
    assert len(rows) == 25
    assert all(r.rows == r.distinct_values == r.top_count == 0 and r.top_value is None for r in rows)


def test_extended_warehouse_equals_a_full_load(spark):
    # Made-up split: the second customer and product arrive after the first load.
    raw = golden_raw(spark)
    full, grown = Warehouse.in_shared_folder(spark), Warehouse.in_shared_folder(spark)
    Pipeline(full, AS_OF).run(raw)
    Pipeline(grown, AS_OF - timedelta(days=1)).run({n: df.where("id <> 2") for n, df in raw.items()})
    for _ in range(2):  # the second time changes nothing
        Pipeline(grown, AS_OF).extend({n: df.where("id = 2") for n, df in raw.items()})
        for table in ("staging_customers", "ods_transactions", "dim_customer", "fact_sales", "dm_hr_suppliers"):
            times = ("load_timestamp", "processed_timestamp")
            assert sorted(map(str, full.read(table).drop(*times).collect())) == sorted(
                map(str, grown.read(table).drop(*times).collect())
            )
    assert grown.read("data_quality_summary").select("audit_run_id").distinct().count() == 2
    run_id = Pipeline(grown, AS_OF).run_id
    issues = jobs.issues_by_type(spark, None, warehouse=grown).where(F.col("audit_run_id") == run_id)
    assert sorted(issues.collect()) == sorted(jobs.issues_by_type(spark, None, warehouse=full).collect())


def _findings(rows):
    return Counter(tuple(r) for r in rows.drop("id").collect())


def _files(wh, table):
    fs, path = wh._fs(wh.path(table))
    return {f.getPath().getName(): f.getModificationTime() for f in fs.listStatus(path) if f.isFile()}


def test_added_rows_are_audited_like_a_full_load(spark, folder):
    raw = read_raw_tables(spark, folder)
    wh = Warehouse.in_shared_folder(spark)
    Pipeline(wh, jobs.EARLIER_LOAD).run({n: df.where("id % 3 > 0") for n, df in raw.items()})
    staged = _files(wh, "staging_transactions")
    assert Pipeline(wh, jobs.LOG_AS_OF).covering_run() == "20240601000000"
    sizes = jobs.incremental_load(spark, folder, warehouse=wh).collect()
    assert _files(wh, "staging_transactions") == staged  # earlier rows are not staged again
    run = Pipeline(wh, jobs.LOG_AS_OF)
    assert _findings(run.findings()) == _findings(jobs.audit_findings(spark, folder, as_of=jobs.LOG_AS_OF))
    after = {r.table_name: r.rows_after for r in sizes}
    for entity in ENTITIES.values():
        assert after[entity.staging_table] == getattr(jobs, entity.staging_table.replace("staging", "stage"))(spark, folder).count()
    assert run.covering_run() is None  # a repeated run audits everything again
    again = jobs.incremental_load(spark, folder, warehouse=wh).collect()
    assert {r.table_name: r.rows_after for r in again} == after == {r.table_name: r.rows_before for r in again}


def test_untouched_keys_keep_their_findings(spark):
    # Made-up findings: one of a customer that new rows repeat, one of a customer they leave alone.
    raw = golden_raw(spark)
    wh = Warehouse.in_shared_folder(spark)
    first = Pipeline(wh, AS_OF - timedelta(days=1))
    first.run({n: df.where("id <> 2") if n == "customers" else df for n, df in raw.items()})
    note = {"table_name": F.lit("customers"), "field_name": F.lit("note"), "issue_type": F.lit("Standardized")}
    made_up = first.findings().limit(1).withColumns(note)
    added = [made_up.withColumn("record_id", F.lit(key)) for key in ("C1", "C2")]
    kept = first.findings().unionByName(added[0]).unionByName(added[1]).collect()
    wh.replace_run(spark.createDataFrame(kept, first.findings().schema), "data_quality_audit", first.run_id)
    second = Pipeline(wh, AS_OF)
    second.extend({n: df.where("id = 2") if n == "customers" else df.limit(0) for n, df in raw.items()})
    notes = second.findings().where("field_name = 'note'").collect()
    assert [(r.record_id, r.audit_run_id) for r in notes] == [("C1", second.run_id)]


def test_point_in_time_sales(spark, folder):
    versions = defaultdict(list)
    for r in sorted(jobs.customer_history(spark, folder).collect(), key=lambda r: r.version):
        versions[r.customer_ref].append(r)
    want = set()
    for s in jobs.deduplicated_sales(spark, folder).collect():
        day = s.transaction_date
        held = [v for v in versions[s.customer_ref] if day and (v.valid_from or EARLIEST).date() <= day]
        v = held[-1] if held else next(iter(versions[s.customer_ref]), None)
        values = (v.version, v.age, v.gender, v.city, v.state, bool(held)) if v else (None,) * 6
        want.add((s.transaction_ref, s.customer_ref, day, s.amount, *values))
    got = jobs.point_in_time_sales(spark, folder)
    assert got.columns[4:] == ["version", "age", "gender", "city", "state", "in_period"]
    rows = got.collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_point_in_time_sales_joined_by_shuffle(spark, folder):
    sales, history = jobs.deduplicated_sales(spark, folder), jobs.customer_history(spark, folder)
    got = jobs.versions.point_in_time_sales(sales, history, max_broadcast_rows=0)
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.point_in_time_sales(spark, folder).collect()))
