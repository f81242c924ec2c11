"""Sales without a customer in time, on streams that arrive in several waves."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from stratum.entities import CUSTOMERS, TRANSACTIONS
from stratum.plans import jobs
from stratum.sources.raw import read_raw
from stratum.sources.schemas import raw_schema
from stratum.sources.warehouse import Warehouse
from stratum.streaming.jobs import stream_late_customers
from stratum.streaming.late_customers import TABLE, WaitingSales
from tests.conftest import data_dir

START = datetime(2024, 3, 1)
PATIENCE = timedelta(hours=72)


def _expected(spark, folder):
    known = {}
    times = read_raw(spark, folder, "customers").select("id", "created_timestamp")
    for r in jobs.cleanse_customers(spark, folder).join(times, "id").collect():
        key = r.customer_id.strip(" ").lower()
        known[key] = min(known.get(key, datetime.max), r.created_timestamp or datetime.min)
    late = set()
    for r in jobs.stage_transactions(spark, folder).collect():
        deadline = r.created_timestamp + PATIENCE if r.created_timestamp else datetime.max
        first = known.get((r.customer_id or "").strip(" ").lower())
        if first is None or first > deadline:
            late.add((r.id, r.transaction_id, r.customer_id, r.created_timestamp))
    return late


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_a_search_over_whole_tables(spark, scale):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="late-whole-"))
    for _ in range(2):  # the second time finds nothing new
        rows = stream_late_customers(spark, data_dir(scale), warehouse=wh).collect()
        want = _expected(spark, data_dir(scale))
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_restarts_in_order_of_arrival(spark, sf0001):
    """Four waves by creation time: sales are decided on the way, and once each."""
    root = tempfile.mkdtemp(prefix="late-waves-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="late-restart-"))
    cuts = [datetime(2024, month, 1) for month in (1, 2, 4, 6)] + [datetime(2025, 1, 1)]
    for wave, (start, end) in enumerate(zip(cuts, cuts[1:])):
        for table in ("raw_transactions", "raw_customers"):
            rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
            inside = f"created_timestamp >= '{start}' and created_timestamp < '{end}'"
            rows = rows.where(f"({inside})" if wave else f"({inside}) or created_timestamp is null")
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        result = stream_late_customers(spark, root, warehouse=wh)
    decided = wh.read(TABLE)
    assert 0 < decided.where("customer_id <> ''").count() < result.count()
    want = _expected(spark, sf0001)
    rows = result.collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def _land(spark, root, wave, sales, customers):
    """Made-up rows of (id, customer, hours after START); None is a row without a creation time."""
    for entity, rows in ((TRANSACTIONS, sales), (CUSTOMERS, customers)):
        schema = raw_schema(entity)
        values = []
        for i, customer, hours in rows:
            at = None if hours is None else START + timedelta(hours=hours)
            named = {"id": i, "customer_id": customer, "transaction_id": f"T{i}", "created_timestamp": at}
            values.append(tuple(named.get(f.name) for f in schema))
        place = f"{root}/{entity.raw_table}.parquet"
        os.makedirs(place, exist_ok=True)
        if values:
            spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(place)


def test_customer_in_time_prevents_the_finding(spark):
    root = tempfile.mkdtemp(prefix="late-made-up-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="late-in-time-"))

    def late():
        return {r.id for r in stream_late_customers(spark, root, warehouse=wh).collect()}

    _land(spark, root, 1, [(1, "A", 0), (2, " b ", 0), (3, "", 0), (4, "D", None), (5, "E", 0)], [(1, "e", -9000)])
    assert late() == {1, 2, 3, 4}  # nobody came for them so far
    _land(spark, root, 2, [(6, "A", 1)], [(2, "a", 73), (3, "B", 72)])
    assert late() == {1, 3, 4}  # 72 hours are in time, 73 are not; sale 6 waited for 72
    _land(spark, root, 3, [], [(4, "Z", 400), (5, "d", 399)])
    assert late() == {1, 3}
    assert {r.id for r in wh.read(TABLE).collect()} == {1, 3}
    _land(spark, root, 4, [(7, "A", 401)], [(6, "A", 500)])
    assert late() == {1, 3}


def test_repeated_batch_and_large_customer_table(spark):
    """A batch that is repeated after a stop leaves the same state; beyond the bound, joins shuffle."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="late-repeat-"))
    waiting = WaitingSales(wh, "repeat", timedelta(0), max_broadcast_rows=0)
    hour = 3_600_000_000
    columns = "id long, transaction_id string, customer_id string, created_timestamp timestamp, key string, deadline long"
    batches = [
        [(1, "T1", "A", START, "a", hour), (2, "T2", "B", START, "b", hour)],
        [(3, None, "B", datetime(1970, 1, 1, 1), "b", None), (4, None, "C", datetime(1970, 1, 1, 2), "c", None)],
    ]
    for number in (0, 0, 1, 1):
        waiting.advance(spark.createDataFrame(batches[number], columns), number)
    assert [r.id for r in wh.read(TABLE).collect()] == [1] == [r.id for r in waiting.late_sales().collect()]
