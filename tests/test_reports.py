"""Reports checked against brute force on small hand-built rows."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stratum.operators import reports as rp
from stratum.operators import runlog as rl
from stratum.plans import jobs
from stratum.sources.raw import read_raw
from stratum.sources.schemas import ETL_CONTROL_LOG, raw_schema
from stratum.entities import TRANSACTIONS
from stratum.sources.warehouse import Warehouse

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_late_arrivals_brute_force(spark):
    # Made-up arrival times: ids in storage order, some arriving earlier than rows stored before them.
    offsets = [0, 5, 3, 10, None, 9, 20, 1, 30, 29]
    rows = [
        (i + 1, "T", "C", "P", "1", "1.00", "2024-01-01", None if o is None else T0 + timedelta(hours=o))
        for i, o in enumerate(offsets)
    ]
    df = spark.createDataFrame(rows, raw_schema(TRANSACTIONS))
    got = {r.arrival_date: (r.rows, r.late_rows, r.max_delay_seconds) for r in rp.late_arrivals(df).collect()}
    want = {}
    prior = None
    for o in offsets:
        if o is not None:
            ts = T0 + timedelta(hours=o)
            day = ts.date()
            delay = (prior - ts).total_seconds() if prior is not None and prior > ts else 0
            n, late, mx = want.get(day, (0, 0, None))
            want[day] = (n + 1, late + (delay > 0), max(mx or 0, int(delay)) if delay > 0 else mx)
            prior = ts if prior is None or ts > prior else prior
    assert got == want


def test_run_log_fold(spark):
    s1 = T0
    s2 = T0 + timedelta(hours=1)
    events = [
        (1, "A", "RUNNING", s1, None, None, None, s1),
        (2, "A", "COMPLETED", s1, s1 + timedelta(minutes=5), 10, None, s1),
        (3, "A", "COMPLETED", s1, s1 + timedelta(minutes=5), 10, None, s1),
        (4, "A", "FAILED", s1, s1 + timedelta(minutes=6), None, "bb", s1),
        (5, "A", "FAILED", s1, s1 + timedelta(minutes=7), 12, "aa", s1),
        (6, "B", "RUNNING", s2, None, None, None, s2),
        (7, None, "RUNNING", s2, None, None, None, s2),
        (8, "C", "RUNNING", None, None, None, None, s2),
    ]
    df = spark.createDataFrame(events, ETL_CONTROL_LOG)
    got = {r.process_name: r for r in rl.run_log(df).collect()}
    assert set(got) == {"A", "B"}
    a = got["A"]
    assert (a.status, a.records_processed, a.error_message, a.events) == ("FAILED", 12, "aa", 5)
    assert a.end_time == (s1 + timedelta(minutes=7)).replace(tzinfo=None)
    assert (got["B"].status, got["B"].end_time, got["B"].events) == ("RUNNING", None, 1)
    stalled = rl.stalled_executions(df, s2 + timedelta(hours=2, minutes=59)).collect()
    assert [(r.process_name, r.hours_open) for r in stalled] == [("B", 2)]


def test_customer_segmentation_invariants(spark, sf001):
    seg = jobs.customer_segmentation(spark, sf001).cache()
    fact, dc, _ = jobs._report_inputs(spark, sf001, jobs.DEFAULT_AS_OF)
    assert seg.count() == dc.count()
    assert seg.agg(F.sum("sales")).first()[0] == fact.where("customer_key IS NOT NULL").count()
    assert seg.where("(sales = 0) != (segment = 'DORMANT')").count() == 0
    assert seg.where("value_tier = 'TOP' AND segment NOT IN ('CHAMPION', 'LOYAL')").count() == 0
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {
        "CHAMPION", "LOYAL", "REGULAR", "OCCASIONAL", "DORMANT"
    }


def test_strict_widths_fail_the_load(spark, sf001, tmp_path):
    overwide = jobs.quarantine_overwide_raw(spark, sf001)
    assert overwide.count() > 0
    with pytest.raises(Exception):
        jobs.quarantine_overwide_raw(spark, sf001, strict=True)
    with pytest.raises(Exception):
        read_raw(spark, sf001, "customers", strict=True).collect()


def test_latest_summary_keeps_ties(spark):
    # Made-up summaries: two runs of one entity share the latest time.
    rows = [("1", "staging_a", T0), ("2", "staging_a", T0 + timedelta(hours=1)), ("3", "staging_a", T0 + timedelta(hours=1)), ("1", "staging_b", T0)]
    summaries = spark.createDataFrame(rows, "audit_run_id string, table_name string, audit_timestamp timestamp")
    got = {(r.table_name, r.audit_run_id) for r in rp.latest_summary(summaries).collect()}
    assert got == {("staging_a", "2"), ("staging_a", "3"), ("staging_b", "1")}


def test_supplier_quality_counts_each_supplier_once(spark):
    # Made-up cleansed suppliers; S1 was sent twice and has two cities.
    rows = [
        ("S1", "Ann", "a@b.example", "GOA"),
        ("s1", "Ann", "a@b.example", "GOA"),
        ("S1", "UNKNOWN", "a at b", "PUNE"),
        ("S2", "Bo", "unknown@company.com", "GOA"),
    ]
    suppliers = spark.createDataFrame(rows, "supplier_id string, supplier_name string, email string, city string")
    got = {tuple(r) for r in rp.supplier_quality(suppliers).collect()}
    assert got == {("GOA", 2, 0, 1, 0), ("PUNE", 1, 1, 0, 1)}


def test_field_issue_rates_list_clean_fields(spark):
    # Made-up findings: run 2 is clean but has a summary, run 3 has none.
    found = [("1", "customers", "age", "C1"), ("1", "customers", "age", "c1"), ("1", "customers", "city", None), ("3", "customers", "age", "")]
    findings = spark.createDataFrame(found, "audit_run_id string, table_name string, field_name string, record_id string")
    totals = [(1, "1", "staging_customers", 8), (2, "1", "staging_customers", 4), (3, "2", "staging_customers", 0)]
    summaries = spark.createDataFrame(totals, "id long, audit_run_id string, table_name string, total_records long")
    got = {(r[0], *r[2:]) for r in rp.field_issue_rates(findings, summaries).collect()}
    assert got == {
        ("1", "age", 1, 4, 0.25), ("1", "city", 0, 4, 0.0), ("2", "age", 0, 0, None),
        ("2", "city", 0, 0, None), ("3", "age", 1, None, None), ("3", "city", 0, None, None),
    }


def test_quarantine_keeps_the_value(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="quarantine-"))
    places = jobs.quarantine_overwide_raw(spark, sf001, warehouse=wh)
    stored = wh.read("quarantine_raw_values")
    assert "value" not in places.columns and places.count() == stored.count() > 0
    assert stored.where(F.char_length("value") != F.col("value_length")).count() == 0


@pytest.mark.parametrize("runs", [1, 7, 30])
def test_flagged_records_over_runs_are_close(spark, sf001, runs):
    wh = Warehouse.in_shared_folder(spark)
    findings = spark.read.parquet(f"{sf001}/data_quality_audit.parquet")
    got = rp.flagged_over_runs(wh.refresh(rp.flagged_by_run(findings), "flagged_records_by_run"), runs).collect()
    seen = defaultdict(lambda: defaultdict(list))
    for r in findings.collect():
        if None not in (r.audit_run_id, r.table_name, r.record_id):
            seen[r.table_name][r.audit_run_id].append(r.record_id.lower())
    want = {}
    for table, by_run in seen.items():
        ids = sorted(by_run)
        for i, run in enumerate(ids):
            found = [by_run[x] for x in ids[max(0, i + 1 - runs) : i + 1]]
            want[table, run] = (len(found), sum(map(len, found)), len(set().union(*found)))
    assert len(got) == len(want)
    for r in got:
        n_runs, n_findings, records = want[r.table_name, r.audit_run_id]
        assert (r.runs, r.findings) == (n_runs, n_findings)
        assert abs(r.flagged_records - records) <= -(-records // 20)
    # The stored results alone answer for another range.
    other = rp.flagged_over_runs(wh.read("flagged_records_by_run"), runs + 3)
    assert other.agg(F.max("runs")).first()[0] == min(runs + 3, max(len(by_run) for by_run in seen.values()))
