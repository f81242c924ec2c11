"""Streaming loads: same result as the batch job, exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from stratum.operators import runlog as rl
from stratum.plans import jobs
from stratum.sources.warehouse import Warehouse
from stratum.streaming import jobs as sj


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(spark, sf001):
    """A folder where raw files land in two waves (a copy of the raw tables split in parts)."""
    root = tempfile.mkdtemp(prefix="landing-")
    for table in ("raw_transactions", "raw_customers", "raw_products", "etl_control_log"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(4, "id").write.parquet(f"{root}/parts/{table}")
    return root


def _land(spark, root, table, wave):
    """Move the files of one wave into the table's landing folder."""
    src = f"{root}/parts/{table}"
    dst = f"{root}/in/{table}.parquet"
    os.makedirs(dst, exist_ok=True)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    half = len(files) // 2
    for f in files[:half] if wave == 1 else files[half:]:
        os.link(f"{src}/{f}", f"{dst}/{f}")
    if wave == 1:
        for other in ("raw_customers", "raw_products"):
            if table != other:
                spark.read.parquet(f"{root}/parts/{other}").write.mode("overwrite").parquet(f"{root}/in/{other}.parquet")


def test_stage_stream_restart(spark, sf001, landing):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-stage-"))
    _land(spark, landing, "raw_transactions", 1)
    first = sj.stream_stage_transactions(spark, f"{landing}/in", warehouse=wh).count()
    _land(spark, landing, "raw_transactions", 2)
    result = sj.stream_stage_transactions(spark, f"{landing}/in", warehouse=wh)
    again = sj.stream_stage_transactions(spark, f"{landing}/in", warehouse=wh)
    batch = jobs.stage_transactions(spark, sf001)
    assert 0 < first < batch.count()
    assert _same(result, batch)
    assert _same(again, batch)


def test_cleanse_and_orphan_streams_match_batch(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-cleanse-"))
    assert _same(sj.stream_cleanse_transactions(spark, sf001, warehouse=wh), jobs.cleanse_transactions(spark, sf001))
    orphans = jobs.audit_orphan_customers(spark, sf001).unionByName(jobs.audit_orphan_products(spark, sf001))
    assert _same(sj.stream_orphan_audit(spark, sf001, warehouse=wh), orphans)


def test_daily_revenue_stream_restart(spark, sf001, landing):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-rev-"))
    _land(spark, landing, "raw_transactions", 1)
    sj.stream_daily_revenue(spark, f"{landing}/in", warehouse=wh)
    _land(spark, landing, "raw_transactions", 2)
    result = sj.stream_daily_revenue(spark, f"{landing}/in", warehouse=wh)
    assert _same(result, jobs.daily_revenue(spark, sf001))


def test_run_log_stream_restart(spark, sf001, landing):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-log-"))
    _land(spark, landing, "etl_control_log", 1)
    sj.stream_run_log(spark, f"{landing}/in", warehouse=wh)
    _land(spark, landing, "etl_control_log", 2)
    result = sj.stream_run_log(spark, f"{landing}/in", warehouse=wh)
    assert _same(result, rl.run_log(spark.read.parquet(f"{sf001}/etl_control_log.parquet")))


def test_cleanse_and_orphan_streams_restart(spark, sf001, landing):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-restart-"))
    source = f"{landing}/in"
    _land(spark, landing, "raw_transactions", 1)
    sj.stream_cleanse_transactions(spark, source, warehouse=wh)
    sj.stream_orphan_audit(spark, source, warehouse=wh)
    _land(spark, landing, "raw_transactions", 2)
    cleansed = sj.stream_cleanse_transactions(spark, source, warehouse=wh)
    sj.stream_orphan_audit(spark, source, warehouse=wh)
    orphans = sj.stream_orphan_audit(spark, source, warehouse=wh)
    assert _same(cleansed, jobs.cleanse_transactions(spark, sf001))
    expected = jobs.audit_orphan_customers(spark, sf001).unionByName(jobs.audit_orphan_products(spark, sf001))
    assert _same(orphans, expected)


def test_batch_and_stream_share_a_table(spark, sf001, landing):
    """Appended batches join what a batch load wrote; a later full load replaces both."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-shared-"))
    staged = jobs.stage_transactions(spark, sf001)
    loaded = wh.refresh(staged.where("id % 2 = 0"), "staging_transactions").count()
    _land(spark, landing, "raw_transactions", 1)
    both = sj.stream_stage_transactions(spark, f"{landing}/in", warehouse=wh).count()
    assert both > loaded and wh.read("staging_transactions").count() == both
    total = wh.refresh(staged, "staging_transactions").count()
    _land(spark, landing, "raw_transactions", 2)
    after = sj.stream_stage_transactions(spark, f"{landing}/in", warehouse=wh).count()
    assert after == total + (staged.count() - (both - loaded))


def test_restart_keeps_the_warehouse_dimensions(spark, sf001, landing):
    """A stream never touches the warehouse's dimensions, even if customers changed meanwhile."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stream-dims-"))
    before = wh.refresh(jobs.dim_customer(spark, sf001), "dim_customer").collect()
    _land(spark, landing, "raw_transactions", 1)
    first = sj.stream_daily_revenue(spark, f"{landing}/in", warehouse=wh).count()
    changed = spark.read.parquet(f"{sf001}/raw_customers.parquet").where("id > 3")
    changed.write.mode("overwrite").parquet(f"{landing}/in/raw_customers.parquet")
    _land(spark, landing, "raw_transactions", 2)
    assert sj.stream_daily_revenue(spark, f"{landing}/in", warehouse=wh).count() >= first
    assert wh.read("dim_customer").collect() == before
