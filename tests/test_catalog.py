"""A published warehouse, read by name from another session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans.pipeline import Pipeline
from stratum.sources import catalog
from stratum.sources.raw import read_raw_tables
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_another_session_reads_everything_by_name(spark, sf0001):
    wh = Warehouse.in_shared_folder(spark)
    sizes = {(r.database_name, r.object_name): r for r in jobs.publish_sql_catalog(spark, sf0001, warehouse=wh, prefix="t_").collect()}
    assert len(sizes) == 24 and sum(r.kind == "VIEW" for r in sizes.values()) == 3
    assert sizes["staging_db", "etl_control_log"].row_count == 5
    other = spark.newSession()
    for (database, name), r in sizes.items():
        rows = other.table(f"t_{database}.{name}")
        stored = read_raw_tables(spark, sf0001)[name[4:]] if database == "source_db" else wh.read(name) if r.kind == "TABLE" else None
        if stored is not None:
            assert _sorted(rows.select(*stored.columns)) == _sorted(stored), name
            assert name == "etl_control_log" or r.row_count == stored.count()
    reports = {"vw_dq_issues_by_type": jobs.issues_by_type, "vw_dq_trend": jobs.quality_trend, "vw_dq_latest_summary": jobs.latest_summary}
    for view, report in reports.items():
        expected = report(spark, None, warehouse=wh)
        assert _sorted(other.table(f"t_staging_db.{view}").select(*expected.columns)) == _sorted(expected)

    # A later load shows in the views without their being created again.
    later = Pipeline(wh, AS_OF + timedelta(days=1))
    later.run(read_raw_tables(spark, sf0001))
    trend = spark.newSession().table("t_staging_db.vw_dq_trend")
    assert {r.audit_run_id for r in trend.select("audit_run_id").distinct().collect()} == {"20240305140709", later.run_id}
    assert trend.where(F.col("audit_run_id") == later.run_id).count() == 4


def test_publishing_again_changes_nothing(spark, sf0001):
    wh = Warehouse.in_shared_folder(spark)
    wh.init_layers()
    first = catalog.publish(wh, sf0001, "again_")
    assert catalog.publish(wh, sf0001, "again_") == first
    assert spark.table("again_dwh_db.fact_sales").count() == 0
