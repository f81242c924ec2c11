"""Physical-plan checks: pushed filters, pruned columns, no Python, no pair explosion."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans.ranking import equal_ranges, number_rows, with_equal_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_key_filter_and_prunes(spark, sf001):
    plan = _plan(jobs.stage_suppliers(spark, sf001).select("supplier_id"))
    assert "PushedFilters: [IsNotNull(supplier_id), Not(EqualTo(supplier_id,))]" in plan
    assert "ReadSchema: struct<id:bigint,supplier_id:string>" in plan


def test_no_python_or_nested_loop_anywhere(spark, sf001):
    for job in (
        jobs.audit_findings,
        jobs.audit_summary,
        jobs.daily_revenue,
        jobs.revenue_by_state,
        jobs.product_popularity,
        jobs.worst_records,
        jobs.run_log,
        jobs.duplicate_business_keys,
    ):
        plan = _plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
                    "CartesianProduct"):
            assert bad not in plan, (job.__name__, bad)


def test_fact_lookups_are_broadcast_when_dimensions_are_small(spark, sf001):
    plan = _plan(jobs._report_inputs(spark, sf001, jobs.DEFAULT_AS_OF)[0])
    assert plan.count("BroadcastHashJoin") >= 2


def test_numbering_searches_ranges_once_and_compiled(spark):
    ids = spark.createDataFrame([(i * i,) for i in range(2000)] + [(None,), (5,), (5,)], "id long")
    plan = number_rows(ids, ["id"], "k", max_buckets=64)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in plan and "Filter" not in plan
    for n in (1, 2, 7, 64):
        both = with_equal_range(ids, F.col("id"), "r", n).withColumn("same", equal_ranges(ids, F.col("id"), n))
        assert both.where("r is null or r != same").count() == 0
