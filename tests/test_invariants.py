"""Properties that hold on the generated tables."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.operators import audit as au
from stratum.operators import cleanse as cl
from stratum.operators import staging as st
from stratum.plans import jobs
from stratum.plans.joins import heavy_pairs, hot_keys, salted_join
from stratum.plans.pipeline import Pipeline
from stratum.plans.ranking import equal_ranges, max_before, number_rows, top_k
from stratum.sources.raw import read_raw_tables
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF, RUN_ID


def _inputs(spark, source_dir):
    staged = st.stage_all(read_raw_tables(spark, source_dir), AS_OF)
    return staged, cl.cleanse_all(staged, AS_OF)


def test_fused_audit_equals_union_of_single_rules(spark, sf001):
    staged, ods = _inputs(spark, sf001)
    fused = au.audit_all(staged, ods, RUN_ID, AS_OF).drop("audit_timestamp")
    parts = [
        au.audit_field(staged[r.entity], ods[r.entity], r.name, RUN_ID) for r in au.FIELD_RULES
    ] + [
        au.audit_orphan_customers(staged["transactions"], ods["customers"], RUN_ID),
        au.audit_orphan_products(staged["transactions"], ods["products"], RUN_ID),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert fused.exceptAll(union.select(*fused.columns)).count() == 0
    assert union.select(*fused.columns).exceptAll(fused).count() == 0


def test_severity_counts_add_up(spark, sf001):
    summary = jobs.audit_summary(spark, sf001).collect()
    assert len(summary) == 4
    for r in summary:
        assert r.critical_issues + r.high_issues + r.medium_issues + r.low_issues == r.issues_found
        assert 0 <= r.clean_records <= r.total_records


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    ods = cl.cleanse_customers(st.stage(read_raw_tables(spark, sf001)["customers"], ENTITIES["customers"], AS_OF), AS_OF)
    a = number_rows(ods.repartition(1), ["id"], "k", max_buckets=7).select("id", "k")
    b = number_rows(ods.repartition(13, "customer_id"), ["id"], "k", max_buckets=1000).select("id", "k")
    n = ods.count()
    assert sorted(r.k for r in a.collect()) == list(range(1, n + 1))
    assert a.exceptAll(b).count() == 0


def test_salted_join_equals_plain_join(spark):
    # Made-up keys: one key holds most rows, so it is salted.
    big = spark.range(0, 5000).select(
        F.col("id"), F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k")
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("5", 3), ("nohit", 4)], "k string, v int")
    for how in ("left", "inner", "left_semi", "left_anti"):
        salted = salted_join(big, small, "k", how, ["id"], salt_buckets=8, hot_share_inverse=100, min_rows=10)
        plain = big.join(small, "k", how)
        cols = plain.columns
        assert salted.select(*cols).exceptAll(plain).count() == 0
        assert plain.exceptAll(salted.select(*cols)).count() == 0


def test_top_k_matches_full_ranking(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("key"), ((F.col("id") * 7919) % 101).alias("v")
    )
    got = top_k(df, 10, [F.col("v").desc(), F.col("key").asc()], F.col("key"), ["g"], buckets=16)
    want = {}
    for r in df.collect():
        want.setdefault(r.g, []).append((-r.v, r.key))
    expected = sorted((g, i + 1, key) for g, rows in want.items() for i, (_, key) in enumerate(sorted(rows)[:10]))
    assert sorted((r.g, r.rank, r.key) for r in got.collect()) == expected


def test_approx_quantiles_rank_error(spark, sf001):
    df = jobs.approx_amount_quantiles(spark, sf001)
    fact = jobs._report_inputs(spark, sf001, AS_OF)[0].where("transaction_date IS NOT NULL")
    months = {}
    for r in fact.select(F.trunc("transaction_date", "month").alias("m"), "amount").collect():
        months.setdefault(r.m, []).append(r.amount)
    got = df.collect()
    assert len(got) == len(months)
    for r in got:
        amounts = sorted(months[r.month])
        n = len(amounts)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_replace_run_keeps_other_runs(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="replace-"))
    first = jobs.replace_audit_run(spark, sf001, warehouse=wh).collect()
    second = jobs.replace_audit_run(spark, sf001, warehouse=wh)
    assert Counter(map(tuple, first)) == Counter(map(tuple, second.collect()))
    history = spark.read.parquet(f"{sf001}/data_quality_audit.parquet")
    others = history.where(F.col("audit_run_id") != RUN_ID).count()
    assert second.where(F.col("audit_run_id") != RUN_ID).count() == others


def test_hot_key_pairs_equal_plain_pairs(spark):
    from tests.helpers import raw_frame

    # Made-up customers: one key held by many copies and case variants, another by many distinct rows.
    rows = (
        [("C1", "Ana", "Roy", "30", "MALE", "pune", "mh", "2022-01-01", "1", "1")] * 40
        + [("c1", "Ana", "Roy", "40", "m", "", "mh", "2022-01-01", "1", "1")] * 3
        + [("C2", "Bo", "Li", str(20 + i), "F", "goa", "ga", "x", "1", "1") for i in range(30)]
        + [(f"C{i}", "X", "Y", "abc", "Q", " a", "b", "", "1", "1") for i in range(3, 60)]
    )
    staged = st.stage(raw_frame(spark, "customers", rows), ENTITIES["customers"], AS_OF)
    ods = cl.cleanse_customers(staged, AS_OF)
    rules = [r for r in au.FIELD_RULES if r.entity == "customers"]
    split = au.audit_pairs(staged, ods, rules, RUN_ID, max_plain_pairs=40, tile_rows=7)
    plain = au.audit_pairs(staged, ods, rules, RUN_ID)
    keys = staged.select(F.lower(F.trim("customer_id")).alias("k"))
    assert hot_keys(keys, "k", 20, 2)[1] == 2
    heavy, n, pairs = heavy_pairs(keys, keys, "k", 40)
    assert (n, pairs) == (2, 43 * 43 + 30 * 30) and {tuple(r) for r in heavy.collect()} == {("c1", 43, 43), ("c2", 30, 30)}
    assert split.count() == plain.count() > 43 * 43
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_fact_is_the_same_with_shuffled_lookups(spark, sf001):
    from stratum.operators import star

    staged = st.stage_all(read_raw_tables(spark, sf001), AS_OF)
    ods = cl.cleanse_all({k: staged[k] for k in ("customers", "products", "transactions")}, AS_OF)
    dc = star.dim_customer(ods["customers"])
    dp = star.dim_product(ods["products"])
    broadcast = star.fact_sales(ods["transactions"], dc, dp)
    shuffled = star.fact_sales(ods["transactions"], dc, dp, max_broadcast_rows=0)
    assert broadcast.count() == shuffled.count()
    assert broadcast.exceptAll(shuffled).count() == 0


def test_chunked_copies_equal_plain_pairs(spark):
    from tests.helpers import raw_frame

    # Made-up customers: many identical copies of one key whose age always fires.
    rows = [("C1", "Ana", "Roy", "0", "MALE", "pune", "mh", "2022-01-01", "1", "1")] * 25 + [
        ("c1", "Ana", "Roy", "40", "m", "", "mh", "2022-01-01", "1", "1")
    ] * 2
    staged = st.stage(raw_frame(spark, "customers", rows), ENTITIES["customers"], AS_OF)
    ods = cl.cleanse_customers(staged, AS_OF)
    rules = [r for r in au.FIELD_RULES if r.entity == "customers"]
    split = au.audit_pairs(staged, ods, rules, RUN_ID, max_plain_pairs=5, tile_rows=4)
    plain = au.audit_pairs(staged, ods, rules, RUN_ID)
    assert split.count() == plain.count() == 883
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_ids_stay_distinct_after_a_stopped_run(spark, monkeypatch):
    """A run that stops after writing its rows but before keeping its highest id."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stopped-"))
    rows = spark.range(20).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in wh.schemas["data_quality_audit"].fields])
    wh.replace_run(rows, "data_quality_audit", "1")
    mark = Warehouse._mark

    def stopping(self, *args, closed=None, **more):
        if closed:
            raise RuntimeError("stopped")
        mark(self, *args, **more)

    monkeypatch.setattr(Warehouse, "_mark", stopping)
    with pytest.raises(RuntimeError):
        wh.replace_run(rows, "data_quality_audit", "2")
    monkeypatch.undo()
    wh.replace_run(rows, "data_quality_audit", "3")
    ids = [r.id for r in wh.read_runs("data_quality_audit").collect()]
    assert len(ids) == len(set(ids)) == 60


def test_keys_heavy_on_both_sides_expand_in_bounded_arrays(spark):
    """Two billion pairs of one key: their first findings arrive without building them all."""
    staged = spark.range(10_000).selectExpr("id", "'C1' customer_id", "'abc' age")
    ods = spark.range(220_000).selectExpr("id", "'C1' customer_id", "25 age")
    found = au.audit_pairs(staged, ods, [au.RULES_BY_NAME["audit_customer_age"]], RUN_ID)
    assert len(found.take(5)) == 5


@pytest.mark.parametrize("distinct", [1, 3000])
def test_findings_of_one_heavy_key_are_spread_over_tasks(spark, distinct):
    """Nine million findings of one key, from equal or from different rows, with Spark's own settings."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        staged = spark.range(3000).selectExpr("id", "'C1' customer_id", f"concat('x', id % {distinct}) age")
        ods = spark.range(3000).selectExpr("id", "'C1' customer_id", f"id % {distinct} age")
        found = au.audit_pairs(staged, ods, [au.RULES_BY_NAME["audit_customer_age"]], RUN_ID)
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(per_task) == 9_000_000 and max(per_task) < 900_000


def test_failure_messages_are_kept_whole(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="failing-"))

    def fail():
        raise ValueError("x" * 9000)

    with pytest.raises(ValueError):
        Pipeline(wh, AS_OF)._logged("SOURCE_TO_STAGING", fail)
    assert wh.read("etl_control_log").where("status = 'FAILED'").first().error_message.endswith("x" * 9000)


def test_a_far_off_id_leaves_no_range_overfull(spark):
    ids = spark.range(1, 20_001).union(spark.createDataFrame([(9 * 10**18,), (-(10**18),)], "id long"))
    sizes = ids.groupBy(equal_ranges(ids, F.col("id"), 64).alias("r")).count().collect()
    assert len(sizes) > 50 and max(r["count"] for r in sizes) < 20_002 / 20
    numbered = number_rows(ids, ["id"], "k", max_buckets=64).orderBy("id").select("k").collect()
    assert [r.k for r in numbered] == list(range(1, 20_003))


def test_largest_value_before_crosses_ranges(spark):
    rows = [(i * i, (i * 37) % 101) for i in range(500)]
    found = max_before(spark.createDataFrame(rows, "id long, v long"), "id", "v", "before", max_buckets=16)
    before = {r.id: r.before for r in found.collect()}
    assert before == {i: max((v for _, v in rows[:at]), default=None) for at, (i, _) in enumerate(rows)}


def test_numbering_an_empty_table(spark):
    assert number_rows(spark.range(0), ["id"], "k").count() == 0
