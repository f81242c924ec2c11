"""Twelve raw rows taken through every layer, in both audit orders."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

import pytest

from stratum.operators import runlog as rl
from stratum.plans.pipeline import Pipeline
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF, golden_raw

SUMMARY = {
    "staging_customers": (3, 2, 4, 0, 1, 2, 1, Decimal("66.67")),
    "staging_products": (2, 1, 2, 0, 1, 0, 1, Decimal("50.00")),
    "staging_transactions": (3, 1, 5, 2, 1, 1, 1, Decimal("33.33")),
    "staging_suppliers": (3, 2, 2, 0, 0, 1, 1, Decimal("66.67")),
}

FACT = [
    (1, "T1", 1, 1, 2, Decimal("12.50"), date(2023, 3, 4), Decimal("25.00")),
    (2, "T2", 2, 2, 1, Decimal("10.00"), date(2023, 1, 1), Decimal("10.00")),
    (3, "T3", None, None, 3, Decimal("4.00"), date(2023, 3, 5), Decimal("12.00")),
]


def _summary(df):
    return {
        r.table_name: (
            r.total_records,
            r.clean_records,
            r.issues_found,
            r.critical_issues,
            r.high_issues,
            r.medium_issues,
            r.low_issues,
            r.data_quality_percentage,
        )
        for r in df.collect()
    }


@pytest.fixture(scope="module")
def golden(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-"))
    p = Pipeline(wh, AS_OF)
    summary = p.run(golden_raw(spark))
    return wh, p, summary


def test_summary(golden):
    _, p, summary = golden
    assert p.run_id == "20240305140709"
    assert _summary(summary) == SUMMARY
    assert {r.audit_run_id for r in summary.collect()} == {"20240305140709"}


def test_findings(golden):
    _, p, _ = golden
    got = sorted(
        (r.table_name, r.record_id, r.field_name, r.issue_type, r.severity_level) for r in p.findings().collect()
    )
    assert got == sorted(
        [
            ("customers", "C2", "age", "OutOfRangeHigh", "HIGH"),
            ("customers", "C2", "gender", "StandardizedValue", "LOW"),
            ("customers", "C2", "city", "DefaultedValue", "MEDIUM"),
            ("customers", "C2", "registration_date", "DefaultedValue", "MEDIUM"),
            ("products", "P2", "price", "InvalidNumber", "HIGH"),
            ("products", "P2", "category", "StandardizedCase", "LOW"),
            ("transactions", "T2", "quantity", "Standardized", "LOW"),
            ("transactions", "T2", "unit_price", "InvalidNumber", "HIGH"),
            ("transactions", "T2", "transaction_date", "DefaultedValue", "MEDIUM"),
            ("transactions", "T3", "customer_id", "REFERENTIAL_MISMATCH", "CRITICAL"),
            ("transactions", "T3", "product_id", "REFERENTIAL_MISMATCH", "CRITICAL"),
            ("suppliers", "S3", "email", "InvalidEmail", "MEDIUM"),
            ("suppliers", "S3", "city", "StandardizedCase", "LOW"),
        ]
    )


def test_scores(golden):
    wh, _, _ = golden
    scores = {}
    for t, key in (
        ("ods_customers", "customer_id"),
        ("ods_products", "product_id"),
        ("ods_transactions", "transaction_id"),
        ("ods_suppliers", "supplier_id"),
    ):
        scores.update({r[key]: r.data_quality_score for r in wh.read(t).collect()})
    assert scores == {
        "C1": "10", "C2": "8", "P1": "8", "P2": "6", "T1": "8", "T2": "6", "T3": "6",
        "S1": "6", "S2": "4", "S3": "4",
    }


def test_fact_and_marts(golden):
    wh, _, _ = golden
    fact = sorted(tuple(r) for r in wh.read("fact_sales").collect())
    assert fact == FACT
    assert sorted(tuple(r) for r in wh.read("dm_finance_sales").collect()) == FACT
    assert wh.read("dm_marketing_customers").count() == 2
    assert wh.read("dm_hr_suppliers").count() == 3


def test_stage_log(golden):
    wh, _, _ = golden
    log = rl.run_log(wh.read("etl_control_log")).collect()
    assert sorted(r.process_name for r in log) == sorted(
        ["SOURCE_TO_STAGING", "STAGING_TO_ODS", "POPULATE_DQ_AUDIT", "ODS_TO_DWH", "DWH_TO_DM"]
    )
    assert {r.status for r in log} == {"COMPLETED"}
    assert all(r.events == 2 and r.end_time is not None for r in log)


def test_audit_first_on_empty_store(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-first-"))
    p = Pipeline(wh, AS_OF)
    summary = _summary(p.run(golden_raw(spark), audit_first=True))
    assert summary["staging_transactions"] == (3, 0, 6, 6, 0, 0, 0, Decimal("0.00"))
    for t in ("staging_customers", "staging_products", "staging_suppliers"):
        total = summary[t][0]
        assert summary[t] == (total, total, 0, 0, 0, 0, 0, Decimal("100.00"))
    assert sorted(tuple(r) for r in wh.read("fact_sales").collect()) == FACT


def test_rerun_after_stop_is_idempotent(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-rerun-"))
    raw = golden_raw(spark)
    Pipeline(wh, AS_OF).run(raw, stop_after="POPULATE_DQ_AUDIT")
    summary = Pipeline(wh, AS_OF).run(raw)
    assert _summary(summary) == SUMMARY
    assert wh.read_runs("data_quality_audit").count() == 13
    assert wh.read_runs("data_quality_summary").count() == 4
    assert sorted(tuple(r) for r in wh.read("fact_sales").collect()) == FACT
    log = rl.run_log(wh.read("etl_control_log"))
    assert log.where("process_name = 'POPULATE_DQ_AUDIT'").count() == 2


def test_failed_stage_is_logged(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-fail-"))
    raw = golden_raw(spark)
    broken = dict(raw)
    broken["products"] = raw["products"].drop("price")
    with pytest.raises(Exception):
        Pipeline(wh, AS_OF).run(broken)
    log = rl.run_log(wh.read("etl_control_log")).collect()
    assert [(r.process_name, r.status) for r in log] == [("SOURCE_TO_STAGING", "FAILED")]
    assert log[0].error_message


def test_rerun_with_no_findings_clears_the_run(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-clear-"))
    raw = golden_raw(spark)
    Pipeline(wh, AS_OF).run(raw)
    other = Pipeline(wh, AS_OF, run_id="20240101000000")
    other.run(raw)
    clean = {name: df.limit(0) for name, df in raw.items()}
    Pipeline(wh, AS_OF).run(clean)
    assert wh.read_runs("data_quality_audit", "20240305140709").count() == 0
    assert wh.read_runs("data_quality_audit", "20240101000000").count() == 13


def test_views_and_rule_transforms(spark, golden):
    from pyspark.sql import functions as F

    from stratum.operators import rules
    from stratum.plans.pipeline import register_views

    wh, _, _ = golden
    assert sorted(register_views(wh)) == ["vw_dq_issues_by_type", "vw_dq_latest_summary", "vw_dq_trend"]
    assert spark.sql("SELECT sum(issues) FROM vw_dq_issues_by_type").first()[0] == 13
    assert spark.sql("SELECT count(*) FROM vw_dq_latest_summary").first()[0] == 4

    df = spark.createDataFrame([(" x ", "", "m", "abc", "7")], "a string, b string, g string, age string, q string")
    out = rules.score_rows(df, [F.col("b") != "", F.col("a").isNotNull()])
    out = rules.repair_quantity(rules.repair_age(rules.normalize_gender(out, "g"), "age"), "q")
    out = rules.normalize_case(rules.fill_blank(out, {"b": "NONE"}), {"a": "z"}, "upper").first()
    assert (out.a, out.b, out.g, out.age, out.q, out.data_quality_score) == ("X", "NONE", "MALE", "25", 7, "2")


def test_init_layers_is_repeatable_and_resets(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="init-"))
    made = wh.init_layers()
    assert "data_quality_audit" in made and "fact_sales" in made
    assert wh.init_layers() == []
    Pipeline(wh, AS_OF).run(golden_raw(spark))
    assert wh.read_runs("data_quality_audit").count() == 13
    wh.init_layers(reset=("data_quality_audit", "ods_customers"))
    assert wh.read_runs("data_quality_audit").count() == 0
    assert wh.read("ods_customers").count() == 0
    assert wh.read("fact_sales").count() == 3
