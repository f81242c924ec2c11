"""Each packaged job against its reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from stratum.operators import (
    audit_sql,
    cleanse_sql,
    marts_sql,
    reports_sql,
    runlog_sql,
    staging_sql,
    star_sql,
    summary_sql,
)
from stratum.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stage_customers, staging_sql.STAGED_CUSTOMERS_SQL),
    (jobs.stage_products, staging_sql.STAGED_PRODUCTS_SQL),
    (jobs.stage_transactions, staging_sql.STAGED_TRANSACTIONS_SQL),
    (jobs.stage_suppliers, staging_sql.STAGED_SUPPLIERS_SQL),
    (jobs.source_to_staging, staging_sql.STAGING_COUNTS_SQL),
    (jobs.cleanse_customers, cleanse_sql.CLEANSED_CUSTOMERS_SQL),
    (jobs.cleanse_products, cleanse_sql.CLEANSED_PRODUCTS_SQL),
    (jobs.cleanse_transactions, cleanse_sql.CLEANSED_TRANSACTIONS_SQL),
    (jobs.cleanse_suppliers, cleanse_sql.CLEANSED_SUPPLIERS_SQL),
    (jobs.staging_to_ods, cleanse_sql.CLEANSING_COUNTS_SQL),
    (jobs.score_distribution, cleanse_sql.SCORE_DISTRIBUTION_SQL),
    (jobs.duplicate_business_keys, reports_sql.DUPLICATE_BUSINESS_KEYS_SQL),
    (jobs.quarantine_overwide_raw, reports_sql.OVERWIDE_RAW_VALUES_SQL),
    (jobs.audit_customer_age, audit_sql.CUSTOMER_AGE_FINDINGS_SQL),
    (jobs.audit_customer_gender, audit_sql.CUSTOMER_GENDER_FINDINGS_SQL),
    (jobs.audit_customer_city, audit_sql.CUSTOMER_CITY_FINDINGS_SQL),
    (jobs.audit_customer_state, audit_sql.CUSTOMER_STATE_FINDINGS_SQL),
    (jobs.audit_customer_registration_date, audit_sql.CUSTOMER_REGISTRATION_DATE_FINDINGS_SQL),
    (jobs.audit_product_price, audit_sql.PRODUCT_PRICE_FINDINGS_SQL),
    (jobs.audit_product_category, audit_sql.PRODUCT_CATEGORY_FINDINGS_SQL),
    (jobs.audit_product_brand, audit_sql.PRODUCT_BRAND_FINDINGS_SQL),
    (jobs.audit_transaction_quantity, audit_sql.TRANSACTION_QUANTITY_FINDINGS_SQL),
    (jobs.audit_transaction_unit_price, audit_sql.TRANSACTION_UNIT_PRICE_FINDINGS_SQL),
    (jobs.audit_transaction_date, audit_sql.TRANSACTION_DATE_FINDINGS_SQL),
    (jobs.audit_supplier_email, audit_sql.SUPPLIER_EMAIL_FINDINGS_SQL),
    (jobs.audit_supplier_city, audit_sql.SUPPLIER_CITY_FINDINGS_SQL),
    (jobs.audit_orphan_customers, audit_sql.ORPHAN_CUSTOMER_FINDINGS_SQL),
    (jobs.audit_orphan_products, audit_sql.ORPHAN_PRODUCT_FINDINGS_SQL),
    (jobs.populate_dq_audit, audit_sql.RUN_FINDINGS_SQL),
    (jobs.build_audit_summary, summary_sql.RUN_SUMMARY_SQL),
    (jobs.read_audit_run, reports_sql.READ_AUDIT_RUN_SQL),
    (jobs.replace_audit_run, audit_sql.REPLACED_HISTORY_SQL),
    (jobs.issues_by_type, reports_sql.ISSUES_BY_TYPE_SQL),
    (jobs.quality_trend, reports_sql.QUALITY_TREND_SQL),
    (jobs.quality_percentage_trend, reports_sql.QUALITY_PERCENTAGE_TREND_SQL),
    (jobs.worst_records, reports_sql.WORST_RECORDS_SQL),
    (jobs.run_log, runlog_sql.RUN_LOG_SQL),
    (jobs.stalled_executions, runlog_sql.STALLED_EXECUTIONS_SQL),
    (jobs.stage_durations, runlog_sql.STAGE_DURATIONS_SQL),
    (jobs.stage_throughput, runlog_sql.STAGE_THROUGHPUT_SQL),
    (jobs.issues_by_field, reports_sql.ISSUES_BY_FIELD_SQL),
    (jobs.issue_churn, reports_sql.ISSUE_CHURN_SQL),
    (jobs.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    (jobs.summary_reconciliation, reports_sql.SUMMARY_RECONCILIATION_SQL),
    (jobs.dim_customer, star_sql.DIM_CUSTOMER_SQL),
    (jobs.dim_product, star_sql.DIM_PRODUCT_SQL),
    (jobs.fact_sales, star_sql.FACT_SALES_SQL),
    (jobs.dm_finance_sales, star_sql.FACT_SALES_SQL),
    (jobs.dm_marketing_customers, star_sql.DIM_CUSTOMER_SQL),
    (jobs.dm_hr_suppliers, star_sql.HR_SUPPLIERS_SQL),
    (jobs.load_ods_to_dwh, star_sql.DWH_LOAD_COUNTS_SQL),
    (jobs.load_dwh_to_dm, star_sql.MART_COUNTS_SQL),
    (jobs.daily_revenue, marts_sql.DAILY_REVENUE_SQL),
    (jobs.product_popularity, marts_sql.PRODUCT_POPULARITY_SQL),
    (jobs.revenue_by_category, marts_sql.REVENUE_BY_CATEGORY_SQL),
    (jobs.revenue_by_state, marts_sql.REVENUE_BY_STATE_SQL),
    (jobs.unmatched_sales_by_month, marts_sql.UNMATCHED_SALES_BY_MONTH_SQL),
    (jobs.run_full_load, summary_sql.RUN_SUMMARY_SQL),
    (jobs.run_full_load_audit_first, summary_sql.AUDIT_FIRST_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "cleanse_customers", "cleanse_transactions", "populate_dq_audit", "build_audit_summary",
    "fact_sales", "run_log", "latest_summary", "worst_records", "duplicate_business_keys",
    "quality_percentage_trend", "revenue_by_state", "product_popularity", "issue_churn", "late_arrivals",
    "summary_reconciliation",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
