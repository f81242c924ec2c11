"""Reference SQL (DuckDB dialect) for the reports over stored control tables and layers."""

from stratum.operators.staging_sql import (
    STAGED_CUSTOMERS_SQL,
    STAGED_PRODUCTS_SQL,
    STAGED_SUPPLIERS_SQL,
    STAGED_TRANSACTIONS_SQL,
)

ISSUES_BY_TYPE_SQL = """
SELECT audit_run_id, table_name, issue_type, severity_level, count(*)::BIGINT AS issues
FROM data_quality_audit GROUP BY ALL
"""

QUALITY_TREND_SQL = """
SELECT audit_run_id, table_name, count(*)::BIGINT AS issues_found, min(audit_timestamp) AS run_timestamp
FROM data_quality_audit GROUP BY ALL
"""

QUALITY_PERCENTAGE_TREND_SQL = """
SELECT table_name, audit_run_id, audit_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS run_number, data_quality_percentage,
       CAST(data_quality_percentage - lag(data_quality_percentage) OVER w AS DECIMAL(6,2)) AS change_from_previous
FROM data_quality_summary
WHERE table_name IS NOT NULL AND audit_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY table_name ORDER BY audit_timestamp, audit_run_id, id)
"""

WORST_RECORDS_SQL = """
WITH c AS (
  SELECT table_name, lower(trim(record_id, ' ')) AS record_key, count(*)::BIGINT AS findings
  FROM data_quality_audit WHERE table_name IS NOT NULL AND record_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, CAST(rank AS INTEGER) AS rank, record_key, findings FROM (
  SELECT row_number() OVER (PARTITION BY table_name ORDER BY findings DESC, record_key COLLATE "C") AS rank, *
  FROM c
) WHERE rank <= 10
"""

READ_AUDIT_RUN_SQL = "SELECT * FROM data_quality_audit"


def _dups(entity: str, staged: str, key: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"""
SELECT '{entity}' AS table_name, record_key, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT lower(trim({key}, ' ')) AS record_key, {c}, count(*) AS n
      FROM ({staged}) WHERE lower(trim({key}, ' ')) <> '' GROUP BY ALL)
GROUP BY record_key HAVING sum(n) >= 2
"""


DUPLICATE_BUSINESS_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _dups(
            "customers",
            STAGED_CUSTOMERS_SQL,
            "customer_id",
            ["customer_id", "first_name", "last_name", "age", "gender", "city", "state",
             "registration_date", "annual_income", "total_orders"],
        ),
        _dups("products", STAGED_PRODUCTS_SQL, "product_id",
              ["product_id", "product_name", "category", "brand", "price"]),
        _dups(
            "transactions",
            STAGED_TRANSACTIONS_SQL,
            "transaction_id",
            ["transaction_id", "customer_id", "product_id", "quantity", "unit_price", "transaction_date"],
        ),
        _dups("suppliers", STAGED_SUPPLIERS_SQL, "supplier_id",
              ["supplier_id", "supplier_name", "email", "city"]),
    ]
)


def _overwide(table: str, cols: list[tuple[str, int]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length, "
        f"{w} AS declared_width FROM {table} WHERE length({c}) > {w}"
        for c, w in cols
    )


# Declared widths of the raw text columns, in characters.
OVERWIDE_RAW_VALUES_SQL = "\nUNION ALL\n".join(
    [
        _overwide(
            "raw_customers",
            [("customer_id", 50), ("first_name", 100), ("last_name", 100), ("age", 20), ("gender", 20),
             ("city", 100), ("state", 100), ("registration_date", 50), ("annual_income", 50),
             ("total_orders", 50)],
        ),
        _overwide("raw_products",
                  [("product_id", 50), ("product_name", 200), ("category", 100), ("brand", 100), ("price", 50)]),
        _overwide(
            "raw_transactions",
            [("transaction_id", 50), ("customer_id", 50), ("product_id", 50), ("quantity", 50),
             ("unit_price", 50), ("transaction_date", 100)],
        ),
        _overwide("raw_suppliers", [("supplier_id", 50), ("supplier_name", 200), ("email", 200), ("city", 100)]),
    ]
)

ISSUES_BY_FIELD_SQL = """
SELECT audit_run_id, table_name, field_name, count(*)::BIGINT AS issues,
       count(DISTINCT lower(trim(record_id, ' ')))::BIGINT AS records_flagged
FROM data_quality_audit GROUP BY ALL
"""

ISSUE_CHURN_SQL = """
WITH v AS (
  SELECT * FROM data_quality_audit WHERE table_name IS NOT NULL AND audit_run_id IS NOT NULL
), runs AS (
  SELECT audit_run_id, table_name,
         row_number() OVER (PARTITION BY table_name ORDER BY min(audit_timestamp) NULLS FIRST,
                            audit_run_id COLLATE "C") AS run_number
  FROM v GROUP BY audit_run_id, table_name
), ids AS (
  SELECT DISTINCT r.table_name, r.run_number, lower(trim(v.record_id, ' ')) AS rk, v.field_name, v.issue_type
  FROM v JOIN runs r USING (audit_run_id, table_name)
), shifted AS (
  SELECT table_name, run_number + 1 AS run_number, rk, field_name, issue_type FROM ids
), counts AS (
  SELECT r.audit_run_id, r.table_name, r.run_number,
    (SELECT count(*) FROM ids c WHERE c.table_name = r.table_name AND c.run_number = r.run_number) AS findings,
    (SELECT count(*) FROM ids c WHERE c.table_name = r.table_name AND c.run_number = r.run_number
       AND NOT EXISTS (SELECT 1 FROM shifted p WHERE p.table_name = c.table_name AND p.run_number = c.run_number
         AND p.rk IS NOT DISTINCT FROM c.rk AND p.field_name IS NOT DISTINCT FROM c.field_name
         AND p.issue_type IS NOT DISTINCT FROM c.issue_type)) AS new_issues,
    (SELECT count(*) FROM shifted p WHERE p.table_name = r.table_name AND p.run_number = r.run_number
       AND NOT EXISTS (SELECT 1 FROM ids c WHERE p.table_name = c.table_name AND p.run_number = c.run_number
         AND p.rk IS NOT DISTINCT FROM c.rk AND p.field_name IS NOT DISTINCT FROM c.field_name
         AND p.issue_type IS NOT DISTINCT FROM c.issue_type)) AS resolved_issues
  FROM runs r
)
SELECT audit_run_id, table_name, CAST(run_number AS INTEGER) AS run_number, findings::BIGINT AS findings,
       new_issues::BIGINT AS new_issues, (findings - new_issues)::BIGINT AS persisting_issues,
       resolved_issues::BIGINT AS resolved_issues
FROM counts
"""

LATE_ARRIVALS_SQL = """
WITH p AS (
  SELECT id, created_timestamp,
         max(created_timestamp) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM raw_transactions
)
SELECT CAST(date_trunc('day', created_timestamp AT TIME ZONE 'UTC') AS DATE) AS arrival_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch(prior) - epoch(created_timestamp) > 0)::BIGINT AS late_rows,
       max(epoch(prior) - epoch(created_timestamp)) FILTER (WHERE epoch(prior) - epoch(created_timestamp) > 0)::BIGINT
         AS max_delay_seconds
FROM p WHERE created_timestamp IS NOT NULL GROUP BY 1
"""

SUMMARY_RECONCILIATION_SQL = """
WITH f AS (
  SELECT audit_run_id, table_name AS entity, count(*)::BIGINT AS finding_rows,
         count(*) FILTER (WHERE severity_level = 'CRITICAL')::BIGINT AS finding_critical
  FROM data_quality_audit WHERE audit_run_id IS NOT NULL AND table_name IS NOT NULL GROUP BY ALL
), s AS (
  SELECT audit_run_id, regexp_replace(table_name, '^staging_', '') AS entity,
         sum(issues_found)::BIGINT AS summary_issues, sum(critical_issues)::BIGINT AS summary_critical,
         count(*)::BIGINT AS summary_rows
  FROM data_quality_summary WHERE audit_run_id IS NOT NULL AND table_name IS NOT NULL GROUP BY ALL
)
SELECT coalesce(f.audit_run_id, s.audit_run_id) AS audit_run_id, coalesce(f.entity, s.entity) AS table_name,
       s.summary_rows, s.summary_issues, f.finding_rows, (f.finding_rows - s.summary_issues)::BIGINT AS difference,
       s.summary_critical, f.finding_critical
FROM f FULL OUTER JOIN s ON f.audit_run_id = s.audit_run_id AND f.entity = s.entity
"""
