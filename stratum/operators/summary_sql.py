"""Reference SQL (DuckDB dialect) for the quality summary of run 20240305140709."""

from stratum.operators.audit_sql import AUDIT_FIRST_FINDINGS_SQL, RUN_FINDINGS_SQL
from stratum.operators.staging_sql import (
    STAGED_CUSTOMERS_SQL,
    STAGED_PRODUCTS_SQL,
    STAGED_SUPPLIERS_SQL,
    STAGED_TRANSACTIONS_SQL,
)


def summary_over(findings_sql: str) -> str:
    """Summary rows for the four entities over the findings of ``findings_sql``."""
    return f"""
WITH totals AS (
  SELECT 'customers' AS entity, count(*)::BIGINT AS total FROM ({STAGED_CUSTOMERS_SQL})
  UNION ALL SELECT 'products', count(*)::BIGINT FROM ({STAGED_PRODUCTS_SQL})
  UNION ALL SELECT 'transactions', count(*)::BIGINT FROM ({STAGED_TRANSACTIONS_SQL})
  UNION ALL SELECT 'suppliers', count(*)::BIGINT FROM ({STAGED_SUPPLIERS_SQL})
), f AS (
  SELECT table_name AS entity, count(*)::BIGINT AS issues,
         count(*) FILTER (WHERE severity_level = 'CRITICAL')::BIGINT AS crit,
         count(*) FILTER (WHERE severity_level = 'HIGH')::BIGINT AS high,
         count(*) FILTER (WHERE severity_level = 'MEDIUM')::BIGINT AS med,
         count(*) FILTER (WHERE severity_level = 'LOW')::BIGINT AS low,
         count(DISTINCT lower(record_id))::BIGINT AS flagged
  FROM ({findings_sql}) GROUP BY table_name
), j AS (
  SELECT t.entity, t.total, coalesce(f.issues, 0) AS issues, coalesce(f.crit, 0) AS crit,
         coalesce(f.high, 0) AS high, coalesce(f.med, 0) AS med, coalesce(f.low, 0) AS low,
         greatest(0, t.total - coalesce(f.flagged, 0))::BIGINT AS clean
  FROM totals t LEFT JOIN f USING (entity)
)
SELECT '20240305140709' AS audit_run_id, 'staging_' || entity AS table_name,
       total AS total_records, clean AS clean_records, issues AS issues_found,
       crit AS critical_issues, high AS high_issues, med AS medium_issues, low AS low_issues,
       CASE WHEN total > 0 THEN CAST(((20000 * clean + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) END
         AS data_quality_percentage,
       TIMESTAMPTZ '2024-03-05 14:07:09+00' AS audit_timestamp
FROM j
"""


RUN_SUMMARY_SQL = summary_over(RUN_FINDINGS_SQL)
AUDIT_FIRST_SUMMARY_SQL = summary_over(AUDIT_FIRST_FINDINGS_SQL)
