"""Reference SQL (DuckDB dialect) for the cleansed (ODS) tables, as of 2024-03-05 14:07:09 UTC."""

from stratum.operators.staging_sql import (
    STAGED_CUSTOMERS_SQL,
    STAGED_PRODUCTS_SQL,
    STAGED_SUPPLIERS_SQL,
    STAGED_TRANSACTIONS_SQL,
)

_TAIL = "'CLEANED' AS cleaning_status, TIMESTAMPTZ '2024-03-05 14:07:09+00' AS processed_timestamp"


def _money(c: str) -> str:
    """Repaired money value of text column ``c`` (decimal(10,2))."""
    v = (
        f"CASE WHEN regexp_matches({c}, '^[0-9]+\\.?[0-9]*$') THEN "
        f"least(coalesce(TRY_CAST({c} AS DECIMAL(38,2)), 99999999.99), 99999999.99) END"
    )
    return f"CAST(CASE WHEN ({v}) > 0 THEN ({v}) ELSE 10.00 END AS DECIMAL(10,2))"


def _money_positive(c: str) -> str:
    return (
        f"coalesce(regexp_matches({c}, '^[0-9]+\\.?[0-9]*$') AND "
        f"coalesce(TRY_CAST({c} AS DECIMAL(38,2)), 1) > 0, false)"
    )


def _present(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 2 ELSE 0 END"


def _dflt(c: str, d: str) -> str:
    return f"coalesce(nullif(trim({c}, ' '), ''), '{d}')"


CLEANSED_CUSTOMERS_SQL = f"""
SELECT id,
  {_dflt('customer_id', 'UNKNOWN')} AS customer_id,
  {_dflt('first_name', 'UNKNOWN')} AS first_name,
  {_dflt('last_name', 'UNKNOWN')} AS last_name,
  CASE WHEN age IS NULL OR NOT regexp_matches(age, '^[0-9]+$') OR TRY_CAST(age AS DOUBLE) = 0 THEN '25'
       WHEN TRY_CAST(age AS DOUBLE) > 100 THEN '65' ELSE age END AS age,
  CASE WHEN upper(trim(gender, ' ')) IN ('M', 'MALE') THEN 'MALE'
       WHEN upper(trim(gender, ' ')) IN ('F', 'FEMALE') THEN 'FEMALE' ELSE 'OTHER' END AS gender,
  upper({_dflt('city', 'UNKNOWN')}) AS city,
  upper({_dflt('state', 'UNKNOWN')}) AS state,
  {_dflt('registration_date', '2023-01-01')} AS registration_date,
  {_dflt('annual_income', '30000')} AS annual_income,
  {_dflt('total_orders', '1')} AS total_orders,
  CAST({_present('customer_id')} + {_present('first_name')} + {_present('last_name')}
       + CASE WHEN regexp_matches(coalesce(age, ''), '^[0-9]+$') AND TRY_CAST(age AS DOUBLE) > 0 THEN 2 ELSE 0 END
       + {_present('gender')} AS VARCHAR) AS data_quality_score,
  {_TAIL}
FROM ({STAGED_CUSTOMERS_SQL}) s WHERE customer_id <> ''
"""

CLEANSED_PRODUCTS_SQL = f"""
SELECT id,
  {_dflt('product_id', 'UNKNOWN')} AS product_id,
  {_dflt('product_name', 'UNKNOWN')} AS product_name,
  upper({_dflt('category', 'GENERAL')}) AS category,
  upper({_dflt('brand', 'GENERIC')}) AS brand,
  {_money('price')} AS price,
  CAST({_present('product_id')} + {_present('product_name')} + {_present('category')}
       + CASE WHEN {_money_positive('price')} THEN 2 ELSE 0 END AS VARCHAR) AS data_quality_score,
  {_TAIL}
FROM ({STAGED_PRODUCTS_SQL}) s WHERE product_id <> ''
"""

CLEANSED_TRANSACTIONS_SQL = f"""
SELECT id,
  {_dflt('transaction_id', 'UNKNOWN')} AS transaction_id,
  {_dflt('customer_id', 'UNKNOWN')} AS customer_id,
  {_dflt('product_id', 'UNKNOWN')} AS product_id,
  CAST(CASE WHEN regexp_matches(coalesce(quantity, ''), '^[0-9]+$') AND TRY_CAST(quantity AS DOUBLE) > 0
            THEN least(coalesce(TRY_CAST(quantity AS BIGINT), 2147483647), 2147483647) ELSE 1 END AS INTEGER) AS quantity,
  {_money('unit_price')} AS unit_price,
  {_dflt('transaction_date', '2023-01-01')} AS transaction_date,
  CAST({_present('transaction_id')} + {_present('customer_id')} + {_present('product_id')}
       + CASE WHEN regexp_matches(coalesce(quantity, ''), '^[0-9]+$') AND TRY_CAST(quantity AS DOUBLE) > 0 THEN 2 ELSE 0 END
       AS VARCHAR) AS data_quality_score,
  {_TAIL}
FROM ({STAGED_TRANSACTIONS_SQL}) s WHERE transaction_id <> ''
"""

CLEANSED_SUPPLIERS_SQL = f"""
SELECT id,
  {_dflt('supplier_id', 'UNKNOWN')} AS supplier_id,
  {_dflt('supplier_name', 'UNKNOWN')} AS supplier_name,
  coalesce(nullif(lower(trim(email, ' ')), ''), 'unknown@company.com') AS email,
  upper({_dflt('city', 'UNKNOWN')}) AS city,
  CAST({_present('supplier_id')} + {_present('supplier_name')}
       + CASE WHEN email IS NOT NULL AND email LIKE '%@%' THEN 2 ELSE 0 END AS VARCHAR) AS data_quality_score,
  {_TAIL}
FROM ({STAGED_SUPPLIERS_SQL}) s WHERE supplier_id <> ''
"""

CLEANSING_COUNTS_SQL = f"""
SELECT 'ods_customers' AS table_name, count(*)::BIGINT AS rows_cleansed,
       coalesce(sum(CAST(data_quality_score AS BIGINT)), 0)::BIGINT AS score_total
FROM ({CLEANSED_CUSTOMERS_SQL})
UNION ALL SELECT 'ods_products', count(*)::BIGINT, coalesce(sum(CAST(data_quality_score AS BIGINT)), 0)::BIGINT
FROM ({CLEANSED_PRODUCTS_SQL})
UNION ALL SELECT 'ods_transactions', count(*)::BIGINT, coalesce(sum(CAST(data_quality_score AS BIGINT)), 0)::BIGINT
FROM ({CLEANSED_TRANSACTIONS_SQL})
UNION ALL SELECT 'ods_suppliers', count(*)::BIGINT, coalesce(sum(CAST(data_quality_score AS BIGINT)), 0)::BIGINT
FROM ({CLEANSED_SUPPLIERS_SQL})
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH scored AS (
  SELECT 'customers' AS table_name, CAST(data_quality_score AS INTEGER) AS score FROM ({CLEANSED_CUSTOMERS_SQL})
  UNION ALL SELECT 'products', CAST(data_quality_score AS INTEGER) FROM ({CLEANSED_PRODUCTS_SQL})
  UNION ALL SELECT 'transactions', CAST(data_quality_score AS INTEGER) FROM ({CLEANSED_TRANSACTIONS_SQL})
  UNION ALL SELECT 'suppliers', CAST(data_quality_score AS INTEGER) FROM ({CLEANSED_SUPPLIERS_SQL})
)
SELECT table_name, score, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM scored GROUP BY table_name, score
"""
