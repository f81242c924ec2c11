"""Reference SQL (DuckDB dialect) for the star schema and marts, as of 2024-03-05 14:07:09 UTC.

Surrogate keys follow the raw row id (the fact: raw id, then customer key,
then product key, NULLs first), as the Spark numbering does.
"""

from stratum.operators.cleanse_sql import (
    CLEANSED_CUSTOMERS_SQL,
    CLEANSED_PRODUCTS_SQL,
    CLEANSED_SUPPLIERS_SQL,
    CLEANSED_TRANSACTIONS_SQL,
)

DIM_CUSTOMER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS customer_key, trim(customer_id, ' ') AS customer_id,
       first_name, last_name, TRY_CAST(age AS INTEGER) AS age, gender, city, state
FROM ({CLEANSED_CUSTOMERS_SQL})
"""

DIM_PRODUCT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS product_key, trim(product_id, ' ') AS product_id,
       product_name, category, brand
FROM ({CLEANSED_PRODUCTS_SQL})
"""

_HEAD = "split_part(split_part(t.transaction_date, ' ', 1), 'T', 1)"
SALE_DATE = f"""CASE
  WHEN regexp_matches({_HEAD}, '^[0-9]{{4}}[-/.][0-9]{{1,2}}[-/.][0-9]{{1,2}}$') THEN
    TRY_CAST(substr({_HEAD}, 1, 4) || '-' || lpad(regexp_split_to_array({_HEAD}, '[-/.]')[2], 2, '0')
             || '-' || lpad(regexp_split_to_array({_HEAD}, '[-/.]')[3], 2, '0') AS DATE)
  WHEN regexp_matches({_HEAD}, '^[0-9]{{8}}$') THEN
    TRY_CAST(substr({_HEAD}, 1, 4) || '-' || substr({_HEAD}, 5, 2) || '-' || substr({_HEAD}, 7, 2) AS DATE)
END"""

FACT_ROWS_SQL = f"""
SELECT t.id, t.transaction_id, dc.customer_key, dp.product_key, t.quantity,
       CAST(t.unit_price AS DECIMAL(12,2)) AS unit_price, {SALE_DATE} AS transaction_date,
       CAST(least(CAST(t.quantity AS DECIMAL(38,2)) * t.unit_price, 999999999999.99) AS DECIMAL(14,2)) AS amount
FROM ({CLEANSED_TRANSACTIONS_SQL}) t
LEFT JOIN ({DIM_CUSTOMER_SQL}) dc ON lower(trim(t.customer_id, ' ')) = lower(trim(dc.customer_id, ' '))
LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON lower(trim(t.product_id, ' ')) = lower(trim(dp.product_id, ' '))
"""

FACT_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id, customer_key NULLS FIRST, product_key NULLS FIRST) AS BIGINT) AS sale_key,
       transaction_id, customer_key, product_key, quantity, unit_price, transaction_date, amount
FROM ({FACT_ROWS_SQL})
"""

HR_SUPPLIERS_SQL = f"""
SELECT id, supplier_id, supplier_name, email, city, data_quality_score, cleaning_status, processed_timestamp
FROM ({CLEANSED_SUPPLIERS_SQL})
"""

DWH_LOAD_COUNTS_SQL = f"""
SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS row_count, 0::BIGINT AS unmatched_rows,
       NULL::DECIMAL(24,2) AS amount_total FROM ({DIM_CUSTOMER_SQL})
UNION ALL
SELECT 'dim_product', count(*)::BIGINT, 0::BIGINT, NULL::DECIMAL(24,2) FROM ({DIM_PRODUCT_SQL})
UNION ALL
SELECT 'fact_sales', count(*)::BIGINT,
       count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL)::BIGINT,
       CAST(sum(amount) AS DECIMAL(24,2))
FROM ({FACT_ROWS_SQL})
"""

MART_COUNTS_SQL = f"""
SELECT 'dm_finance_sales' AS table_name, count(*)::BIGINT AS row_count FROM ({FACT_ROWS_SQL})
UNION ALL SELECT 'dm_marketing_customers', count(*)::BIGINT FROM ({CLEANSED_CUSTOMERS_SQL})
UNION ALL SELECT 'dm_hr_suppliers', count(*)::BIGINT FROM ({CLEANSED_SUPPLIERS_SQL})
"""
