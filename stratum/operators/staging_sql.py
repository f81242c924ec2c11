"""Reference SQL (DuckDB dialect) for the staged tables, as of 2024-03-05 14:07:09 UTC.

Used by the tests as an independent statement of what staging returns; the
raw tables are registered as views under their own names.
"""

_LOAD = "TIMESTAMP '2024-03-05 14:07:09' AS load_timestamp, 'SOURCE_SYSTEM' AS data_source"

STAGED_CUSTOMERS_SQL = f"""
SELECT id, trim(customer_id, ' ') AS customer_id, trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name, age, gender, city, state, registration_date,
       annual_income, total_orders, created_timestamp, {_LOAD}
FROM raw_customers WHERE customer_id IS NOT NULL AND customer_id <> ''
"""

STAGED_PRODUCTS_SQL = f"""
SELECT id, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
       category, brand, price, created_timestamp, {_LOAD}
FROM raw_products WHERE product_id IS NOT NULL AND product_id <> ''
"""

STAGED_TRANSACTIONS_SQL = f"""
SELECT id, trim(transaction_id, ' ') AS transaction_id, trim(customer_id, ' ') AS customer_id,
       trim(product_id, ' ') AS product_id, quantity, unit_price, transaction_date,
       created_timestamp, {_LOAD}
FROM raw_transactions WHERE transaction_id IS NOT NULL AND transaction_id <> ''
"""

STAGED_SUPPLIERS_SQL = f"""
SELECT id, trim(supplier_id, ' ') AS supplier_id, trim(supplier_name, ' ') AS supplier_name,
       email, city, created_timestamp, {_LOAD}
FROM raw_suppliers WHERE supplier_id IS NOT NULL AND supplier_id <> ''
"""

STAGING_COUNTS_SQL = """
SELECT 'staging_customers' AS table_name,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id <> '')::BIGINT AS rows_staged,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '')::BIGINT AS rows_dropped
FROM raw_customers
UNION ALL
SELECT 'staging_products',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id <> '')::BIGINT,
       count(*) FILTER (WHERE product_id IS NULL OR product_id = '')::BIGINT
FROM raw_products
UNION ALL
SELECT 'staging_transactions',
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND transaction_id <> '')::BIGINT,
       count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '')::BIGINT
FROM raw_transactions
UNION ALL
SELECT 'staging_suppliers',
       count(*) FILTER (WHERE supplier_id IS NOT NULL AND supplier_id <> '')::BIGINT,
       count(*) FILTER (WHERE supplier_id IS NULL OR supplier_id = '')::BIGINT
FROM raw_suppliers
"""
