"""Reference SQL (DuckDB dialect) for the mart reports."""

from stratum.operators.star_sql import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_ROWS_SQL

DAILY_REVENUE_SQL = f"""
SELECT transaction_date, count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity,
       CAST(sum(amount) AS DECIMAL(24,2)) AS revenue
FROM ({FACT_ROWS_SQL}) GROUP BY transaction_date
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT dp.category, count(*)::BIGINT AS sales, sum(f.quantity)::BIGINT AS quantity,
       CAST(sum(f.amount) AS DECIMAL(24,2)) AS revenue
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON f.product_key = dp.product_key
GROUP BY dp.category
"""

REVENUE_BY_STATE_SQL = f"""
SELECT dc.state, count(*)::BIGINT AS sales, sum(f.quantity)::BIGINT AS quantity,
       CAST(sum(f.amount) AS DECIMAL(24,2)) AS revenue, count(DISTINCT f.customer_key)::BIGINT AS customers
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIM_CUSTOMER_SQL}) dc ON f.customer_key = dc.customer_key
GROUP BY dc.state
"""

PRODUCT_POPULARITY_SQL = f"""
WITH per_ref AS (
  SELECT lower(dp.product_id) AS product_ref, sum(f.quantity)::BIGINT AS quantity, count(*)::BIGINT AS sales,
         CAST(sum(f.amount) AS DECIMAL(24,2)) AS revenue
  FROM ({FACT_ROWS_SQL}) f JOIN ({DIM_PRODUCT_SQL}) dp ON f.product_key = dp.product_key
  GROUP BY lower(dp.product_id)
)
SELECT CAST(rank AS INTEGER) AS rank, product_ref, quantity, sales, revenue FROM (
  SELECT row_number() OVER (ORDER BY quantity DESC, product_ref COLLATE "C" ASC) AS rank, * FROM per_ref
) WHERE rank <= 20
"""

UNMATCHED_SALES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*)::BIGINT AS sales,
       count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS no_customer,
       count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS no_product,
       CAST(coalesce(sum(amount) FILTER (WHERE customer_key IS NULL OR product_key IS NULL), 0) AS DECIMAL(24,2))
         AS unmatched_amount
FROM ({FACT_ROWS_SQL}) GROUP BY 1
"""
