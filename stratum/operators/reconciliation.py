"""How much of the sales fact's revenue is certain, per month.

The fact repeats a sale for every customer or product row that shares its key, keeps
replaced rows of a transaction, and works with capped and defaulted values. Finance sees
here what each of these adds to a month's revenue.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import digit_value, is_digits, is_number, match_key, money_cents, parse_sale_date
from stratum.functions.repair import AMOUNT_MAX, MONEY_MAX, QUANTITY_MAX
from stratum.operators.cleanse import cleanse_transactions
from stratum.operators.star import sale_amount
from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded, salted_join

CLASSES = ("repeated_keys", "superseded", "capped", "defaulted", "confirmed")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _with_repairs(staged: DataFrame) -> DataFrame:
    """Staged transactions whose id also carries the arrival time and what cleansing will repair."""
    quantity, price = F.col("quantity"), F.col("unit_price")
    cents = price.try_cast("decimal(38,2)")
    above = (is_digits(quantity) & (digit_value(quantity) > QUANTITY_MAX)) | (
        is_number(price) & (cents.isNull() | (cents > F.lit(MONEY_MAX)))
    )
    usable = _true(is_digits(quantity) & (digit_value(quantity) > 0)) & _true(money_cents(price) > 0)
    return staged.withColumn(
        "id", F.struct("created_timestamp", "id", _true(above).alias("cut"), (~usable).alias("defaulted"))
    )


def _matches(sales: DataFrame, ods: DataFrame, key: str, name: str, max_broadcast_rows: int) -> DataFrame:
    """``sales`` with the number of fact rows that one side's key gives each of them."""
    per_key = ods.groupBy(match_key(key).alias(key)).agg(F.count(F.lit(1)).alias(name))
    per_key, small = bounded(per_key, max_broadcast_rows)
    joined = sales.join(F.broadcast(per_key), key, "left") if small else salted_join(sales, per_key, key, "left", ["id"])
    return joined.withColumn(name, F.coalesce(name, F.lit(1)))


def revenue_reconciliation(
    staged_transactions: DataFrame,
    ods_customers: DataFrame,
    ods_products: DataFrame,
    as_of: datetime,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Revenue of the sales fact per month, split into the five ``CLASSES``.

    Repeated keys are counted, not joined out, so no fact row is formed. A transaction's
    latest row is found by partial aggregation; whatever the other rows sold is superseded,
    which follows from the two totals without telling the rows apart.
    """
    ods = cleanse_transactions(_with_repairs(staged_transactions), as_of)
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)")
    sales = ods.select(
        "id",
        match_key("customer_id").alias("customer_id"),
        match_key("product_id").alias("product_id"),
        F.lower("transaction_id").alias("transaction_ref"),
        F.trunc(parse_sale_date("transaction_date"), "month").alias("month"),
        sale_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        (F.col("id.cut") | (product > F.lit(AMOUNT_MAX))).alias("capped"),
    )
    counted = _matches(sales, ods_customers, "customer_id", "customers", max_broadcast_rows)
    counted = _matches(counted, ods_products, "product_id", "products", max_broadcast_rows)
    all_rows = counted.groupBy("month").agg(
        F.sum(F.col("amount") * (F.col("customers") * F.col("products"))).alias("revenue"),
        F.sum("amount").alias("once"),
    )
    latest = sales.groupBy("transaction_ref").agg(F.max(F.struct("id", "month", "amount", "capped")).alias("last"))
    reason = (
        F.when(F.col("last.capped"), "capped").when(F.col("last.id.defaulted"), "defaulted").otherwise("confirmed")
    )
    kept = latest.groupBy(F.col("last.month").alias("month")).agg(
        F.sum("last.amount").alias("latest"),
        *[F.sum(F.when(reason == name, F.col("last.amount"))).alias(name) for name in CLASSES[2:]],
    )
    none = F.lit(0).cast("decimal(24,2)")
    latest_total = F.coalesce("latest", none)
    split = {
        "revenue": F.col("revenue"),
        "repeated_keys": F.col("revenue") - F.col("once"),
        "superseded": F.col("once") - latest_total,
    } | {name: F.coalesce(name, none) for name in CLASSES[2:]}
    months = all_rows.join(kept.withColumnRenamed("month", "_month"), F.col("month").eqNullSafe(F.col("_month")), "left")
    return months.select("month", *[value.cast("decimal(24,2)").alias(name) for name, value in split.items()])
