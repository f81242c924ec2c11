"""Latest versions and version history of rows that were sent more than once.

Both functions read cleansed rows whose ``id`` is a pair of arrival time and raw id
(see :func:`by_arrival`), so the later of two rows is the one with the greater id;
a missing arrival time counts as the earliest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import parse_sale_date
from stratum.operators.star import sale_amount
from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded, materialize, salted_join
from stratum.plans.ranking import number_rows


def by_arrival(staged: DataFrame) -> DataFrame:
    """Staged rows with the arrival time put in front of their id."""
    return staged.withColumn("id", F.struct("created_timestamp", "id"))


def _mark_known(
    sales: DataFrame, ref: str, keys: DataFrame, key: str, name: str, max_broadcast_rows: int
) -> DataFrame:
    known = keys.select(F.lower(key).alias(ref)).distinct().withColumn(name, F.lit(True))
    known, small = bounded(known, max_broadcast_rows)
    joined = (
        sales.join(F.broadcast(known), ref, "left")
        if small
        else salted_join(sales, known, ref, "left", ["transaction_ref"])
    )
    return joined.withColumn(name, F.coalesce(name, F.lit(False)))


def deduplicated_sales(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each transaction once, as its latest row states it.

    ``versions`` counts its rows; ``corrected`` tells whether any two of them disagree.
    Versions are folded by partial aggregation, so a transaction sent a million times
    never gathers in one task.
    """
    stated = F.struct(
        F.lower("customer_id").alias("customer_ref"),
        F.lower("product_id").alias("product_ref"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        parse_sale_date("transaction_date").alias("transaction_date"),
    )
    rows = transactions.select(F.lower("transaction_id").alias("transaction_ref"), "id", stated.alias("stated"))
    latest = rows.groupBy("transaction_ref").agg(
        F.max(F.struct("id", "stated")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
        (~F.min("stated").eqNullSafe(F.max("stated"))).alias("corrected"),
    )
    sales = materialize(
        latest.select("transaction_ref", "latest.id.id", "latest.stated.*", "versions", "corrected")
    )
    sales = _mark_known(sales, "customer_ref", customers, "customer_id", "known_customer", max_broadcast_rows)
    sales = _mark_known(sales, "product_ref", products, "product_id", "known_product", max_broadcast_rows)
    return sales.select(
        "transaction_ref",
        "id",
        "customer_ref",
        "product_ref",
        "quantity",
        "unit_price",
        "transaction_date",
        sale_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        "known_customer",
        "known_product",
        "versions",
        "corrected",
    )


def customer_history(customers: DataFrame) -> DataFrame:
    """One row per version of a customer, with the period it was valid.

    Neighbouring rows with equal attributes are one version. Rows are numbered per
    customer in ranges of arrival time and compared with their neighbour by an
    equi-join on that number, so a key that holds a large share of all rows is spread.
    """
    attributes = F.struct(
        "first_name", "last_name", F.col("age").try_cast("int").alias("age"), "gender", "city", "state"
    )
    rows = customers.select(F.lower("customer_id").alias("customer_ref"), "id.*", attributes.alias("now"))
    numbered = materialize(
        number_rows(rows, ["created_timestamp", "id"], "row", partition_by=["customer_ref"])
    )
    before = numbered.select("customer_ref", (F.col("row") + 1).alias("row"), F.col("now").alias("before"))
    starts = numbered.join(before, ["customer_ref", "row"], "left").where(~F.col("now").eqNullSafe(F.col("before")))
    starts = materialize(starts.select("customer_ref", "row", "created_timestamp", "now"))
    versions = materialize(number_rows(starts, ["row"], "version", partition_by=["customer_ref"]))
    following = versions.select(
        "customer_ref",
        (F.col("version") - 1).alias("version"),
        F.col("created_timestamp").alias("valid_to"),
        F.lit(True).alias("followed"),
    )
    return versions.join(following, ["customer_ref", "version"], "left").select(
        "customer_ref",
        F.col("version").cast("int").alias("version"),
        "now.*",
        F.col("created_timestamp").alias("valid_from"),
        "valid_to",
        F.col("followed").isNull().alias("is_current"),
    )


# Days before every date: of sales without a date, and of versions without a start.
_NO_SALE_DAY = -(2**31)
_EARLIEST_DAY = _NO_SALE_DAY + 1


def _utc_day(instant: Column) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / 86400).cast("int")


def point_in_time_sales(sales: DataFrame, history: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Each sale with its customer's attributes as they were at the end of the sale date.

    ``sales`` is a result of :func:`deduplicated_sales`, ``history`` one of
    :func:`customer_history`. A sale without a date, or older than its customer's first
    version, takes version 1 and is not ``in_period``; one without a known customer keeps
    NULL attributes.

    The version in force is looked up once per customer and sale day. So a customer's rows
    in the window are at most the days it has, however many sales or versions it holds.
    """
    version = F.struct("version", "age", "gender", "city", "state")
    changes = (
        history.withColumn("day", F.coalesce(_utc_day(F.col("valid_from")), F.lit(_EARLIEST_DAY)))
        .groupBy("customer_ref", "day")
        .agg(F.max(version).alias("latest"), F.min(version).alias("earliest"))
    )
    dated = sales.select(
        "transaction_ref",
        "transaction_date",
        "amount",
        "customer_ref",
        F.coalesce(F.unix_date("transaction_date"), F.lit(_NO_SALE_DAY)).alias("day"),
    )
    asked = dated.select("customer_ref", "day").distinct().withColumn("asked", F.lit(True))
    days = Window.partitionBy("customer_ref").orderBy("day")
    in_force = (
        asked.join(changes, ["customer_ref", "day"], "full")
        .withColumn("current", F.last("latest", ignorenulls=True).over(days))
        .withColumn("first", F.min("earliest").over(Window.partitionBy("customer_ref")))
        .where("asked and first is not null")
        .select(
            F.struct("customer_ref", "day").alias("_sold"),
            F.coalesce("current", "first").alias("held"),
            F.col("current").isNotNull().alias("in_period"),
        )
    )
    in_force, small = bounded(in_force, max_broadcast_rows)
    dated = dated.withColumn("_sold", F.struct("customer_ref", "day"))
    joined = (
        dated.join(F.broadcast(in_force), "_sold", "left")
        if small
        else salted_join(dated, in_force, "_sold", "left", ["transaction_ref"])
    )
    return joined.select(
        "transaction_ref", "customer_ref", "transaction_date", "amount", "held.*", "in_period"
    )
