"""Operational store to the star schema and the departmental marts.

Dimensions hold one row per ODS row (duplicate business keys are not merged)
with a dense surrogate key numbered in raw-id order. The fact looks up both
surrogate keys by match key -- unmatched keys stay NULL and the row is kept; a
key held by two dimension rows doubles the transaction -- parses the sale date
and computes the line amount. Lookups broadcast a dimension's keys only after
measuring them; a larger dimension is joined with its hot keys salted. Reports take the
fact with one row per transaction and its number of matches (:func:`counted_sales`).

The marts are full copies: finance gets the fact, marketing the customer
dimension, HR the cleansed suppliers (bypassing the warehouse layer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import match_key, parse_sale_date, trim_spaces
from stratum.functions.repair import AMOUNT_MAX
from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded, materialize, salted_join
from stratum.plans.ranking import number_rows
from stratum.sources.parquet_files import parquet_files
from stratum.sources.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from stratum.sources.warehouse import Warehouse

# Fact rows that a task forms and writes, about, and the most tasks they are spread over.
ROWS_PER_TASK = 2_000_000
MAX_WRITE_TASKS = 1024
# Keys of a dimension that a block of the fact lists at most.
BLOCK_KEYS = 500
# Fact rows that are formed from blocks at a time, unless a single block has more.
UNFOLDED_ROWS = 250_000
SALE_COLUMNS = ("transaction_id", "quantity", "unit_price", "transaction_date", "amount")


@dataclass(frozen=True)
class Side:
    """A dimension as a sale sees it: its business and surrogate key, and columns of the lookup."""

    field: str
    key: str
    ref: str  # the sale's match key
    rows: str  # dimension rows with that key
    keys: str  # surrogate keys of these rows
    place: str  # number of one of them, from 0


CUSTOMER = Side("customer_id", "customer_key", "customer_ref", "customers", "customer_keys", "_customer_place")
PRODUCT = Side("product_id", "product_key", "product_ref", "products", "product_keys", "_product_place")


def _shape(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def dim_customer(ods_customers: DataFrame) -> DataFrame:
    rows = ods_customers.select(
        "id",
        trim_spaces("customer_id").alias("customer_id"),
        "first_name",
        "last_name",
        F.col("age").try_cast("int").alias("age"),
        "gender",
        "city",
        "state",
    )
    return _shape(number_rows(rows, ["id"], "customer_key"), DIM_CUSTOMER)


def dim_product(ods_products: DataFrame) -> DataFrame:
    rows = ods_products.select(
        "id", trim_spaces("product_id").alias("product_id"), "product_name", "category", "brand"
    )
    return _shape(number_rows(rows, ["id"], "product_key"), DIM_PRODUCT)


def sale_amount(quantity, unit_price):
    """quantity x unit price, capped at the largest decimal(14,2)."""
    product = quantity.cast("decimal(10,0)") * unit_price.cast("decimal(12,2)")
    return F.least(product, F.lit(AMOUNT_MAX).cast("decimal(14,2)")).cast("decimal(14,2)")


def _look_up(sales: DataFrame, dim: DataFrame, side: Side, max_broadcast_rows: int) -> DataFrame:
    """Add the number of dimension rows with a sale's match key, and the first of their surrogate keys."""
    per_key = dim.groupBy(match_key(side.field).alias(side.ref)).agg(
        F.count(F.lit(1)).alias(side.rows), F.min(side.key).alias(side.key)
    )
    per_key, small = bounded(per_key, max_broadcast_rows)
    if small:
        joined = sales.join(F.broadcast(per_key), side.ref, "left")
    elif sales.isStreaming:  # a stream cannot be measured for hot keys
        joined = sales.join(per_key, side.ref, "left")
    else:
        joined = salted_join(sales, per_key, side.ref, "left", ["id"])
    return joined.withColumn(side.rows, F.coalesce(side.rows, F.lit(0)))


def _looked_up(
    ods_transactions: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, strict: bool, max_broadcast_rows: int
) -> DataFrame:
    """One row per transaction with both lookups done."""
    sales = ods_transactions.select(
        "id",
        "transaction_id",
        match_key("customer_id").alias(CUSTOMER.ref),
        match_key("product_id").alias(PRODUCT.ref),
        "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        parse_sale_date("transaction_date", strict).alias("transaction_date"),
        sale_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
    )
    return _look_up(_look_up(sales, dim_cust, CUSTOMER, max_broadcast_rows), dim_prod, PRODUCT, max_broadcast_rows)


def counted_sales(
    ods_transactions: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The fact with one row per transaction: ``customers`` and ``products`` count its matches.

    A row stands for ``customers`` x ``products`` fact rows, where no match counts as one.
    Reports read this form: where many transactions and many dimension rows share a key,
    the fact grows with the product of the two, and this does not.
    """
    return _looked_up(ods_transactions, dim_cust, dim_prod, strict, max_broadcast_rows).drop(CUSTOMER.key, PRODUCT.key)


def _with_matches(sales: DataFrame, dim: DataFrame, side: Side, max_broadcast_rows: int) -> DataFrame:
    """Add ``side.keys``, the surrogate keys of a sale's matches, or one NULL where it has none.

    Only keys that several dimension rows share are joined again. A sale comes once for every
    ``BLOCK_KEYS`` of its matches; ``side.place`` is the number of the first of them, from 0.
    """
    same = Window.partitionBy(side.ref)
    shared = (
        dim.select(match_key(side.field).alias(side.ref), F.col(side.key).alias("_key"))
        .withColumn("_n", F.count(F.lit(1)).over(same))
        .where(F.col("_n") > 1)
        .select(side.ref, "_key", (F.row_number().over(same.orderBy("_key")) - 1).alias(side.place))
    )
    shared, small = bounded(shared, max_broadcast_rows)
    shared = shared.groupBy(side.ref, F.floor(F.col(side.place) / BLOCK_KEYS).alias("_block")).agg(
        F.sort_array(F.collect_list("_key")).alias(side.keys), F.min(side.place).alias(side.place)
    )
    several = F.col(side.rows) > 1
    if small:
        # Sales with a single match get no key here, so they pass by the join.
        sales = sales.withColumn(side.ref, F.when(several, F.col(side.ref)))
        matched = sales.join(F.broadcast(shared), side.ref, "left")
    else:
        matched = salted_join(sales.where(several), shared, side.ref, "inner", ["id"])
        matched = matched.unionByName(sales.where(~several), allowMissingColumns=True)
    return matched.withColumns(
        {side.keys: F.coalesce(side.keys, F.array(side.key)), side.place: F.coalesce(side.place, F.lit(0))}
    ).drop("_block", side.key)


def _blocks(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, max_broadcast_rows: int) -> DataFrame:
    sales = _with_matches(sales, dim_cust, CUSTOMER, max_broadcast_rows)
    return _with_matches(sales, dim_prod, PRODUCT, max_broadcast_rows)


def fact_rows(
    ods_transactions: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows before the sale key is assigned (keeps the raw ``id``).

    Each lookup is broadcast when measured within bound; otherwise it is a shuffle join
    with hot keys salted.
    """
    sales = _looked_up(ods_transactions, dim_cust, dim_prod, strict, max_broadcast_rows)
    rows = _blocks(sales, dim_cust, dim_prod, max_broadcast_rows)
    for side in (CUSTOMER, PRODUCT):
        rows = rows.withColumn(side.key, F.explode(side.keys))
    return rows.select("id", *[f.name for f in FACT_SALES.fields if f.name != "sale_key"])


def fact_blocks(
    ods_transactions: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The sales fact in blocks: a transaction with lists of its customer and product keys.

    A block stands for a fact row per pair of the two. Their sale keys start at ``first_key``;
    the next product's is one higher, the next customer's ``step`` higher.

    Transactions are numbered before they meet the dimension rows that share a key: each takes
    as many numbers as it will have rows. These rows, which can be many times the transactions,
    are then neither shuffled nor sorted. They decide how many tasks the transactions are
    spread over: by the bytes of the transactions, few tasks would write them all. Numbering
    reads its input three times (bounds, range counts, keys), so the transactions are
    materialized first.
    """
    sales = _looked_up(ods_transactions, dim_cust, dim_prod, strict, max_broadcast_rows)
    products = F.greatest(PRODUCT.rows, F.lit(1))
    sales = materialize(sales.withColumn("_rows", F.greatest(CUSTOMER.rows, F.lit(1)) * products))
    tasks = (sales.agg(F.sum("_rows")).first()[0] or 0) // rows_per_task
    tasks = min(tasks, MAX_WRITE_TASKS) if tasks > 1 else None
    numbered = number_rows(sales, ["id"], "_first", copies="_rows", tasks=tasks)
    first_key = F.col("_first") + F.col(CUSTOMER.place) * products + F.col(PRODUCT.place)
    return _blocks(numbered, dim_cust, dim_prod, max_broadcast_rows).select(
        first_key.alias("first_key"), products.alias("step"), CUSTOMER.keys, PRODUCT.keys, *SALE_COLUMNS
    )


def fact_sales(
    ods_transactions: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    strict: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The sales fact with a dense ``sale_key`` in (raw id, customer, product) order."""
    rows = fact_blocks(ods_transactions, dim_cust, dim_prod, strict, max_broadcast_rows, rows_per_task)
    for side in (CUSTOMER, PRODUCT):
        rows = rows.select("*", F.posexplode(side.keys).alias(side.place, side.key))
    sale_key = F.col("first_key") + F.col(CUSTOMER.place) * F.col("step") + F.col(PRODUCT.place)
    return _shape(rows.withColumn("sale_key", sale_key), FACT_SALES)


def _rows_of(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """All fact rows of some blocks, block by block."""
    keys = {side.key: blocks.column(side.keys) for side in (CUSTOMER, PRODUCT)}
    n_customers, n_products = (k.value_lengths().to_numpy().astype("int64") for k in keys.values())
    sizes = n_customers * n_products
    block = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    customer, product = (place, 0) if n_products.max() == 1 else np.divmod(place, n_products[block])
    first_key, step = (blocks.column(name).to_numpy() for name in ("first_key", "step"))
    columns = {name: blocks.column(name).take(pa.array(block)) for name in SALE_COLUMNS}
    columns["sale_key"] = pa.array(first_key[block] + customer * step[block] + product)
    for (name, lists), listed, at in zip(keys.items(), (n_customers, n_products), (customer, product)):
        columns[name] = lists.flatten().take(pa.array((np.cumsum(listed) - listed)[block] + at))
    return pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in FACT_SALES.fields})


def unfold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`fact_sales` that :func:`fact_blocks` stand for, formed a column at a time."""
    for batch in batches:
        sizes = [batch.column(side.keys).value_lengths().to_numpy().astype("int64") for side in (CUSTOMER, PRODUCT)]
        ends = np.cumsum(sizes[0] * sizes[1])
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + UNFOLDED_ROWS, "right")))
            yield _rows_of(batch.slice(start, stop - start))
            start = stop


def fact_files(blocks: DataFrame) -> DataFrame:
    """The rows of :func:`fact_sales` as whole Parquet files, formed and encoded from its blocks."""
    return blocks.mapInArrow(lambda batches: parquet_files(unfold(batches), "sale_key"), "content binary")


def mart_finance_sales(wh: Warehouse) -> tuple[DataFrame, int]:
    """Publish the stored sales fact as the finance mart; the stored copy and its rows."""
    return wh.refresh_from_table("fact_sales", "dm_finance_sales")


def mart_marketing_customers(dim_cust: DataFrame) -> DataFrame:
    return _shape(dim_cust, DIM_CUSTOMER)


def mart_hr_suppliers(ods_suppliers: DataFrame) -> DataFrame:
    return ods_suppliers.select(
        "id",
        "supplier_id",
        "supplier_name",
        "email",
        "city",
        "data_quality_score",
        "cleaning_status",
        "processed_timestamp",
    )
