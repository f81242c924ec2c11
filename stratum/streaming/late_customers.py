"""Sales whose customer does not become known in time, while both keep arriving.

Sales and customers are read as one stream. A sale waits until a customer with its key
appears that was created by the sale's deadline, or until no such customer can arrive any
more. Customers may come long before their sales and have no end of validity, so the state
is kept as two tables instead of a stream-to-stream join, which would hold every customer
row: the earliest creation time per customer key, and the sales still waiting. One key may
then belong to a third of all sales, and rows without a creation time need no exception.

The state has two places that take turns: batch *n* reads the one of batch *n - 1* and
overwrites the other. Repeating a stopped batch so finds its input intact, and the storage
does not grow with the number of batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import match_key
from stratum.plans.joins import MAX_BROADCAST_ROWS, salted_join
from stratum.sources.warehouse import Warehouse

TABLE = "late_customer_sales"
COLUMNS = ["id", "transaction_id", "customer_id", "created_timestamp"]
# Creation times in microseconds: before every customer, and after every deadline.
_ALWAYS = -(2**63)
_NEVER = 2**63 - 1

_SALES = "id long, transaction_id string, customer_id string, created_timestamp timestamp, key string, deadline long"
_KNOWN = "key string, earliest long"
_CLOCK = "batch long, newest long"


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def arrivals(staged_sales: DataFrame, ods_customers: DataFrame, patience: timedelta) -> DataFrame:
    """Sales and customers as one stream; a customer row has no ``deadline``.

    ``ods_customers`` has the creation time in its id (see
    :func:`~stratum.operators.versions.by_arrival`).
    """
    key = match_key("customer_id")
    sales = staged_sales.select(
        *COLUMNS,
        F.when(key != "", key).alias("key"),
        F.coalesce(F.unix_micros("created_timestamp") + _micros(patience), F.lit(_NEVER)).alias("deadline"),
    )
    customers = ods_customers.select(
        F.col("id.id").alias("id"),
        F.lit(None).cast("string").alias("transaction_id"),
        "customer_id",
        F.col("id.created_timestamp").alias("created_timestamp"),
        key.alias("key"),
        F.lit(None).cast("long").alias("deadline"),
    )
    return sales.unionByName(customers)


class WaitingSales:
    """State of the stream in a warehouse; :meth:`advance` takes one micro-batch."""

    def __init__(self, wh: Warehouse, name: str, disorder: timedelta, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.wh, self.name = wh, name
        self.disorder = _micros(disorder)
        self.max_broadcast_rows = max_broadcast_rows

    def _read(self, spark: SparkSession, turn: int, part: str, schema: str) -> DataFrame:
        path = f"{self.wh.root}/_streams/{self.name}_state/{turn % 2}/{part}"
        files, place = self.wh._fs(f"{path}/_SUCCESS")
        return spark.read.schema(schema).parquet(path) if files.exists(place) else spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, turn: int, part: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.wh.root}/_streams/{self.name}_state/{turn % 2}/{part}")

    def advance(self, batch: DataFrame, number: int) -> None:
        """Learn the batch's customers, then decide on every sale that can be decided."""
        spark = batch.sparkSession
        batch = batch.persist()
        before = self._read(spark, number - 1, "clock", _CLOCK).where(F.col("batch") == number - 1).first()

        earliest = F.coalesce(F.unix_micros("created_timestamp"), F.lit(_ALWAYS)).alias("earliest")
        arrived = batch.where("deadline is null").select("key", earliest)
        newest = max(arrived.agg(F.max("earliest")).first()[0] or _ALWAYS, before.newest if before else _ALWAYS)
        known = self._read(spark, number - 1, "known", _KNOWN).unionByName(arrived)
        self._write(known.groupBy("key").agg(F.min("earliest").alias("earliest")), number, "known")
        known = self._read(spark, number, "known", _KNOWN)
        keys = known.count()

        waiting = self._read(spark, number - 1, "sales", f"{_SALES}, late boolean").where("not late").drop("late")
        sales = waiting.unionByName(batch.where("deadline is not null"))
        joined = (
            sales.join(F.broadcast(known), "key", "left")
            if keys <= self.max_broadcast_rows
            else salted_join(sales, known, "key", "left", ["id"])
        )
        open_sales = joined.where("earliest is null or earliest > deadline")
        # Customers created up to ``disorder`` before the newest one may still arrive.
        late = F.col("key").isNull() | (F.col("deadline") < F.lit(max(newest, _ALWAYS + self.disorder) - self.disorder))
        self._write(open_sales.select(*sales.columns, late.alias("late")), number, "sales")
        decided = self._read(spark, number, "sales", f"{_SALES}, late boolean").where("late")
        self.wh.append_batch(decided.select(*COLUMNS), TABLE, self.name, number)
        self._write(spark.createDataFrame([(number, newest)], _CLOCK).coalesce(1), number, "clock")
        batch.unpersist()

    def late_sales(self) -> DataFrame:
        """All late sales if nothing more arrives: those decided, and those still waiting."""
        spark = self.wh.spark
        clocks = [self._read(spark, turn, "clock", _CLOCK).first() for turn in (0, 1)]
        last = max((c.batch for c in clocks if c), default=None)
        if last is None:
            return spark.createDataFrame([], _SALES).select(*COLUMNS)
        waiting = self._read(spark, last, "sales", f"{_SALES}, late boolean").where("not late")
        return self.wh.read(TABLE).select(*COLUMNS).unionByName(waiting.select(*COLUMNS))
