"""Streaming jobs: each consumes everything available, then stops.

Every job takes ``(spark, source_dir)``; the stream reads the landing location
of one table -- a folder of arriving files, or a single stored file, which is
named through a one-file glob because a file stream needs a folder or a glob.
Progress and state live under the warehouse's ``_streams`` folder, so running
a job again resumes where it stopped: nothing is lost and nothing is written
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratum.entities import CUSTOMERS, ENTITIES, TRANSACTIONS
from stratum.functions import match_key
from stratum.operators import audit as au
from stratum.operators import cleanse as cl
from stratum.operators import marts as mt
from stratum.operators import runlog as rl
from stratum.operators import staging as st
from stratum.operators import star
from stratum.operators.versions import by_arrival
from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded
from stratum.plans.jobs import DEFAULT_AS_OF
from stratum.plans.pipeline import run_id_for
from stratum.sources.raw import read_raw
from stratum.sources.schemas import ETL_CONTROL_LOG, raw_schema
from stratum.sources.warehouse import Warehouse
from stratum.streaming.late_customers import WaitingSales, arrivals


def landing_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Where a table's files land: its folder, or a glob naming its one file."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isDirectory():
        return path
    return f"{source_dir.rstrip('/')}/{table}.[p]arquet"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, name: str, wh: Warehouse):
    query = writer.option("checkpointLocation", f"{wh.root}/_streams/{name}").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_stream(df: DataFrame, table: str, name: str, wh: Warehouse) -> DataFrame:
    """Append a row-wise stream to a warehouse table that batch loads write too.

    Each micro-batch has its own folder in the table, so repeating it after a failure
    replaces it. Returns the whole table.
    """
    _run(df.writeStream.foreachBatch(lambda rows, i: wh.append_batch(rows, table, name, i)), name, wh)
    return wh.read(table) if wh.exists(table) else df.sparkSession.createDataFrame([], df.schema)


def held_fixed(wh: Warehouse, name: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A stream's own copy of a lookup table: built at its first start, reused at every restart."""
    path = f"{wh.root}/_streams/{name}_{table}"
    files, done = wh._fs(f"{path}/_SUCCESS")
    if not files.exists(done):
        build().write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(wh.schemas[table]).parquet(path)


def upsert_stream(agg: DataFrame, changes_path: str, name: str, wh: Warehouse) -> None:
    """Run a stateful aggregation; write each batch's changed rows under its batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/_batch={batch_id}")

    _run(agg.writeStream.outputMode("update").foreachBatch(write_batch), name, wh)


def current_rows(spark: SparkSession, changes_path: str, keys: list[str], schema) -> DataFrame:
    """The latest written change of every key."""
    full = StructType(schema.fields + [StructField("_batch", LongType())])
    changes = spark.read.schema(full).option("basePath", changes_path).parquet(changes_path)
    latest = changes.groupBy(*[F.col(k) for k in keys]).agg(F.max("_batch").alias("_batch"))
    return changes.join(latest, [changes[k].eqNullSafe(latest[k]) for k in keys] + [changes["_batch"] == latest["_batch"]], "left_semi").drop("_batch")


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.in_shared_folder(spark)


def _as_of(as_of: datetime | None) -> datetime:
    return as_of or DEFAULT_AS_OF


def stream_stage_transactions(spark, source_dir, as_of=None, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stage raw transactions as they land; append to the staging table."""
    wh = _warehouse(spark, warehouse)
    raw = read_stream(spark, landing_path(spark, source_dir, "raw_transactions"), raw_schema(TRANSACTIONS), max_files_per_trigger)
    return append_stream(st.stage(raw, TRANSACTIONS, _as_of(as_of)), "staging_transactions", "stage_transactions", wh)


def stream_cleanse_transactions(spark, source_dir, as_of=None, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stage, cleanse and score transactions as they land; append to the ODS table."""
    wh = _warehouse(spark, warehouse)
    as_of = _as_of(as_of)
    raw = read_stream(spark, landing_path(spark, source_dir, "raw_transactions"), raw_schema(TRANSACTIONS), max_files_per_trigger)
    ods = cl.cleanse_transactions(st.stage(raw, TRANSACTIONS, as_of), as_of)
    return append_stream(ods, "ods_transactions", "cleanse_transactions", wh)


def _static_keys(ods: DataFrame, key: str) -> tuple[DataFrame, bool]:
    return bounded(ods.select(match_key(key).alias("_k")).distinct(), MAX_BROADCAST_ROWS)


def orphan_findings_stream(staged_tx: DataFrame, ods_customers: DataFrame, ods_products: DataFrame, run_id: str) -> DataFrame:
    """Referential findings of arriving staged transactions against a fixed store.

    A blank key gets a NULL match key, which never matches, so one anti-join
    flags both blank and unknown keys.
    """
    parts = []
    for field, ods, not_found in (
        ("customer_id", ods_customers, "NOT_FOUND_IN_ODS_CUSTOMERS"),
        ("product_id", ods_products, "NOT_FOUND_IN_ODS_PRODUCTS"),
    ):
        keys, fits = _static_keys(ods, field)
        k = match_key(field)
        rows = staged_tx.withColumn("_k", F.when(k != "", k))
        flagged = rows.join(F.broadcast(keys) if fits else keys, "_k", "left_anti")
        parts.append(
            flagged.select(
                F.lit(run_id).alias("audit_run_id"),
                F.lit("transactions").alias("table_name"),
                F.trim("transaction_id").alias("record_id"),
                F.lit(field).alias("field_name"),
                F.lit("REFERENTIAL_MISMATCH").alias("issue_type"),
                F.col(field).alias("original_value"),
                F.lit(not_found).alias("cleaned_value"),
                F.lit("CRITICAL").alias("severity_level"),
                F.lit(au.PROCESS_NAME).alias("process_name"),
            )
        )
    return parts[0].unionByName(parts[1])


def stream_orphan_audit(spark, source_dir, as_of=None, run_id=None, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Flag arriving transactions with an unknown customer or product, continuously."""
    wh = _warehouse(spark, warehouse)
    as_of = _as_of(as_of)
    run_id = run_id or run_id_for(as_of)
    ods = {}
    for name in ("customers", "products"):
        e = ENTITIES[name]
        staged = st.stage(read_raw(spark, source_dir, e), e, as_of)
        ods[name] = held_fixed(wh, "orphan_audit", e.ods_table, partial(cl.CLEANSERS[name], staged, as_of))
    raw = read_stream(spark, landing_path(spark, source_dir, "raw_transactions"), raw_schema(TRANSACTIONS), max_files_per_trigger)
    findings = orphan_findings_stream(st.stage(raw, TRANSACTIONS, as_of), ods["customers"], ods["products"], run_id)
    return append_stream(findings, "stream_orphan_findings", "orphan_audit", wh)


def stream_run_log(spark, source_dir, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Keep each stage execution's current status from the stage log as a stream."""
    wh = _warehouse(spark, warehouse)
    events = read_stream(spark, landing_path(spark, source_dir, "etl_control_log"), ETL_CONTROL_LOG, max_files_per_trigger)
    folded = rl.run_log(events)
    path = f"{wh.root}/control/run_log_changes"
    upsert_stream(folded, path, "run_log", wh)
    schema = rl.run_log(spark.createDataFrame([], ETL_CONTROL_LOG)).schema
    return current_rows(spark, path, ["process_name", "start_time"], schema)


def stream_daily_revenue(spark, source_dir, as_of=None, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Keep revenue per sale date current while transactions land, late ones included.

    The aggregation keeps one state row per sale date and has no watermark, so
    a row arriving any time after its sale date is still counted.
    """
    wh = _warehouse(spark, warehouse)
    as_of = _as_of(as_of)
    dims = {}
    for name, build, table in (
        ("customers", star.dim_customer, "dim_customer"),
        ("products", star.dim_product, "dim_product"),
    ):
        staged = st.stage(read_raw(spark, source_dir, name), ENTITIES[name], as_of)
        dims[name] = held_fixed(wh, "daily_revenue", table, partial(build, cl.CLEANSERS[name](staged, as_of)))
    dc, dp = dims["customers"], dims["products"]
    raw = read_stream(spark, landing_path(spark, source_dir, "raw_transactions"), raw_schema(TRANSACTIONS), max_files_per_trigger)
    ods = cl.cleanse_transactions(st.stage(raw, TRANSACTIONS, as_of), as_of)
    fact = star.counted_sales(ods, dc, dp)
    revenue = mt.daily_revenue(fact)
    path = f"{wh.root}/dm/daily_revenue_changes"
    upsert_stream(revenue, path, "daily_revenue", wh)
    return current_rows(spark, path, ["transaction_date"], revenue.schema)


def stream_late_customers(
    spark,
    source_dir,
    as_of=None,
    warehouse=None,
    max_files_per_trigger=None,
    patience: timedelta = timedelta(hours=72),
    disorder: timedelta = timedelta(days=3),
) -> DataFrame:
    """Sales whose customer is still unknown ``patience`` after the sale, both read as streams.

    Customers may arrive up to ``disorder`` out of order. Sales that still wait when the
    streams end are in the result, as no customer came for them; should one arrive before a
    later call, and be in time, they leave it again.
    """
    wh = _warehouse(spark, warehouse)
    as_of = _as_of(as_of)

    def staged(entity):
        landing = landing_path(spark, source_dir, f"raw_{entity.name}")
        return st.stage(read_stream(spark, landing, raw_schema(entity), max_files_per_trigger), entity, as_of)

    customers = cl.cleanse_customers(by_arrival(staged(CUSTOMERS)), as_of)
    waiting = WaitingSales(wh, "late_customers", disorder)
    rows = arrivals(staged(TRANSACTIONS), customers, patience)
    _run(rows.writeStream.foreachBatch(waiting.advance), "late_customers", wh)
    return waiting.late_sales()
