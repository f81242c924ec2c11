"""Storage layout of the layered warehouse.

A :class:`Warehouse` is a folder of Parquet tables, one sub-folder per layer::

    <root>/staging/staging_customers      full refresh
    <root>/ods/ods_customers              full refresh
    <root>/dwh/dim_customer, fact_sales   full refresh
    <root>/dm/dm_finance_sales ...        full refresh
    <root>/control/data_quality_audit     partitioned by audit_run_id
    <root>/control/data_quality_summary   partitioned by audit_run_id
    <root>/control/etl_control_log        append-only stage events

Every layer is written once and read back, which also cuts the lineage of the
next stage: a lost executor recomputes from the stored layer, not from raw.

Replacing one audit run overwrites only that run's partition folder (a static
partition overwrite), so a rerun with no findings leaves the run empty and other
runs untouched. Run ids are read back as text from the fixed schema, never
inferred as numbers.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratum.entities import ENTITIES
from stratum.sources.parquet_files import FILE_BYTES, write_files
from stratum.sources.schemas import (
    CONTROL_SCHEMAS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ETL_CONTROL_LOG,
    FACT_SALES,
    ods_schema,
    staging_schema,
)

RUN_PARTITIONED = ("data_quality_audit", "data_quality_summary")
# Ids in use per table: a row with ``opened`` announces a write, one with ``closed`` ends it.
_MARKS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("high_water", LongType()),
        StructField("run_id", StringType()),
        StructField("opened", StringType()),
        StructField("closed", StringType()),
    ]
)
_SAFE_RUN_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def _layer_of(table: str) -> str:
    if table.startswith("staging_"):
        return "staging"
    if table.startswith("ods_"):
        return "ods"
    if table.startswith(("dim_", "fact_")):
        return "dwh"
    if table.startswith("dm_"):
        return "dm"
    if table.startswith("quarantine_"):
        return "quarantine"
    return "control"


def table_schemas() -> dict[str, StructType]:
    """Fixed schema of every table the warehouse holds."""
    schemas: dict[str, StructType] = {}
    for e in ENTITIES.values():
        schemas[e.staging_table] = staging_schema(e)
        schemas[e.ods_table] = ods_schema(e)
    schemas["dim_customer"] = DIM_CUSTOMER
    schemas["dim_product"] = DIM_PRODUCT
    schemas["fact_sales"] = FACT_SALES
    schemas["dm_finance_sales"] = FACT_SALES
    schemas["dm_marketing_customers"] = DIM_CUSTOMER
    schemas["dm_hr_suppliers"] = ods_schema(ENTITIES["suppliers"])
    schemas.update(CONTROL_SCHEMAS)
    return schemas


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Where none is named, a folder in the session's SQL warehouse, which is shared too.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


class Warehouse:
    """A folder of layer tables; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = table_schemas()

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A new warehouse under the session's shared checkpoint folder."""
        name = name or f"warehouse-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{shared_folder(spark)}/stratum/{name}")

    # -- paths -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{_layer_of(table)}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, table: str) -> bool:
        fs, hpath = self._fs(self.path(table))
        return bool(fs.exists(hpath))

    # -- layer tables ------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """Read a stored table; a table never written reads as empty."""
        schema = self.schemas.get(table)
        if not self.exists(table):
            if schema is None:
                raise ValueError(f"unknown table {table}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if table in RUN_PARTITIONED:
            reader = reader.option("basePath", self.path(table))
        else:  # streams append each micro-batch in a folder of its own
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(self.path(table))

    def refresh(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a table's whole contents and return the stored copy."""
        return self.refresh_counted(df, table)[0]

    def refresh_counted(self, df: DataFrame, table: str) -> tuple[DataFrame, int]:
        """Replace a table's contents; return the stored copy and the rows written.

        The row count is observed while writing, so it costs no extra pass.
        """
        schema = self.schemas.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        observation = Observation(f"rows_{table}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            self.path(table)
        )
        return self.read(table), int(observation.get["rows"])

    def replace_from_itself(self, df: DataFrame, table: str) -> None:
        """Replace a table's contents by rows that are read from the table.

        A table cannot be read while it is replaced, so the rows are written beside it. Their
        files are then moved into the emptied table, which spares a second copy of all rows.
        After a stop in between, the files not yet moved are in the folder beside it.
        """
        aside = f"{self.root}/_next-{table}-{uuid.uuid4().hex}"
        schema = self.schemas[table]
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(aside)
        self._move_in(aside, table)

    def _move_in(self, aside: str, table: str) -> None:
        """Empty a table, move the files of the folder ``aside`` into it and remove the folder."""
        self.refresh(self.spark.createDataFrame([], self.schemas[table]), table)
        fs, source = self._fs(aside)
        for name in [f.getPath().getName() for f in fs.listStatus(source) if f.getLen()]:
            if name.startswith("part-"):
                target = self._fs(f"{self.path(table)}/{re.sub('[.]txt$', '.parquet', name)}")[1]
                if not fs.rename(self._fs(f"{aside}/{name}")[1], target):
                    raise OSError(f"cannot move {aside}/{name} to {self.path(table)}")
        fs.delete(source, True)
        self.spark.catalog.refreshByPath(self.path(table))

    def refresh_from_files(self, files: DataFrame, table: str) -> tuple[DataFrame, int]:
        """Replace a table's contents by whole Parquet files; return the stored copy and its rows."""
        aside = f"{self.root}/_next-{table}-{uuid.uuid4().hex}"
        write_files(files, aside)
        self._move_in(aside, table)
        stored = self.read(table)
        return stored, stored.count()

    def refresh_from_table(self, source: str, table: str) -> tuple[DataFrame, int]:
        """Replace a table's contents by a full copy of another with the same columns.

        Tasks copy the files as they are, which spares decoding and encoding every row. Files
        that are too large to be held by a task are copied row by row.
        """
        if not self.exists(source):
            return self.refresh_counted(self.read(source), table)
        reader = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = reader.load(self.path(source))
        if (files.agg(F.max("length")).first()[0] or 0) > 2 * FILE_BYTES:
            return self.refresh_counted(self.read(source), table)
        return self.refresh_from_files(files, table)

    def init_layers(self, reset: tuple[str, ...] = ()) -> list[str]:
        """Create every missing table empty; ``reset`` empties the named ones.

        Safe to repeat: existing tables are left as they are unless reset.
        """
        made = []
        for table, schema in self.schemas.items():
            if table in reset or not self.exists(table):
                empty = self.spark.createDataFrame([], schema)
                if table in RUN_PARTITIONED:
                    self.import_runs(empty, table)
                else:
                    self.refresh(empty, table)
                made.append(table)
        return made

    def append_batch(self, df: DataFrame, table: str, stream: str, batch_id: int | str) -> None:
        """Append one batch of a stream or load; writing the same batch again replaces it.

        A later full refresh of the table replaces appended batches as well.
        """
        schema = self.schemas.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{stream}-{batch_id}")

    def read_batch(self, table: str, stream: str, batch_id: int | str) -> DataFrame:
        """Rows that one appended batch holds."""
        return self.spark.read.schema(self.schemas[table]).parquet(f"{self.path(table)}/{stream}-{batch_id}")

    def batches(self, table: str) -> list[str]:
        """Names of the batches appended to a table since its last full refresh."""
        if not self.exists(table):
            return []
        fs, hpath = self._fs(self.path(table))
        return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]

    def staged_before(self, table: str, run_id: str) -> DataFrame:
        """Ids that a table holds apart from the batch that this run appended."""
        files = f"{self.path(table)}/*.parquet"
        fs, pattern = self._fs(files)
        places = [f"{self.path(table)}/{b}" for b in self.batches(table) if b != f"run-{run_id}"]
        places += [files] if fs.globStatus(pattern) else []
        if not places:
            return self.spark.createDataFrame([], self.schemas[table]).select("id")
        return self.spark.read.schema(self.schemas[table]).parquet(*places).select("id")

    # -- run-partitioned control tables ---------------------------------------
    def replace_run(self, df: DataFrame, table: str, run_id: str) -> int:
        """Overwrite one run's rows of a run-partitioned table, keeping other runs.

        An empty ``df`` leaves the run with no rows. New ids start above the
        table's high-water mark, so ids stay distinct across runs; the mark is
        observed while writing and kept in a small side table, so no stored id
        is scanned. The write is announced there first: if it stops before its
        mark is kept, the next one reads the highest id from that run's rows.
        """
        if table not in RUN_PARTITIONED:
            raise ValueError(f"{table} is not partitioned by run")
        if not _SAFE_RUN_ID.match(run_id):
            raise ValueError(f"run id {run_id!r} is not a safe folder name")
        schema = self.schemas[table]
        base = self._high_water(table)
        data_cols = [f for f in schema.fields if f.name != "audit_run_id"]
        rows = df.withColumn("id", F.lit(base + 1) + F.monotonically_increasing_id())
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in data_cols])
        token = uuid.uuid4().hex
        self._mark(table, base, run_id, opened=token)
        observation = Observation(f"rows_{table}_{run_id}_{token[:8]}")
        rows.observe(
            observation, F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")
        ).write.mode("overwrite").parquet(f"{self.path(table)}/audit_run_id={run_id}")
        written = observation.get
        self._mark(table, max(base, written["max_id"] or 0), run_id, closed=token)
        return int(written["rows"])

    def _high_water(self, table: str) -> int:
        marks = self.path("id_marks")
        if self.exists("id_marks"):
            known = self.spark.read.schema(_MARKS).parquet(marks).where(F.col("table_name") == table)
            top = known.agg(F.max("high_water")).first()[0]
            if top is not None:
                ended = known.where("closed is not null").select(F.col("closed").alias("opened"))
                stopped = known.where("opened is not null").join(ended, "opened", "left_anti")
                for run_id in {r.run_id for r in stopped.select("run_id").distinct().collect()}:
                    top = max(top, self.read_runs(table, run_id).agg(F.max("id")).first()[0] or 0)
                return int(top)
        if not self.exists(table):
            return 0
        return int(self.read(table).agg(F.max("id")).first()[0] or 0)

    def last_run(self, table: str) -> str | None:
        """The run whose rows were written last, if the stored marks leave no doubt."""
        if not self.exists("id_marks"):
            return None
        ended = self.spark.read.schema(_MARKS).parquet(self.path("id_marks")).where((F.col("table_name") == table) & F.col("closed").isNotNull())
        top = ended.agg(F.max(F.struct("high_water", "run_id"))["high_water"].alias("high_water"))
        runs = ended.join(F.broadcast(top), "high_water").select("run_id").distinct().collect()
        return runs[0].run_id if len(runs) == 1 else None

    def _mark(
        self,
        table: str,
        high_water: int | None,
        run_id: str | None = None,
        opened: str | None = None,
        closed: str | None = None,
    ) -> None:
        if high_water is None:
            return
        self.spark.createDataFrame([(table, int(high_water), run_id, opened, closed)], _MARKS).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("id_marks"))

    def import_runs(self, df: DataFrame, table: str) -> None:
        """Load a whole stored history into a run-partitioned table, replacing it."""
        schema = self.schemas[table]
        observation = Observation(f"import_{table}_{uuid.uuid4().hex[:8]}")
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).observe(
            observation, F.max("id").alias("max_id")
        ).write.mode("overwrite").partitionBy("audit_run_id").parquet(self.path(table))
        self._mark(table, observation.get["max_id"])

    def read_runs(self, table: str, run_id: str | None = None) -> DataFrame:
        """Rows of a run-partitioned table, for all runs or one (partition pruned)."""
        df = self.read(table)
        if run_id is not None:
            df = df.where(F.col("audit_run_id") == F.lit(run_id))
        return df.select(*[f.name for f in self.schemas[table].fields])

    # -- stage log ------------------------------------------------------------
    def log_event(
        self,
        process_name: str,
        status: str,
        start_time: datetime,
        end_time: datetime | None = None,
        records_processed: int | None = None,
        error_message: str | None = None,
    ) -> None:
        """Append one stage event; the log is never updated in place."""
        now = datetime.now(timezone.utc)
        event_id = int(now.timestamp() * 1_000_000) * 1000 + uuid.uuid4().int % 1000
        row = (
            event_id,
            process_name,
            status,
            start_time,
            end_time,
            records_processed,
            error_message,
            now,
        )
        self.spark.createDataFrame([row], ETL_CONTROL_LOG).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("etl_control_log"))
