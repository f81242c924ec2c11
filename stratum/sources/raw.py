"""Readers for the raw source tables and the stored control tables.

Raw tables are read under their fixed all-text schemas; a file whose column
has another type fails the read instead of being coerced silently. With
``strict=True`` a value longer than its declared width stops the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.entities import ENTITIES, Entity
from stratum.sources.schemas import CONTROL_SCHEMAS, raw_schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<source_dir>/<name>.parquet``.

    Control tables (findings, summary, stage log) are read under their fixed
    schemas; timestamps keep their instant.
    """
    reader = spark.read
    if name in CONTROL_SCHEMAS:
        reader = reader.schema(CONTROL_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def read_raw(
    spark: SparkSession, source_dir: str, entity: Entity | str, strict: bool = False
) -> DataFrame:
    """Scan one raw entity under its fixed text schema.

    ``strict`` adds a check that raises when any value exceeds its declared width.
    """
    if isinstance(entity, str):
        entity = ENTITIES[entity]
    df = spread(spark.read.schema(raw_schema(entity)).parquet(table_path(source_dir, entity.raw_table)))
    if strict:
        df = enforce_widths(df, entity)
    return df


def spread(df: DataFrame, column: str = "id") -> DataFrame:
    """Hash-partition a scan by ``column`` when it yields fewer tasks than cores.

    A large table arrives in many files and row groups and is left as read; a
    small one stored as a single row group would otherwise keep every later
    stage in one task. Hashing a column keeps the split deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, column)
    return df


def enforce_widths(df: DataFrame, entity: Entity) -> DataFrame:
    """Fail the load on the first value longer than its declared width."""
    checked = []
    for name, width in entity.columns:
        c = F.col(name)
        checked.append(
            F.when(
                F.char_length(c) > width,
                F.raise_error(
                    F.concat(
                        F.lit(f"{entity.raw_table}.{name} longer than {width} characters in row "),
                        F.col("id").cast("string"),
                    )
                ).cast("string"),
            )
            .otherwise(c)
            .alias(name)
        )
    return df.select("id", *checked, "created_timestamp")


def read_raw_tables(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """All four raw entities keyed by entity name."""
    return {name: read_raw(spark, source_dir, e, strict) for name, e in ENTITIES.items()}
