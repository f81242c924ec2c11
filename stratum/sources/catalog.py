"""A warehouse in the SQL catalog: databases of its tables, and the quality reports as views.

Tables are external: the catalog names the folders that loads write, so a query always
reads what was loaded last. A session that has read a table before a load sees the new
rows after ``REFRESH TABLE``, as with any external table. Dropping a database leaves the
files alone.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.operators.runlog import run_log
from stratum.sources.schemas import raw_schema
from stratum.sources.warehouse import RUN_PARTITIONED, Warehouse

DATABASES = {
    "staging_db": (*[e.staging_table for e in ENTITIES.values()], "etl_control_log", *RUN_PARTITIONED),
    "ods_db": tuple(e.ods_table for e in ENTITIES.values()),
    "dwh_db": ("dim_customer", "dim_product", "fact_sales"),
    "dm_db": ("dm_finance_sales", "dm_marketing_customers", "dm_hr_suppliers"),
}
VIEWS = {
    "vw_dq_issues_by_type": """
        SELECT audit_run_id, table_name, issue_type, severity_level, count(*) AS issues
        FROM {db}.data_quality_audit
        GROUP BY audit_run_id, table_name, issue_type, severity_level""",
    "vw_dq_trend": """
        SELECT audit_run_id, table_name, count(*) AS issues_found, min(audit_timestamp) AS run_timestamp
        FROM {db}.data_quality_audit
        GROUP BY audit_run_id, table_name""",
    "vw_dq_latest_summary": """
        SELECT s.*
        FROM {db}.data_quality_summary s
        LEFT SEMI JOIN (
            SELECT table_name, max(audit_timestamp) AS latest FROM {db}.data_quality_summary GROUP BY table_name
        ) l ON s.table_name = l.table_name AND s.audit_timestamp = l.latest""",
}


@dataclass(frozen=True)
class Published:
    """A table or view in the catalog; ``prefix`` stands before the database's name."""

    prefix: str
    database: str
    name: str
    kind: str

    @property
    def full_name(self) -> str:
        return f"{self.prefix}{self.database}.{self.name}"


def default_prefix(wh: Warehouse) -> str:
    """A prefix that tells this warehouse's databases from those of others."""
    return f"wh_{zlib.crc32(wh.root.encode()):08x}_"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(wh: Warehouse, source_dir: str, prefix: str = "") -> list[Published]:
    """Name all tables of ``wh``, the raw tables of ``source_dir`` and the report views.

    Publishing again points the names at the same folders anew.
    """
    if not re.fullmatch(r"\w*", prefix):
        raise ValueError(f"{prefix!r} cannot start a database's name")
    spark, done = wh.spark, []

    def add(database: str, name: str, kind: str, statement: str) -> None:
        spark.sql(f"DROP {kind} IF EXISTS {prefix}{database}.{name}")
        spark.sql(statement)
        done.append(Published(prefix, database, name, kind))

    def table(database: str, name: str, schema, path: str, how: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        add(database, name, "TABLE", f"CREATE TABLE {prefix}{database}.{name} ({columns}) USING parquet {how} LOCATION {_quoted(path)}")

    for database in ("source_db", *DATABASES):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{database}")
    for name, entity in ENTITIES.items():
        table("source_db", f"raw_{name}", raw_schema(entity), f"{source_dir.rstrip('/')}/raw_{name}.parquet", "")
    # Partitions are found in the folders, not listed in the catalog: later runs need no statement.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    listed = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for database, names in DATABASES.items():
            for name in names:
                by_run = name in RUN_PARTITIONED
                how = "PARTITIONED BY (audit_run_id)" if by_run else "OPTIONS (recursiveFileLookup 'true')"
                table(database, name, wh.schemas[name], wh.path(name), how)
    finally:
        spark.conf.set(setting, listed)
    for name, query in VIEWS.items():
        add("staging_db", name, "VIEW", f"CREATE VIEW {prefix}staging_db.{name} AS {query.format(db=f'{prefix}staging_db')}")
    return done


def published_sizes(spark: SparkSession, published: list[Published]) -> DataFrame:
    """database_name, object_name, kind and row_count of each object, read by its name.

    The stage log counts executions, not the events it keeps of them.
    """

    def size(item: Published) -> DataFrame:
        rows = spark.table(item.full_name)
        rows = run_log(rows) if item.name == "etl_control_log" else rows
        names = [F.lit(v).alias(n) for n, v in (("database_name", item.database), ("object_name", item.name), ("kind", item.kind))]
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(*names, "row_count")

    return reduce(DataFrame.unionByName, map(size, published))
