"""Source to staging: keep rows that carry a key, trim keys and names, tag the load.

A row is staged when its own key is neither NULL nor '' *before* trimming, so a
key of only spaces is staged and becomes ''. Other columns pass through
untouched. Staging is a scan, a filter and a projection: no shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.entities import CUSTOMERS, ENTITIES, PRODUCTS, SUPPLIERS, TRANSACTIONS, Entity
from stratum.functions import trim_spaces

SOURCE_TAG = "SOURCE_SYSTEM"


def as_utc(as_of: datetime) -> datetime:
    """The run time as an aware UTC datetime (naive values are taken as UTC)."""
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def load_time(as_of: datetime) -> Column:
    """The run time as a local date-time (timestamp_ntz), UTC wall clock."""
    text = as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def run_time(as_of: datetime) -> Column:
    """The run time as an instant (timestamp)."""
    return F.lit(as_utc(as_of)).cast("timestamp")


def tag_load(df: DataFrame, as_of: datetime, source: str = SOURCE_TAG) -> DataFrame:
    """Add ``load_timestamp`` and ``data_source``."""
    return df.withColumns({"load_timestamp": load_time(as_of), "data_source": F.lit(source)})


def has_key(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def stage(raw: DataFrame, entity: Entity, as_of: datetime) -> DataFrame:
    """Stage one raw entity (see module docstring)."""
    cols = [
        trim_spaces(c).alias(c) if c in entity.trimmed else F.col(c)
        for c in entity.business_columns
    ]
    staged = raw.where(has_key(entity.key)).select("id", *cols, "created_timestamp")
    return tag_load(staged, as_of)


def stage_customers(raw: DataFrame, as_of: datetime) -> DataFrame:
    return stage(raw, CUSTOMERS, as_of)


def stage_products(raw: DataFrame, as_of: datetime) -> DataFrame:
    return stage(raw, PRODUCTS, as_of)


def stage_transactions(raw: DataFrame, as_of: datetime) -> DataFrame:
    return stage(raw, TRANSACTIONS, as_of)


def stage_suppliers(raw: DataFrame, as_of: datetime) -> DataFrame:
    return stage(raw, SUPPLIERS, as_of)


STAGERS = {
    "customers": stage_customers,
    "products": stage_products,
    "transactions": stage_transactions,
    "suppliers": stage_suppliers,
}


def stage_all(raw: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    return {name: stage(raw[name], ENTITIES[name], as_of) for name in raw}


def staging_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows staged and dropped per entity, in one pass over each raw table."""
    parts = []
    for name, df in raw.items():
        e = ENTITIES[name]
        parts.append(
            df.agg(
                F.count_if(has_key(e.key)).alias("rows_staged"),
                F.count_if(~has_key(e.key)).alias("rows_dropped"),
            ).select(F.lit(e.staging_table).alias("table_name"), "rows_staged", "rows_dropped")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
