"""Profile of the raw text columns, to judge a delivery before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.plans.joins import materialize


def profile_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing, blank, padded and distinct values, lengths and commonest value per column.

    Equal values are counted before they are shuffled, and all columns share one
    aggregation. Text cannot be compared in a hash aggregation, so only the values that are
    as common as the commonest one are sorted for it, not all values. Every column has a row, also when its table is empty. Of equally common
    values the first in code-point order is the commonest.
    """
    columns = [(ENTITIES[name].raw_table, c, None, 0) for name in raw for c in ENTITIES[name].business_columns]
    spark = next(iter(raw.values())).sparkSession
    listed = spark.createDataFrame(columns, "table_name string, column_name string, value string, n bigint")
    values = [
        df.select(ENTITIES[name].business_columns)
        .unpivot([], ENTITIES[name].business_columns, "column_name", "value")
        .select(F.lit(ENTITIES[name].raw_table).alias("table_name"), "column_name", "value")
        for name, df in raw.items()
    ]
    place = ["table_name", "column_name"]
    counts = reduce(DataFrame.unionByName, values).groupBy(*place, "value").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counts.unionByName(listed))
    value, n = F.col("value"), F.col("n")
    blank = F.trim(value) == ""
    padded = ~blank & (value.startswith(" ") | value.endswith(" "))

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    columns = counted.groupBy(*place).agg(
        F.sum("n").alias("rows"),
        rows(value.isNull()).alias("nulls"),
        rows(blank).alias("blanks"),
        rows(padded).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_count"),
    )
    columns = materialize(columns)
    often = counted.join(F.broadcast(columns.select(*place, "top_count")), place).where(value.isNotNull() & (n == F.col("top_count")))
    commonest = often.groupBy(*place).agg(F.min("value").alias("top_value"))
    order = [c for c in columns.columns if c != "top_count"] + ["top_value", "top_count"]
    return columns.join(F.broadcast(commonest), place, "left").select(*order)
