"""Dense numbering and top-k that never put a whole table into one task.

:func:`number_rows` assigns 1..N in the order of a long column (the raw row id)
without a global sort: rows are cut into at most ``max_buckets`` ranges of about
equal row count (per partition, when numbering restarts per group), each range is
counted, running totals over the small table of counts give each range its
offset, and a ``row_number`` within each range adds the rest. The cuts come from
approximate quantiles, so gaps and outliers among the ids leave no range overfull.
They steer the plan only: the numbering is the same wherever the cuts fall.

:func:`top_k` ranks within groups in two rounds: each row is first ranked
inside (group, hash bucket), keeping k candidates per bucket, and the final
ranking runs over at most ``buckets * k`` candidates per group. The global top
k of a group is always among its buckets' top k, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import TimestampType

from stratum.plans.joins import MAX_BROADCAST_ROWS, bounded, materialize

MAX_BUCKETS = 1 << 12
TOP_K_BUCKETS = 64


def _constant_array(values: list, element: str) -> Column:
    """An array constant, folded into one literal instead of one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{element}>")


def _cuts(df: DataFrame, value: Column, max_ranges: int) -> list[int]:
    """Ascending values that part the rows of ``df`` into at most ``max_ranges`` ranges of about equal size."""
    shares = _constant_array([i / max_ranges for i in range(1, max_ranges)], "double")
    found = df.agg(F.percentile_approx(value, shares, 4 * max_ranges)).first()[0] if max_ranges > 1 else None
    return sorted(set(found or []))


def equal_ranges(df: DataFrame, value: Column, max_ranges: int = MAX_BUCKETS) -> Column:
    """Number of the range that ``value`` (a long) lies in, from 0; NULLs are in range -1.

    Each of the at most ``max_ranges`` ranges holds about as many rows of ``df``, or a
    single value. The range is found by binary search over the cuts.
    """
    cuts = _cuts(df, value, max_ranges)
    if not cuts:
        return F.when(value.isNull(), F.lit(-1)).otherwise(F.lit(0))
    ordered = _constant_array(cuts, "bigint")
    steps = _constant_array([1 << i for i in reversed(range(len(cuts).bit_length()))], "int")
    passed = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(ordered, at + step - 1) <= value, at + step).otherwise(at),
    )
    return F.when(value.isNull(), F.lit(-1)).otherwise(passed)


def with_equal_range(df: DataFrame, value: Column, name: str, max_ranges: int = MAX_BUCKETS) -> DataFrame:
    """Add ``name`` = the range of :func:`equal_ranges`, for tables with many rows.

    Each step of the binary search is a projection of its own. Spark compiles these, but
    interprets a lambda for every row; and as the range is never NULL, a join on it needs
    no filter that would search a second time.
    """
    cuts = _cuts(df, value, max_ranges)
    ordered = _constant_array(cuts, "bigint")
    at = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for step in (1 << i for i in reversed(range(len(cuts).bit_length()))):
        passed = F.get(ordered, at + (step - 1)) <= value
        df = df.withColumn(name, at + F.when(passed, F.lit(step)).otherwise(F.lit(0)))
    return df.withColumn(name, F.when(value.isNull(), F.lit(-1)).otherwise(at))


def number_rows(
    df: DataFrame,
    order_by: list[str],
    name: str,
    max_buckets: int = MAX_BUCKETS,
    checkpoint: bool = False,
    partition_by: list[str] | None = None,
    copies: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (NULLs first), per ``partition_by``.

    ``order_by[0]`` is a long or timestamp column whose ranges cut the rows
    into buckets; the remaining columns order rows within a bucket. Where the column
    ``copies`` tells how many rows each row stands for, it takes that many numbers, and
    ``name`` is the first of them. The result lies in ``tasks`` partitions, by default in as
    many as its bytes call for.
    """
    partition_by = partition_by or []
    if checkpoint:
        df = materialize(df)
    first = order_by[0]
    value = F.col(first)
    if isinstance(df.schema[first].dataType, TimestampType):
        value = F.unix_micros(value)
    bucketed = with_equal_range(df, value, "_bucket", max_buckets)
    taken = F.count(F.lit(1)) if copies is None else F.sum(copies)
    counts = bucketed.groupBy(*partition_by, "_bucket").agg(taken.alias("_n"))
    # At most max_buckets + 1 rows per partition: the running totals stay small.
    running = Window.partitionBy(*partition_by).orderBy("_bucket")
    offsets = counts.select(
        *partition_by, "_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset")
    )
    if partition_by:
        offsets, fits = bounded(offsets, MAX_BROADCAST_ROWS)
    else:
        fits = True  # at most max_buckets + 1 rows by construction
    if tasks is not None:  # the window below keeps these partitions
        bucketed = bucketed.repartition(tasks, *partition_by, "_bucket")
    within = Window.partitionBy(*partition_by, "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by]
    )
    if copies is None:
        place = F.row_number().over(within)
    else:
        so_far = F.sum(copies).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        place = so_far - F.col(copies) + 1
    return (
        bucketed.join(F.broadcast(offsets) if fits else offsets, [*partition_by, "_bucket"])
        .withColumn(name, (F.col("_offset") + place).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def top_k(
    df: DataFrame,
    k: int,
    order: list[Column],
    spread_by: Column,
    group_by: list[str] | None = None,
    rank_name: str = "rank",
    buckets: int = TOP_K_BUCKETS,
) -> DataFrame:
    """Top ``k`` rows per ``group_by`` under ``order`` (exact, ties by ``order``).

    ``spread_by`` is a column that is unique within a group (the ranked key);
    its hash spreads a group's rows over ``buckets`` first-round partitions.
    """
    group_by = group_by or []
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    first = Window.partitionBy(*group_by, bucket).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group_by).orderBy(*order) if group_by else Window.orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).where(
        F.col(rank_name) <= k
    )


def max_before(
    df: DataFrame,
    order_by: str,
    value: str,
    name: str,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows earlier in ``order_by``.

    ``order_by`` is a unique long column (a row id). Rows are cut into ranges
    of it; the maximum of every range, carried forward over the small table of
    ranges, gives each range the maximum before it, and a running maximum
    inside each range adds the rest. NULL for the first row.
    """
    bucketed = df.withColumn("_bucket", equal_ranges(df, F.col(order_by), max_buckets))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(carried), "_bucket")
        .withColumn(name, F.greatest(F.col("_carried"), F.max(value).over(inside)))
        .drop("_bucket", "_carried")
    )
