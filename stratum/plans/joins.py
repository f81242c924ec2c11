"""Join strategies that stay safe when one key holds a large share of rows.

Two rules apply everywhere in the library:

* A side is broadcast only after its row count has been measured on a
  materialized copy and found within a bound. Beyond the bound
  the join is a shuffle join.
* In a shuffle join, keys that hold many rows of the large side are *salted*:
  their rows are spread over ``salt_buckets`` sub-keys and the matching rows of
  the other side are replicated once per sub-key. The hot-key list itself is
  bounded (a key is hot only above ``1 / hot_share_inverse`` of the rows, so
  there are at most that many), which is what makes broadcasting it safe.

* Where a key is heavy on *both* sides, the pairs themselves are the burden. Their
  grid is cut into tiles of bounded size, and the tiles are spread over as many tasks
  as the number of pairs calls for, before any pair is formed (:func:`tiled_join`).

Heavy keys are found in a sample and then counted exactly, so the mass of rare keys is
never shuffled to find them. The sample decides how a join runs, never what it returns.

Materialized intermediates go to the session's ``spark.checkpoint.dir`` (a
reliable, shared location), never a machine-local folder.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratum.sources.warehouse import shared_folder

# Largest side, in rows, that is ever broadcast.
MAX_BROADCAST_ROWS = 2_000_000
# Number of sub-keys a hot key is spread over.
SALT_BUCKETS = 32
# A key is hot when it holds more than 1/HOT_SHARE_INVERSE of the large side
# and more than MIN_HOT_ROWS rows.
HOT_SHARE_INVERSE = 1000
MIN_HOT_ROWS = 1000
# Times that a key of the smallest heavy size is expected in the sample that looks for it.
SAMPLE_HITS = 12
# Pairs of one key that a plain join may form in one task.
MAX_PLAIN_PAIRS = 1_000_000
# Rows of either side that meet in one tile.
TILE_ROWS = 250
# Pairs that a task of a tiled join forms, about.
PAIRS_PER_TASK = 5_000_000


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` once to the shared checkpoint folder; read it back with its row count.

    The count is observed during the write, so the input is computed exactly
    once (an eager ``checkpoint()`` of an uncached input computes it twice).
    Lineage restarts at the written files.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stratum-materialized/{uuid.uuid4().hex}"
    observation = Observation(f"materialized_{uuid.uuid4().hex[:8]}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path), int(observation.get["rows"])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from it."""
    return materialize_counted(df)[0]


def bounded(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and report whether it holds at most ``max_rows`` rows."""
    df, rows = materialize_counted(df)
    return df, rows <= max_rows


def frequent_keys(sides: list[DataFrame], key: str, min_rows: int) -> DataFrame:
    """Keys that probably hold ``min_rows`` rows or more of a side, from a sample; NULL is never one.

    Only sampled rows are shuffled. A key just above the size may be missed, and some
    smaller ones are included, so count the keys before relying on their sizes.
    """
    share = min(1.0, SAMPLE_HITS / max(min_rows, 1))
    keys = [df.select(key, F.lit(i).alias("_side")).where(F.col(key).isNotNull()) for i, df in enumerate(sides)]
    sampled = [k.sample(share, seed=7) if share < 1 else k for k in keys]
    seen = [F.count_if(F.col("_side") == i) for i in range(len(sides))]
    most = F.greatest(*seen, F.lit(0))
    counts = reduce(DataFrame.unionByName, sampled).groupBy(key).agg(most.alias("_n"))
    return counts.where(F.col("_n") >= share * min_rows / 2).select(key)


def _counted(df: DataFrame, candidates: DataFrame, n_candidates: int, key: str, name: str) -> DataFrame:
    """Exact number of rows of ``df`` for each of the candidate keys that it has."""
    keys = F.broadcast(candidates) if n_candidates <= MAX_BROADCAST_ROWS else candidates
    return df.select(key).join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias(name))


def hot_keys(
    big: DataFrame,
    key: str,
    hot_share_inverse: int = HOT_SHARE_INVERSE,
    min_rows: int = MIN_HOT_ROWS,
) -> tuple[DataFrame, int]:
    """Keys of ``big`` holding more than 1/hot_share_inverse of its rows and
    more than ``min_rows`` rows; returns them with their number.

    At most ``hot_share_inverse`` keys can qualify, so the result is bounded and safe to
    broadcast.
    """
    candidates, n = materialize_counted(frequent_keys([big], key, min_rows))
    if n == 0:
        return candidates.withColumn("_hot", F.lit(True)), 0
    threshold = max(min_rows, big.count() // hot_share_inverse)
    hot = _counted(big, candidates, n, key, "_n").where(F.col("_n") > threshold)
    return materialize_counted(hot.select(key, F.lit(True).alias("_hot")))


def heavy_pairs(left: DataFrame, right: DataFrame, key: str, max_pairs: int = MAX_PLAIN_PAIRS) -> tuple[DataFrame, int, float]:
    """Keys with more than ``max_pairs`` pairs of a left and a right row.

    Returns key, n_left and n_right of each, their number, and their pairs in total.
    """
    often = math.isqrt(max_pairs)  # the rows that one side has at least
    candidates, n = materialize_counted(frequent_keys([left, right], key, often))
    if n == 0:
        return candidates, 0, 0.0
    counts = _counted(left, candidates, n, key, "n_left").join(_counted(right, candidates, n, key, "n_right"), key)
    pairs = F.col("n_left").cast("double") * F.col("n_right")
    heavy, n = materialize_counted(counts.where(pairs > max_pairs))
    return heavy, n, heavy.agg(F.sum(pairs)).first()[0] or 0.0


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    heavy: DataFrame,
    n_pairs: float,
    tile_rows: int = TILE_ROWS,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner join on the ``heavy`` keys (see :func:`heavy_pairs`), spread by its pairs.

    Equal rows of a side are counted first and joined once; ``_left`` and ``_right`` say how
    many rows a result stands for, at most ``tile_rows`` each. A key's pairs form a grid
    that is cut into tiles of about ``tile_rows`` squared. Each tile is a join key of its
    own, and the number of partitions is fixed by the number of pairs: by their bytes
    alone, tiny tiles would be merged into one task that then forms all the pairs.
    """
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffle_partitions, min(100_000, int(n_pairs / pairs_per_task) + 1))

    def tiles(rows: DataFrame, own: str, other: str, own_tile: str, other_tile: str, name: str) -> DataFrame:
        counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_total"))
        last = F.floor((F.col("_total") - 1) / tile_rows)
        chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        copies = F.least(F.lit(tile_rows), F.col("_total") - F.col("_chunk") * tile_rows).cast("int")
        place = F.pmod(F.xxhash64(*rows.columns) + F.col("_chunk"), F.ceil(F.col(own) / tile_rows))
        beside = F.sequence(F.lit(0).cast("long"), F.ceil(F.col(other) / tile_rows) - 1)
        placed = chunks.join(heavy, key).repartition(parts)  # before the rows are copied to all tiles beside
        placed = placed.select(*rows.columns, copies.alias(name), place.alias(own_tile), F.explode(beside).alias(other_tile))
        return placed.repartition(parts, key, "_i", "_j")

    grid = tiles(left, "n_left", "n_right", "_i", "_j", "_left")
    return grid.join(tiles(right, "n_right", "n_left", "_j", "_i", "_right"), [key, "_i", "_j"]).drop("_i", "_j")


def split_by_keys(df: DataFrame, keys: DataFrame, n_keys: int, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` is / is not among ``n_keys`` keys (map-side if they are few)."""
    k = F.broadcast(keys.select(key)) if n_keys <= MAX_BROADCAST_ROWS else keys.select(key)
    return df.join(k, key, "left_semi"), df.join(k, key, "left_anti")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_from: list[str],
    salt_buckets: int = SALT_BUCKETS,
    hot_share_inverse: int = HOT_SHARE_INVERSE,
    min_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Shuffle join of ``big`` and ``small`` on ``key`` with hot keys salted.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (``big`` on the
    left). Rows of a hot key are spread by a hash of ``salt_from`` columns, so
    the assignment is deterministic and survives task retries.
    """
    hot, n_hot = hot_keys(big, key, hot_share_inverse, min_rows)
    if n_hot == 0:
        return big.join(small, key, how)
    hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salt_buckets))
    big_s = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    small_s = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("_hot")
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
