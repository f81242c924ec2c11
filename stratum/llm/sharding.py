"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots. Bytes and rows are summed per slot, and
a small versioned table says which shard each slot belongs to. Rebalancing or
growing edits that table: records never change slot, so only the records of the
slots that moved are copied.

The slot table has ``n_slots`` rows whatever the data size, which is what makes it
safe to plan on the driver and to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 8192
# Bytes a stored record needs besides its text.
RECORD_OVERHEAD = 8

SLOT_MAP_SCHEMA = "version int, slot int, shard int, bytes long, first_position long"


def record_size(text: str | Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus the fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_OVERHEAD)


def slot_of(key: str | Column, fallback: Column, n_slots: int = N_SLOTS) -> Column:
    """The slot of a record: a hash of its key, or of ``fallback`` where the key is null."""
    key = F.col(key) if isinstance(key, str) else key
    hashed = F.when(key.isNull(), F.xxhash64(fallback)).otherwise(F.xxhash64(key))
    return F.pmod(hashed, F.lit(n_slots)).cast("int")


def slot_totals(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of every slot in use, by slot; at most ``n_slots`` entries."""
    rows = records.groupBy(slot).agg(F.sum(size), F.count(F.lit(1))).collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def plan_shards(totals: list[tuple[int, int, int]], n_shards: int) -> dict[int, int]:
    """Shard of every slot: the heaviest slots first, each to the lightest shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for slot, size, _ in sorted(totals, key=lambda t: (-t[1], t[0])):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def rebalance(placed: dict[int, int], totals: list[tuple[int, int, int]], n_shards: int) -> dict[int, int]:
    """Edit a slot map for ``n_shards`` shards and current sizes, moving few slots.

    Slots of shards that no longer exist are placed anew. Then the fullest shard
    gives the emptiest one a slot as long as that narrows the gap between them.
    """
    size = {slot: b for slot, b, _ in totals}
    held: list[set[int]] = [set() for _ in range(n_shards)]
    homeless = []
    for slot in sorted(size):
        shard = placed.get(slot, n_shards)
        held[shard].add(slot) if shard < n_shards else homeless.append(slot)
    loads = [sum(size[s] for s in slots) for slots in held]
    for slot in sorted(homeless, key=lambda s: (-size[s], s)):
        shard = loads.index(min(loads))
        held[shard].add(slot)
        loads[shard] += size[slot]
    while True:
        low, high = loads.index(min(loads)), loads.index(max(loads))
        gap = loads[high] - loads[low]
        fitting = [s for s in held[high] if 0 < size[s] < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap - 2 * size[s]), s))
        held[high].remove(slot)
        held[low].add(slot)
        loads[high] -= size[slot]
        loads[low] += size[slot]
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def slot_map(
    spark: SparkSession, placed: dict[int, int], totals: list[tuple[int, int, int]], version: int
) -> DataFrame:
    """The map as a table, with the position in its shard at which each slot's rows begin."""
    filled: dict[int, int] = {}
    rows = []
    for slot, size, n in sorted(totals):
        shard = placed[slot]
        rows.append((version, slot, shard, size, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + n
    return spark.createDataFrame(rows, SLOT_MAP_SCHEMA)


def save_map(slots: DataFrame, path: str) -> None:
    """Append one version to the stored history of maps."""
    slots.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the newest by default."""
    maps = spark.read.schema(SLOT_MAP_SCHEMA).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("version", "slot", "shard", "bytes", "first_position")


def assign(records: DataFrame, slots: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position`` (0, 1, ... without gaps in each shard).

    Rows are ranked inside their virtual slot, a bounded share of the data, and the
    map says where in the shard that slot begins.
    """
    ranked = records.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    )
    where = slots.select(F.col("slot").alias("virtual_slot"), "shard", "first_position")
    return ranked.join(F.broadcast(where), "virtual_slot").select(
        *records.columns, "shard", (F.col("first_position") + F.col("_rank")).alias("position")
    )


def shard_documents(
    docs: DataFrame, n_shards: int, n_slots: int = N_SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Divide documents into ``n_shards`` shards of near-equal bytes.

    Returns per document: doc_id, size, text_crc32, virtual_slot, shard, position.
    Null texts count as empty; rows with a null id are placed by their text, and
    repeated rows each keep a place. The text itself is read once and never shuffled.
    """
    from stratum.plans.joins import materialize

    records = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        record_size(text_col).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    records = materialize(records.withColumn("virtual_slot", slot_of("doc_id", F.col("text_crc32"), n_slots)))
    totals = slot_totals(records)
    slots = slot_map(docs.sparkSession, plan_shards(totals, n_shards), totals, version=1)
    return assign(records, slots, ["doc_id", "text_crc32"])
