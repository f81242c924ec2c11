"""Near-duplicate groups by MinHash with odd sketches.

1. Every text becomes a set of word shingles, a MinHash signature, band keys and an
   odd sketch: the signature's samples folded into a parity bitmap.
2. Texts with equal sets form one class, so exact copies cost one comparison.
3. Classes that meet in a band, and whatever they meet in turn, form a neighbourhood.
   It holds every pair that can be linked.
4. Inside neighbourhoods, the bits in which two sketches differ estimate how similar
   the texts are. Pairs close to the threshold or above it are confirmed on the full
   shingle sets. Pairs already connected through others are skipped, so a group
   yields about as many links as members, never all its pairs.

Large neighbourhoods are cut into cells of bounded size that share a few members.
Whatever the cells leave unconnected is then compared with every other cell, so no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.text import WordHashes, shingles, stored_with_row_ids, words_of
from stratum.plans.joins import MAX_BROADCAST_ROWS, materialize, materialize_counted


@dataclass(frozen=True)
class Similarity:
    """Shingle length, threshold (percent) and the sketch that finds pairs above it.

    With 36 bands of 6 rows a pair at 85 % misses every band once in 25 million, and
    one at 80 % once in 50 thousand; more similar pairs are surer still.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    rows: int = 6
    sketch_bits: int = 512


# Members of a cell, and members that all cells of a neighbourhood share.
CELL = 96
SHARED = 24
# How far below the threshold, in similarity, a sketch estimate still leads to a check.
MARGIN = 0.15

_SIGNATURE = "doc_id string, n_shingles long, set_key binary, bands array<long>, sketch binary"


class Signer:
    """MinHash signatures, band keys and odd sketches of shingle sets."""

    def __init__(self, like: Similarity):
        self.like = like
        n = like.bands * like.rows
        draw = np.random.default_rng(5)
        self.factors = draw.integers(1, 2**32, n, np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2**32, n, np.uint32)
        self.slots = np.arange(n, dtype=np.uint64)

    def minima(self, sets: np.ndarray) -> np.ndarray:
        low = ((sets ^ (sets >> np.uint64(32))) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        best = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for at in range(0, len(low), 512):
            hashed = low[at : at + 512, None] * self.factors + self.shifts
            hashed ^= hashed >> np.uint32(15)
            np.minimum(best, hashed.min(0), out=best)
        return best

    def sign(self, sets: np.ndarray) -> tuple[list[int], bytes]:
        minima = self.minima(sets)
        bands = minima.reshape(self.like.bands, self.like.rows)
        keys = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - 2**63 for i, b in enumerate(bands)]
        mixed = (minima.astype(np.uint64) + (self.slots << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        bits = (mixed >> np.uint64(40)) % np.uint64(self.like.sketch_bits)
        odd = np.bincount(bits.astype(np.int64), minlength=self.like.sketch_bits) & 1
        return keys, np.packbits(odd.astype(np.uint8)).tobytes()

    def similarity(self, different_bits: np.ndarray) -> np.ndarray:
        """Estimated similarity of sets whose sketches differ in so many bits."""
        size = self.like.sketch_bits
        free = np.maximum(1 - 2 * different_bits / size, 1e-3)
        return 1 + size / 4 * np.log(free) / len(self.factors)


def set_key(sets: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(sets.tobytes())


def signatures(docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_key, bands, sketch (null without words)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer, hashes = Signer(like), WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(hashes.of(words_of(text)), like.shingle_words)
                signed = (set_key(found), *signer.sign(found)) if len(found) else (None, None, None)
                rows.append((doc_id, len(found), *signed))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(sign, _SIGNATURE).withColumn("doc_id", F.col("doc_id").cast("long"))


def local_links(sets: list[np.ndarray], sketches: np.ndarray, labels: list[int], signer: Signer) -> list[tuple[int, int]]:
    """Links that connect all linked members of one cell, as index pairs.

    Pairs are tried from the most similar sketch down, and only while their ends are
    not yet connected; ``labels`` are equal for members connected before.
    """
    n = len(sets)
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict[int, int] = {}
    for i, label in enumerate(labels):
        parent[i] = first.setdefault(label, i)
    words = sketches.view(np.uint64)
    different = np.bitwise_count(words[:, None, :] ^ words[None, :, :]).sum(2, dtype=np.int64)
    estimate = signer.similarity(different)
    percent = signer.like.percent
    left, right = np.nonzero(np.triu(estimate >= percent / 100 - MARGIN, 1))
    links = []
    for k in np.argsort(-estimate[left, right], kind="stable"):
        i, j = int(left[k]), int(right[k])
        a, b = root(i), root(j)
        if a == b:
            continue
        n_i, n_j = len(sets[i]), len(sets[j])
        if 100 * min(n_i, n_j) < percent * max(n_i, n_j):
            continue
        both = np.concatenate((sets[i], sets[j]))
        both.sort()
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * common >= percent * (n_i + n_j - common):
            parent[b] = a
            links.append((i, j))
    return links


def confirm_links(docs: DataFrame, members: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Links (a, b) confirmed on full texts between the members of each cell.

    ``members`` has node, doc_id, set_key, sketch, label and the cells it belongs to.
    Only their texts are read into the shuffle.
    """

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer, hashes = Signer(like), WordHashes()
        cell, held = None, {}

        def links() -> pd.DataFrame:
            nodes = list(held)
            sets, sketches, labels = zip(*held.values())
            bits = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(nodes), -1)
            found = local_links(list(sets), bits, list(labels), signer)
            return pd.DataFrame([(nodes[i], nodes[j]) for i, j in found], columns=["a", "b"], dtype="int64")

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.cell != cell:
                    if len(held) > 1:
                        yield links()
                    cell, held = row.cell, {}
                found = shingles(hashes.of(words_of(row.text)), like.shingle_words)
                if set_key(found) == row.set_key:  # an id may be held by other texts too
                    held[row.node] = (found, row.sketch, row.label)
        if len(held) > 1:
            yield links()

    members, n = materialize_counted(members)
    wanted = members.withColumnRenamed("doc_id", "member_id")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = F.broadcast(wanted) if n <= MAX_BROADCAST_ROWS else wanted
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("member_id")))
    cells = found.select(F.explode("cells").alias("cell"), "node", "set_key", "sketch", "label", "text")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(confirm, "a long, b long")


def _with_cells(neighbours: DataFrame) -> DataFrame:
    """Add block (a member's own), blocks (how many) and cells (own, or all if shared)."""
    sizes = neighbours.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sizes, n = materialize_counted(sizes)
    sized = neighbours.join(F.broadcast(sizes) if n <= MAX_BROADCAST_ROWS else sizes, "component")
    blocks = F.ceil(F.col("size") / CELL).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int")
    shared = F.pmod(F.xxhash64("node", F.lit(2)), F.col("size")) < SHARED
    every = F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    return sized.withColumns({"blocks": blocks, "block": own}).withColumn(
        "cells", F.transform(every, lambda b: F.xxhash64("component", b))
    )


def _unconnected(members: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Members of several-celled neighbourhoods, in cells that pair the left-over with everyone.

    In each neighbourhood all members outside its largest connected part are dealt into
    chunks; a chunk meets every block, each in a cell of its own. None if all is connected.
    """
    many = members.where("blocks > 1").drop("label", "cells")
    many = many.join(labels.select("node", F.col("component").alias("part")), "node", "left")
    many = materialize(many.withColumn("label", F.coalesce("part", "node")).drop("part"))
    parts = many.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("component").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most")
    )
    largest = largest.where("most < all").select(
        "component", "largest", F.ceil((F.col("all") - F.col("most")) / CELL).cast("int").alias("chunks")
    )
    largest, n = materialize_counted(largest)
    if n == 0:
        return None
    met = many.join(F.broadcast(largest) if n <= MAX_BROADCAST_ROWS else largest, "component")
    chunk = F.pmod(F.xxhash64("node", F.lit(3)), F.col("chunks")).cast("int")

    def cell(block, piece):
        return F.xxhash64("component", block, piece, F.lit("rest"))

    as_block = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: cell(F.col("block"), c))
    as_rest = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: cell(b, F.col("chunk")))
    met = met.withColumn("chunk", chunk)
    return met.withColumn(
        "cells", F.when(F.col("label") == F.col("largest"), as_block).otherwise(F.array_union(as_block, as_rest))
    )


def group_near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``like.percent`` percent.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id among all
    texts reachable over links, itself included) and kept (doc_id = component_id).
    Texts without words are linked to nothing. Rows with a null id take part; where a
    whole group has none, component_id is null and kept is true.
    """
    signed = materialize(signatures(docs, like, id_col, text_col).withColumn("row_id", F.monotonically_increasing_id()))
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row_id").alias("node"),
        F.min("doc_id").alias("doc_id"),
        F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    )
    classes = materialize(classes)

    entries = classes.select("node", F.explode("bands").alias("band"))
    meeting = entries.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    meeting, n = materialize_counted(meeting.where("first <> last").select("band", "first"))
    met = entries.join(F.broadcast(meeting) if n <= MAX_BROADCAST_ROWS else meeting, "band")
    near = connected_components(met.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))

    nodes = near.join(classes.select("node", "doc_id", "set_key", "sketch"), "node")
    members = materialize(_with_cells(nodes).withColumn("label", F.col("node")))
    columns = ["node", "doc_id", "set_key", "sketch", "label", "cells"]
    links = materialize(confirm_links(docs, members.select(columns), like, id_col, text_col))
    linked = connected_components(links)
    rest = _unconnected(members, linked)
    if rest is not None:
        more = confirm_links(docs, rest.select(columns), like, id_col, text_col)
        linked = connected_components(links.unionByName(more))

    grouped = classes.select("node", "set_key", "doc_id", "copies").join(linked, "node", "left")
    grouped = grouped.where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    grouped = materialize(grouped)
    heads = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    heads, n = materialize_counted(grouped.join(heads, "component").select("set_key", "component_id"))
    heads = heads.withColumn("grouped", F.lit(True))
    result = signed.join(F.broadcast(heads) if n <= MAX_BROADCAST_ROWS else heads, "set_key", "left")
    head = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", head.alias("component_id"), F.col("doc_id").eqNullSafe(head).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row left of every group, the one of the smallest id; columns unchanged.

    Rows are told apart by a stored number, not by their id: different texts stay, also
    where they share an id or have none.
    """
    rows, row = stored_with_row_ids(docs)
    grouped = materialize(group_near_duplicates(rows, like, row, text_col))
    copies = grouped.where("not kept").select(F.col("doc_id").alias(row), "component_id")
    firsts = copies.select(F.col("component_id").alias(row), "component_id").distinct()
    members, n = materialize_counted(copies.unionByName(firsts))
    members = F.broadcast(members) if n <= MAX_BROADCAST_ROWS else members
    members = materialize(rows.select(row, F.col(id_col).alias("id")).join(members, row))
    best = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row))[row].alias(row))
    dropped = members.select(row).join(best, row, "left_anti")
    dropped, n = materialize_counted(dropped)
    return rows.join(F.broadcast(dropped) if n <= MAX_BROADCAST_ROWS else dropped, row, "left_anti").drop(row)
