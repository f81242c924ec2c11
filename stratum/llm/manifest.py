"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of each group (a source, say) are the leaves of a tree in which every
``FANOUT`` consecutive nodes have a parent, whose digest covers theirs. The groups' top
nodes are the leaves of one more tree, which ends in the root digest of the dataset.

Inner nodes are stored content-addressed: a record maps a digest to its children's
digests, and holds nothing about where they lie. A proof is found by descending from the
root: each digit of a leaf's rank, in base ``FANOUT``, picks one child, and the children
not picked are collected. Leaves that share a path descend it together, so a level costs
one join of as many rows as it has nodes. Reversed, the collected segments lead from the
leaf back to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.packing import stream_starts
from stratum.plans.joins import MAX_BROADCAST_ROWS, materialize, salted_join

FANOUT = 16
_PATH = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    ``leaves`` holds each given row (a struct) with its digest, ``tree`` (the place of its
    group), ``rank`` in the group and ``width``, the group's row count. ``trees`` has tree,
    height and top digest of each group. ``records`` holds, per level of the groups' trees,
    digests and their children, and ``top_records`` the same for the tree above them.
    ``root`` is None for an empty table.
    """

    leaves: DataFrame
    trees: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]
    root: str | None


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else byte length, ``:`` and the value as text."""

    def framed(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.sha2(F.concat(*[framed(v.cast("string")) for v in values]), 256)


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, from 0, nulls first."""
    one = rows.withColumn("_one", F.lit(1).cast("long"))
    return stream_starts(one, order, "_one").withColumnRenamed("stream_start", name).drop("_one")


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of each level above ``nodes`` (tree, rank, digest, width), and the top nodes.

    ``width`` is the number of nodes in the tree's level, ``most`` the largest of them.
    """
    levels, tops, height = [], [], 0
    while True:
        tops.append(nodes.where("width = 1").select("tree", F.lit(height).alias("height"), F.col("digest").alias("top")))
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, tops)
        child = F.struct("rank", "digest")
        parents = nodes.where("width > 1").groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(
            F.array_sort(F.collect_list(child)).alias("nodes"),
            F.ceil(F.first("width") / FANOUT).alias("width"),
        )
        children = F.transform("nodes", lambda n: n["digest"])
        stored = materialize(
            parents.select("tree", "rank", "width", F.sha2(F.array_join(children, ""), 256).alias("digest"), children.alias("children"))
        )
        levels.append(stored)
        nodes, most, height = stored.drop("children"), -(-most // FANOUT), height + 1


def build_manifest(rows: DataFrame, digest: str, order: str, group: str) -> Manifest:
    """Manifest of ``rows``, whose column ``digest`` holds their digests.

    Leaves follow ``order`` within a group and groups follow their value, nulls first and
    text by its bytes. Equal values of ``order`` are ordered by digest, so the same rows
    always give the same root; repeated rows are leaves of their own. Any other columns
    are kept. No group's rows meet in one task.
    """
    # Null groups sort before all others, the empty text included.
    group_key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = rows.select(
        F.struct(*rows.columns).alias("row"), F.col(digest).alias("digest"), group_key.alias("group"), F.col(order).alias("order")
    )
    placed = materialize(_ranked(given, ["group", "order", "digest"], "at"))
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("width"))
    trees = materialize(_ranked(groups, ["first"], "tree"))
    size = trees.agg(F.count(F.lit(1)).alias("n"), F.max("width").alias("most")).first()
    if size.n <= MAX_BROADCAST_ROWS:
        grouped = placed.join(F.broadcast(trees), "group")
    else:
        grouped = salted_join(placed, trees, "group", "inner", salt_from=["at"])
    leaves = materialize(grouped.select("row", "digest", "tree", (F.col("at") - F.col("first")).alias("rank"), "width"))

    records, tops = _climb(leaves.drop("row"), size.most or 0)
    tops = materialize(tops)
    above = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("top").alias("digest"), F.lit(size.n).alias("width"))
    top_records, root = _climb(above, size.n)
    found = root.first()
    return Manifest(leaves, tops, records, top_records, found.top if found else None)


def _segment(children: Column, digit: Column) -> Column:
    """The children not picked, before and after the one at ``digit``."""
    left = F.array_join(F.slice(children, 1, digit), "")
    right = F.array_join(F.slice(children, digit + 2, FANOUT), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _children(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the children of each node (tree, rank, digest, above) by its digest."""
    known = records.select("digest", "children").dropDuplicates(["digest"])
    return nodes.join(known, "digest").drop("digest")


def _step_down(parents: DataFrame) -> DataFrame:
    """One row per child, with the segment beside it added to the path above."""
    each = parents.select("tree", "rank", "above", "children", F.posexplode("children").alias("digit", "digest"))
    above = F.concat("above", F.array(_segment(F.col("children"), F.col("digit"))))
    return each.select("tree", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), "digest", above.alias("above"))


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``manifest.leaves`` with ``proof`` and the top digest of their tree (``subroot``).

    A proof is an array of segments from the leaf's level up to the root, each with the
    digests of the siblings on its left and right, joined. ``requests`` (tree, rank) asks
    for some leaves only; the descent then visits no other paths.
    """

    def wanted(nodes: DataFrame, level: int, keys: tuple[str, ...] = ("tree", "rank")) -> DataFrame:
        if requests is None:
            return nodes
        rank = F.floor(F.col("rank") / FANOUT**level)
        return nodes.join(requests.select("tree", rank.alias("rank")).distinct(), list(keys), "left_semi")

    spark = manifest.leaves.sparkSession
    start = [] if manifest.root is None else [(0, 0, manifest.root, [])]
    nodes = spark.createDataFrame(start, f"tree long, rank long, digest string, above {_PATH}")
    for records in reversed(manifest.top_records):
        nodes = _step_down(_children(nodes, records))
    tops = nodes.select(F.col("rank").alias("tree"), "above").join(manifest.trees, "tree")
    tops = wanted(tops, 0, ("tree",)).select("tree", F.lit(0).cast("long").alias("rank"), F.col("top").alias("digest"), "above", "height")

    def of_height(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).drop("height")

    parents = None
    for height in range(len(manifest.records), 0, -1):
        entering = of_height(height)
        nodes = entering if parents is None else entering.unionByName(wanted(_step_down(parents), height))
        parents = _children(nodes, manifest.records[height - 1])

    leaves = manifest.leaves.join(manifest.trees.select("tree", F.col("top").alias("subroot")), "tree")
    if requests is not None:
        leaves = leaves.join(requests.select("tree", "rank").distinct(), ["tree", "rank"], "left_semi")
    alone = leaves.where("width = 1").join(of_height(0).select("tree", "above"), "tree")
    proven = alone.withColumn("proof", F.reverse("above")).drop("above")
    if parents is not None:
        digit = (F.col("rank") % FANOUT).cast("int")
        run = parents.withColumnRenamed("rank", "run")
        found = leaves.where("width > 1").withColumn("run", F.floor(F.col("rank") / FANOUT)).join(run, ["tree", "run"])
        path = F.reverse(F.concat("above", F.array(_segment(F.col("children"), digit))))
        proven = proven.unionByName(found.withColumn("proof", path).drop("run", "children", "above"))
    return proven


def fold(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that ``digest`` leads to with the siblings of ``proof``."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(proof: str = "proof") -> Column:
    """All sibling digests of a proof, joined from the leaf's level to the root."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")
