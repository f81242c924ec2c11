"""Fixity audit of WARC archives with Merkle trees.

Each record is hashed. Records are grouped into ranges of file offsets, whose hash
covers their records in order; sixteen ranges make a range of the next level, up to
one root per file. Replicas agree if their roots agree. Where they differ, only the
branches that differ are followed down, and only the records of differing leaf ranges
are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.plans.joins import materialize

# Bytes of a leaf range, and ranges that make one of the next level.
LEAF_BYTES = 1 << 20
FANOUT = 16
# Levels above the leaves: ranges of the last one cover 16 TB, more than a file holds.
LEVELS = 6
# About this many bytes of pages go into one file.
FILE_BYTES = 1 << 28


def warc_records(pages: DataFrame, n_files: int) -> DataFrame:
    """Web pages as WARC response records laid out in ``n_files`` files.

    ``pages`` has page_id, url and html. Returns file, offset, page_id and record, the
    record's bytes; offsets follow page_id within a file. Null urls and pages count as
    empty.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    file = F.pmod(F.xxhash64("page_id", "url"), F.lit(n_files)).cast("int")
    rows = pages.select(file.alias("file"), "page_id", record.alias("record"))
    order = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(order), F.lit(0)))


def hash_records(records: DataFrame) -> DataFrame:
    """file, offset and digest of every record; ``records`` has file, offset, record."""
    content = F.coalesce(F.col("record"), F.lit("").cast("binary"))
    return records.select("file", "offset", F.unhex(F.sha2(content, 256)).alias("digest"))


def _digest(parts: Column) -> Column:
    """Hash of (place, digest) pairs in order."""
    text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"].cast("string"), F.hex(p["digest"]))), ",")
    return F.unhex(F.sha2(text.cast("binary"), 256))


def merkle_levels(hashes: DataFrame, leaf_bytes: int = LEAF_BYTES) -> list[DataFrame]:
    """Tree levels from leaf ranges up to one root per file: file, node, digest.

    A node gathers the records of one leaf range or at most ``FANOUT`` nodes.
    """
    placed = F.sort_array(F.collect_list(F.struct(F.col("at"), F.col("digest"))))
    level = hashes.select("file", F.floor(F.col("offset") / leaf_bytes).alias("node"), F.col("offset").alias("at"), "digest")
    levels = []
    for _ in range(LEVELS + 1):
        nodes = materialize(level.groupBy("file", "node").agg(placed.alias("parts")).select("file", "node", _digest(F.col("parts")).alias("digest")))
        levels.append(nodes)
        level = nodes.select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("at"), "digest")
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digest differs or is missing on one side."""
    a = left.select(*keys, F.col("digest").alias("original"))
    b = right.select(*keys, F.col("digest").alias("replica"))
    return a.join(b, keys, "full_outer").where(~F.col("original").eqNullSafe(F.col("replica")))


def audit_replica(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Both have file, offset and record. Returns file, offset, status (``changed``,
    ``missing`` from the replica or ``extra`` in it) and both digests. Records repeated
    at one offset are compared as a set.
    """
    hashes = [materialize(hash_records(side)) for side in (original, replica)]
    trees = [merkle_levels(side, leaf_bytes) for side in hashes]
    bad = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for below in range(LEVELS - 1, -1, -1):
        parents = bad.withColumnRenamed("node", "parent")
        sides = [
            tree[below].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi")
            for tree in trees
        ]
        bad = materialize(_differing(*sides, ["file", "node"]).select("file", "node"))
    suspects = [
        side.withColumn("node", F.floor(F.col("offset") / leaf_bytes))
        .join(bad, ["file", "node"], "left_semi")
        .groupBy("file", "offset")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_set("digest")), F.hex), ",").alias("digest"))
        for side in hashes
    ]
    status = reduce(
        lambda other, case: F.when(F.col(case[0]).isNull(), F.lit(case[1])).otherwise(other),
        [("replica", "missing"), ("original", "extra")],
        F.lit("changed"),
    )
    return _differing(*suspects, ["file", "offset"]).select("file", "offset", status.alias("status"), "original", "replica")
