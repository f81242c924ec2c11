"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.plans.joins import materialize, materialize_counted


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(F.col(node)).alias("h"), F.col(node).alias("to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a table of (a, b) long pairs.

    Each round every node merges into the neighbour with the smallest hash (or stays),
    and the graph shrinks to the nodes chosen: stars vanish in two rounds, chains in
    about the logarithm of their length. Every round is stored; nothing is gathered on
    the driver.
    """
    both = edges.where("a <> b").unionByName(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both, n = materialize_counted(both.distinct())
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while n:
        chosen = both.groupBy("a").agg(F.min(_ranked("b")).alias("best"))
        chosen = materialize(chosen.select("a", F.least("best", _ranked("a"))["to"].alias("to")))
        labels = labels.join(chosen, labels.component == chosen.a, "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
        left = chosen.select("a", F.col("to").alias("new_a"))
        right = chosen.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        moved = both.join(left, "a").join(right, "b").where("new_a <> new_b")
        both, n = materialize_counted(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    return materialize(labels)
