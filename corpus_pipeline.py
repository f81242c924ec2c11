"""A corpus made ready for training: filtered, deduplicated, decontaminated, packed.

``STAGES`` run in order. Each takes ``(spark, docs, source_dir)`` and returns the
documents it keeps, with their columns; the last returns packed sequences. ``run``
stores the result of every stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm import decontamination, near_duplicates, packing, quality, queries, toxicity
from stratum.llm.text import MAX_CACHE_BYTES
from stratum.plans.joins import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.fitted_toxicity(spark, source_dir))


def reject_poor_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, queries.read(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    # Workers still hold memory of the stages before.
    return packing.pack_documents(docs, cache_bytes=MAX_CACHE_BYTES)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_poor_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", reject_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = queries.read(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
