"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, source_dir)``, reads the Parquet tables there and
returns what the operator found, with texts and token ids reduced to checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    chat,
    decontamination,
    html_text,
    licenses,
    manifest,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
)

N_SHARDS = 24


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a third of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fitted_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    labels = read(spark, source_dir, "labels").where(~held_out())
    return toxicity.fit_on(read(spark, source_dir, "documents"), labels)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents holding a passage of a benchmark item, with its place and alignment score."""
    docs = read(spark, source_dir, "documents")
    return decontamination.find_contamination(docs, read(spark, source_dir, "benchmark"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack_documents(read(spark, source_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out labels."""
    model = fitted_toxicity(spark, source_dir)
    docs = read(spark, source_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.judge_quality(read(spark, source_dir, "documents")).drop("text")


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and expressions found in every document."""
    return licenses.scan_licenses(read(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    like = near_duplicates.Similarity(shingle_words=3, percent=85, bands=28)
    return near_duplicates.group_near_duplicates(read(spark, source_dir, "documents"), like)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, source_dir, "pages")
    model = html_text.fit_on(pages)
    texts = pages.select("page_id", "url", html_text.main_text("html", model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document in 24 shards of near-equal bytes."""
    placed = sharding.shard_documents(read(spark, source_dir, "documents"), N_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the training windows of all conversations hold."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def token_counts_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(read(spark, source_dir, "documents"))


def proven_documents(docs: DataFrame) -> DataFrame:
    """Merkle proof of every document as it was (``text``), checked against ``text_now``."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        "doc_id",
        "source",
        manifest.row_digest(*values, F.col("text")).alias("leaf"),
        manifest.row_digest(*values, F.col("text_now")).alias("leaf_now"),
    )
    made = manifest.build_manifest(rows, digest="leaf", order="doc_id", group="source")
    checked = manifest.prove(made).select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        F.lit(made.root).alias("root"),
        F.sha2(manifest.siblings(), 256).alias("proof_sha256"),
        manifest.fold(F.col("row.leaf_now")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
