"""Quality rules as a short-circuit cascade.

Every rule is a condition over a document's word and line statistics. Rules are
timed and counted on a small sample, then chained so that the rule rejecting most
per second comes first; a document is tested only until one rule rejects it. The
order changes the cost, never the verdict.

Everything is DataFrame expressions: nothing leaves the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the text column to a boolean column."""

    name: str
    rejects: Callable[[Column], Column]


def _share(text: Column, pattern: str, percent: int) -> Column:
    """Whether characters matching ``pattern`` exceed ``percent`` of those in words."""
    words = F.length(F.regexp_replace(text, WHITE, ""))
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) * 100 > words * percent


RULES = (
    Rule("symbols", lambda t: _share(t, SYMBOLS, 8)),
    Rule("capitals", lambda t: _share(t, r"\p{Lu}+", 50)),
    Rule("exclamations", lambda t: _share(t, "[!?]+", 10)),
    Rule("digits", lambda t: _share(t, r"\p{Nd}+", 50)),
    Rule("word_length", lambda t: F.length(t) > 100 * F.size(F.split(t, WHITE))),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> list[Rule]:
    """Rules by rejections per second on a sample of about ``SAMPLE_ROWS`` documents."""
    from stratum.plans.joins import materialize_counted

    total = docs.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample, n = materialize_counted(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).sample(share, 7))
    if n == 0:
        return list(rules)

    def run(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return hits, time.perf_counter() - began

    run(F.length("text") < 0)
    floor = run(F.length("text") < 0)[1]
    gain = {}
    for rule in rules:
        hits, seconds = run(rule.rejects(F.col("text")))
        gain[rule.name] = hits / max(seconds - floor, 1e-3)
    return sorted(rules, key=lambda r: (-gain[r.name], r.name))


def passes(text: Column, ordered: list[Rule]) -> Column:
    """True if no rule rejects the text; later rules run only where earlier ones did not."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(text), F.lit(False)).otherwise(verdict)
    return verdict


def _joined_runs(size: int) -> Column:
    """Hashes of runs of ``2 * size`` words from ``hashes``, those of runs of ``size``."""
    n = F.greatest(F.size("hashes") - size, F.lit(0))
    return F.zip_with(
        F.slice("hashes", F.lit(1), n), F.slice("hashes", F.lit(size + 1), n), lambda a, b: F.xxhash64(a, b)
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(windows)
    pairs = F.zip_with(
        F.slice(placed, F.lit(1), n - 1),
        F.slice(placed, F.lit(2), n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    size = F.lit(REPEAT_WINDOW)
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + size - F.greatest(s, a["end"])).alias("n"), (s + size).alias("end")),
        lambda a: a["n"],
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Returns doc_id, text, n_words, word_chars, n_symbols, n_dup_lines (lines holding a
    word that equal an earlier line), n_repeat_words (words inside 8-word windows that
    occur at least twice) and base_failed (fewer than 20 words, or more than 30 % of
    them repeated). A null text counts as empty. One narrow pass, no shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", WHITE), "")
    )
    hashed = split.select(
        "doc_id",
        "text",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.col("n_words")
    windowed = hashed
    for size in (1, 2, 4):  # hashes of runs of 2, 4 and 8 words, each from two of half the length
        windowed = windowed.withColumn("hashes", _joined_runs(size))
    windowed = windowed.withColumnRenamed("hashes", "windows")
    repeats = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))
    ).otherwise(0)
    counted = windowed.select(
        "doc_id",
        "text",
        n.cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", (n < 20) | (100 * F.col("n_repeat_words") > 30 * n))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every document and ``kept``: base rules passed, then the cascade."""
    ordered = order_rules(docs, text_col=text_col)
    return text_statistics(docs, id_col, text_col).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(F.col("text"), ordered))
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = judge_quality(docs.select(row.alias("row"), F.col(text_col).alias("body")), "row", "body")
    # The row number keeps the filter above the statistics; pushed below, it would repeat them.
    numbered = judged.select("doc_id", "kept", F.monotonically_increasing_id().alias("n"))
    return numbered.where("kept and n >= 0").select("doc_id.*")
