"""Benchmark decontamination: find passages of test items in training documents.

Every test item gives seeds: runs of three words that are rare, judged by how often
their words occur in the whole corpus. Where a document holds a seed, the text around
it is aligned with the item by Smith-Waterman over words, which scores verbatim,
edited and paraphrased copies alike.

The items are the query set and are taken in blocks of bounded size; each block is
held against all documents in narrow passes. Documents are never shuffled, so a
passage that a third of them share costs no more than any other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import stored_with_row_ids
from stratum.plans.joins import MAX_BROADCAST_ROWS, materialize_counted

SEED_WORDS = 3
# A seed is rare if its words meet by chance less often than once in 2**RARE_BITS places.
RARE_BITS = 24
# Share of an item's best possible alignment score that marks a passage as a copy.
MIN_SCORE = 0.5
# A passage that aligns as well as so many words in a row is a copy, however long the item.
FRAGMENT_WORDS = 13
# Words that a passage shares with its item at least; of a shorter item, all but one.
SHARED_WORDS = 6
# Items held against the documents at a time.
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1

_WORD = re.compile(r"\w+")
_RESULT = "doc_id string, item_id long, score double, first_word long, last_word long, shared_words long"


def item_words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass
class ItemBlock:
    """Some test items as word numbers, with their vocabulary and seeds."""

    items: list[tuple[int, np.ndarray]]
    vocabulary: dict[str, int]
    codes: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    places: list[list[tuple[int, int]]] = field(default_factory=list)

    @classmethod
    def of(cls, texts: list[tuple[int, str | None]]) -> "ItemBlock":
        vocabulary: dict[str, int] = {}
        items = []
        for item_id, text in texts:
            numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in item_words(text)]
            if len(numbers) >= SEED_WORDS:
                items.append((item_id, np.array(numbers, np.int64)))
        return cls(items, vocabulary)

    def numbers(self, text: str | None) -> np.ndarray:
        """A text's words as numbers, -1 for words no item has."""
        words = item_words(text)
        get = self.vocabulary.get
        return np.fromiter((get(w, -1) for w in words), np.int64, len(words))

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        """Keep each item's rare seeds, and its rarest quarter in any case.

        An item of one seed has no other evidence, so that must be as rare as two.
        """
        bits = -np.log2((counts + 1) / (total + len(counts) + 1))
        seeds: dict[int, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self.items):
            codes = seed_codes(words)
            rarity = sum(bits[words[i : i + len(codes)]] for i in range(SEED_WORDS))
            enough = np.sort(rarity)[-math.ceil(len(rarity) / 4)]
            least = min(RARE_BITS, enough) if len(codes) > 1 else 2 * RARE_BITS
            for at in np.flatnonzero(rarity >= least):
                seeds.setdefault(int(codes[at]), []).append((k, int(at)))
        self.codes = np.array(sorted(seeds), np.uint64)
        self.places = [seeds[int(c)] for c in self.codes]


def seed_codes(numbers: np.ndarray) -> np.ndarray:
    """One code per run of ``SEED_WORDS`` word numbers."""
    n = max(len(numbers) - SEED_WORDS + 1, 0)
    code = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        code = (code << np.uint64(21)) | (numbers[i : i + n].astype(np.uint64) & np.uint64(0x1FFFFF))
    return code


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int, int]:
    """Smith-Waterman over words: best score, first and last passage word, words matched."""
    width = len(passage)
    slope = np.arange(width + 1, dtype=np.int64) * -GAP
    table = np.zeros((len(item) + 1, width + 1), np.int64)
    for i, word in enumerate(item, 1):
        step = table[i - 1, :-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(table[i - 1] + GAP, 0)
        row[1:] = np.maximum(row[1:], step)
        table[i] = np.maximum.accumulate(row + slope) - slope
    i, j = (int(x) for x in np.unravel_index(np.argmax(table), table.shape))
    best, last, matched = int(table[i, j]), j - 1, 0
    while table[i, j] > 0:
        same = passage[j - 1] == item[i - 1]
        if table[i, j] == table[i - 1, j - 1] + (MATCH if same else MISMATCH):
            matched += bool(same)
            i, j = i - 1, j - 1
        elif table[i, j] == table[i - 1, j] + GAP:
            i -= 1
        else:
            j -= 1
    return best, j, last, matched


def is_copy(item_length: int, score: int, matched: int) -> bool:
    """Whether an alignment is evidence of a copy: a long fragment, or most of the item.

    A single seed, or half of a short item, also occurs in texts that never saw the item.
    """
    if score >= MATCH * FRAGMENT_WORDS:
        return True
    needed = min(item_length, max(SEED_WORDS + 1, min(item_length - 1, SHARED_WORDS)))
    return score >= MIN_SCORE * MATCH * item_length and matched >= needed


def find_copies(block: ItemBlock, numbers: np.ndarray) -> list[tuple[int, float, int, int, int]]:
    """Best alignment of every item found in one document: item, score, first, last, matched."""
    codes = seed_codes(numbers)
    if not len(codes) or not len(block.codes):
        return []
    known = numbers >= 0
    whole = known[: len(codes)].copy()
    for i in range(1, SEED_WORDS):
        whole &= known[i : i + len(codes)]
    spots = np.flatnonzero(whole)
    at = np.searchsorted(block.codes, codes[spots]).clip(max=len(block.codes) - 1)
    hit = block.codes[at] == codes[spots]
    starts: dict[int, list[int]] = {}
    for spot, code in zip(spots[hit].tolist(), at[hit].tolist()):
        for item, offset in block.places[code]:
            starts.setdefault(item, []).append(spot - offset)
    found = []
    for item, begins in starts.items():
        item_id, words = block.items[item]
        slack = len(words) // 2 + 2
        best = None
        begins.sort()
        low = begins[0]
        for here, after in zip(begins, begins[1:] + [None]):
            if after is not None and after - here <= slack:
                continue  # the same stretch of text
            a, b = max(low - slack, 0), here + len(words) + slack
            score, first, last, matched = align(words, numbers[a:b])
            candidate = (score, a + first, a + last, matched)
            best = candidate if best is None or candidate[0] > best[0] else best
            low = after
        if is_copy(len(words), best[0], best[3]):
            found.append((item_id, best[0] / (MATCH * len(words)), *best[1:]))
    return found


def _word_counts(docs: DataFrame, block: ItemBlock) -> tuple[np.ndarray, int]:
    """How often each word of the items occurs in all documents, and the number of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(block.vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                sums += np.bincount(block.numbers(text) + 1, minlength=len(sums))
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"word": used, "n": sums[used]})

    counted = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(block.vocabulary) + 1, np.int64)
    for word, n in counted.collect():  # one row per word of the item block
        counts[word] = n
    return counts[1:], int(counts.sum())


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Documents that hold a copy of a test item, one row per document and item.

    ``items`` has item_id and text. Returns doc_id, item_id, score (share of the best
    possible alignment), the document's first and last word of the passage, and the
    number of words shared. A fragment of a long item is reported as well, with its low
    score. Items of fewer than three words, and of three common ones, are too short to
    recognise; null texts match nothing; repeated rows each report.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    result = None
    block: list[tuple[int, str | None]] = []

    def search(block: ItemBlock) -> DataFrame:
        block.choose_seeds(*_word_counts(texts, block))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, *copy)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for copy in find_copies(block, block.numbers(text))
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "last_word", "shared_words"])

        return texts.mapInPandas(scan, _RESULT)

    rows = items.select("item_id", "text").where("text is not null").toLocalIterator()
    for row in rows:
        block.append((row.item_id, row.text))
        if len(block) == block_items:
            found = search(ItemBlock.of(block))
            result = found if result is None else result.unionByName(found)
            block = []
    if block or result is None:
        found = search(ItemBlock.of(block))
        result = found if result is None else result.unionByName(found)
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a copy of a test item, columns unchanged.

    Rows are told apart by a stored number, not by ``id_col``: clean texts stay where a
    contaminated one has the same id or none has any.
    """
    rows, row = stored_with_row_ids(docs)
    leaks = find_contamination(rows, items, row, text_col).select(F.col("doc_id").alias(row)).distinct()
    leaks, n = materialize_counted(leaks)
    return rows.join(F.broadcast(leaks) if n <= MAX_BROADCAST_ROWS else leaks, row, "left_anti").drop(row)
