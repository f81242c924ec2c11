"""Words and word hashes shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans.joins import materialize

# Bytes that one cache of words holds at most, so workers stay small.
MAX_CACHE_BYTES = 24 << 20
# Longer pieces of text seldom come back and are never kept.
MAX_CACHED_LENGTH = 40
# What an entry takes besides the characters of its key.
_ENTRY_BYTES = 160


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and nothing else changed."""
    return text.encode().lower().split() if text else []


class BoundedCache(dict):
    """A dictionary of computed values that stops growing at ``room`` bytes."""

    def __init__(self, room: int = MAX_CACHE_BYTES):
        super().__init__()
        self._room = room

    def keep(self, piece: str | bytes, value: object) -> None:
        if len(piece) <= MAX_CACHED_LENGTH and self._room > 0:
            self._room -= _ENTRY_BYTES + len(piece)
            self[piece] = value


class WordHashes(BoundedCache):
    """Word to 64-bit hash, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self.keep(word, value)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def text_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches with at least one row."""
    return (b for b in batches if len(b))


def stored_with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a number for each row, and the new column's name, which ``df`` did not use."""
    name = "_row"
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return materialize(df.withColumn(name, F.monotonically_increasing_id())), name
