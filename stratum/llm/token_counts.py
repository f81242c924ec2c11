"""Token counts of whole texts, mostly without running the tokenizer.

Many vocabulary strings encode alone as a single token. Which ones is proven once, by
encoding every word-final string of the vocabulary; a word of a text that is among them
counts as one token. Only the rest is merged by the tokenizer's own model.

The counts are exact for vocabularies that lower-case texts, drop white space and mark
word ends, because no token then reaches across white space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import BoundedCache

WORD_END = "</w>"
LIMIT = 2048
# How the vocabulary splits printable ASCII text, once lower-cased.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

# Marks that often end a word and are always words of their own.
_MARKS = frozenset(".,;:!?")


def single_token_words(tokenizer) -> frozenset[str]:
    """Word-final vocabulary strings that the model encodes as one token, without their end mark."""
    words = (v.removesuffix(WORD_END) for v in tokenizer.get_vocab() if v.endswith(WORD_END))
    return frozenset(w for w in words if len(tokenizer.model.tokenize(w)) == 1)


class PieceCounts(BoundedCache):
    """Token count of each piece of text between spaces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._single = single_token_words(self._tokenizer)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if not self._single or self._encoded(" a  b ") != self._encoded("a") + self._encoded("b"):
            raise ValueError(f"{path} does not mark word ends or keeps white space")

    def _encoded(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, word: str) -> int:
        return 1 if word in self._single else len(self._model.tokenize(word))

    def __missing__(self, piece: str) -> int:
        word = piece[:-1]
        if piece[-1:] in _MARKS and word.lower().isalpha():
            return self[word] + self._merged(piece[-1])
        if piece.isascii() and piece.isalpha():
            count = self._merged(piece.lower())
        elif any(s in piece for s in self._special):
            count = self._encoded(piece)
        elif piece.isascii() and piece.isprintable():
            count = sum(map(self._merged, _ASCII_WORDS.findall(piece.lower())))
        else:
            plain = self._tokenizer.normalizer.normalize_str(piece)
            count = sum(self._merged(w) for w, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        self.keep(piece, count)
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        # Python splits at four control characters that the vocabulary treats as text.
        pieces = text.split(" ") if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return sum(map(self.__getitem__, pieces))


def token_count(text: str | Column, tokenizer: str | None = None) -> Column:
    """Tokens of each text, without begin, end or padding; 0 for null and empty texts.

    ``tokenizer`` is the path of a vocabulary with word ends, by default the 49k one in
    ``$TOKENIZER_DIR``. Strings of special tokens inside a text count as these tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceCounts(path)
        for texts in batches:
            yield pd.Series([pieces.of(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    limit: int = LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Null and empty texts have no bytes and no tokens; repeated rows and rows without an id
    each keep a row of their own; an empty table gives none. Other columns do not matter.
    """
    text = F.col(text_col)
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
