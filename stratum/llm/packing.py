"""Packing documents into fixed-length token sequences along a space-filling curve.

A document's tokens are hashed into a vector, projected to three dimensions and
given their place on a Hilbert curve, so that documents with similar content follow
each other. The documents, in curve order, form one stream of tokens that is cut
every ``length`` tokens: every sequence but the last is full.

The order is found on (key, token count) rows only. Each document then learns where
it starts in the stream, and cuts its own tokens.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.text import MAX_CACHE_BYTES, BoundedCache
from stratum.plans.joins import MAX_BROADCAST_ROWS, materialize, materialize_counted

SEQUENCE_TOKENS = 2048
END_ID = 1
VECTOR_SIZE = 256
DIMENSIONS = 3
BITS = 16
# Bytes of word ids that a task keeps for the words after a space, most of a text.
WORD_CACHE_BYTES = 96 << 20


def _visible(character: str) -> bool:
    return character.isalnum() or "!" <= character <= "~"


def byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: itself if it is visible."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


# Packers of the short id lists that single words give, by length.
_PACKERS = [struct.Struct(f"<{n}I").pack for n in range(24)]


def _as_bytes(ids: list[int]) -> bytes:
    if len(ids) < len(_PACKERS):
        return _PACKERS[len(ids)](*ids)
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(BoundedCache):
    """Token ids (little-endian bytes) of the pieces of texts between spaces.

    A byte-level BPE tokenizer never merges across a space or line break that is
    followed by a visible character, nor from a letter to punctuation, so such parts
    can be encoded on their own and kept. ``lead`` is what stands before each piece.
    """

    def __init__(self, encode: Callable[[str], bytes], word: Callable[[str], bytes], lead: str, bare: "PieceIds | None" = None, room: int = MAX_CACHE_BYTES):
        super().__init__(room)
        self._encode, self._word, self._lead = encode, word, lead
        self._bare = self if bare is None else bare
        self._alone = {mark: encode(mark) for mark in "\n.,;:!?"}

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = self._word(self._lead + piece)
            self.keep(piece, ids)
            return ids
        if not piece or not _visible(piece[0]):
            raise ValueError("the piece does not start with a visible character")
        head, *lines = piece.split("\n")
        if lines and all(part and _visible(part[0]) and _visible(part[-1]) for part in (head, *lines)):
            return self._alone["\n"].join([self[head], *map(self._bare.__getitem__, lines)])
        if piece[-1] in self._alone and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self._alone[piece[-1]]
        else:
            ids = self._encode(self._lead + piece)
        self.keep(piece, ids)
        return ids


class TextIds:
    """Token ids of whole texts; texts with unusual spacing are encoded in one go."""

    def __init__(self, path: str, specials_as_text: bool = False, cache_bytes: int = WORD_CACHE_BYTES):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = specials_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [] if specials_as_text else [token.content for token in added]
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._first = PieceIds(self._encode, self._word, "")
        self._next = PieceIds(self._encode, self._word, " ", self._first, cache_bytes)

    def _encode(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """Ids of one run of letters, which needs no splitting."""
        if word.isascii():
            letters = word.replace(" ", self._letters[32])
        else:
            letters = word.encode().decode("latin-1").translate(self._letters)
        return _as_bytes([token.id for token in self._model.tokenize(letters)])

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(special in text for special in self._specials):
            return self._encode(text)
        first, *rest = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._next.__getitem__, rest))
        except ValueError:
            return self._encode(text)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one per row, below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of hashed token counts, one row per document."""
    shares = np.sqrt(vectors / np.maximum(vectors.sum(1, keepdims=True), 1))
    axes = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
    # A logistic squash spreads the projections over the whole grid.
    spread = 1 / (1 + np.exp(-2.5 * (shares @ axes)))
    return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1))


def tokenize(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", specials_as_text: bool = False,
    cache_bytes: int = WORD_CACHE_BYTES,
) -> DataFrame:
    """Per document: doc_id, curve_key, doc_tokens and ids (little-endian 32-bit, with the end id)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = TextIds(tokenizer, specials_as_text, cache_bytes)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [pieces.of(t) + end for t in part["text"]]
                vectors = np.array(
                    [np.bincount(np.frombuffer(i, "<u4") % VECTOR_SIZE, minlength=VECTOR_SIZE) for i in ids]
                )
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "curve_key": curve_keys(vectors),
                        "doc_tokens": np.array([len(i) // 4 for i in ids], np.int64),
                        "ids": ids,
                    }
                )

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = rows.mapInPandas(encode, "doc_id string, curve_key long, doc_tokens long, ids binary")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def stream_starts(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``stream_start``: the sum of ``amount`` over all rows before, in ``order``.

    Rows are dealt into ranges of equal size; sums of the ranges, one row each, give
    every range its offset. ``order`` must be unique per row.
    """
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = rows.repartitionByRange(int(parts), *order).withColumn("range_id", F.spark_partition_id())
    ranged = materialize(ranged)
    totals = ranged.groupBy("range_id").agg(F.sum(amount).alias("total"))
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range_id", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "range_id")
        .select(*rows.columns, (F.col("offset") + F.col("_inside")).alias("stream_start"))
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    specials_as_text: bool = False,
    cache_bytes: int = WORD_CACHE_BYTES,
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens without padding between them.

    ``tokenizer`` is the path of a byte-level BPE vocabulary; by default the 50k one in
    ``$TOKENIZER_DIR``. Returns one row per piece of a document in a sequence: doc_id,
    start (tokens of the document before it), length, ids, doc_tokens, sequence_id and
    offset. Every token lies in exactly one piece. A null or empty text is its end id
    alone; repeated rows are packed each on its own. Strings of special tokens inside a
    text become these tokens, unless ``specials_as_text`` keeps them ordinary text.
    ``cache_bytes`` bounds the word ids that each task keeps; less is slower, with equal results.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = tokenize(docs, tokenizer, id_col, text_col, specials_as_text, cache_bytes).withColumn("row_id", F.monotonically_increasing_id())
    stored = materialize(encoded)
    light = stored.select("row_id", "curve_key", "doc_tokens")
    starts, n = materialize_counted(stream_starts(light, ["curve_key", "row_id"], "doc_tokens").select("row_id", "stream_start"))
    placed = stored.join(F.broadcast(starts) if n <= MAX_BROADCAST_ROWS else starts, "row_id")

    first = F.floor(F.col("stream_start") / length)
    last = F.floor((F.col("stream_start") + F.col("doc_tokens") - 1) / length)
    cut = placed.select(
        "doc_id", "doc_tokens", "ids", "stream_start", F.explode(F.sequence(first, last)).alias("sequence_id")
    )
    begin = F.greatest(F.col("sequence_id") * length, "stream_start")
    end = F.least((F.col("sequence_id") + 1) * length, F.col("stream_start") + F.col("doc_tokens"))
    start = (begin - F.col("stream_start")).alias("start")
    return cut.select(
        "doc_id",
        start,
        (end - begin).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: sequence_id, ids and the doc_id of each piece in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
    )
