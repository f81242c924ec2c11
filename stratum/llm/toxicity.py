"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on toxic text,
which holds the word beginnings found in far more toxic than ordinary documents on
top of the common vocabulary. Each word of a text is a window compressed with both;
windows that the toxic dictionary shortens speak for toxicity. A logistic
calibration turns the counts of such windows, by bytes saved and bytes left, into a
score between 0 and 1.

The model is a few kilobytes and is fitted on a bounded sample of labelled rows.
Scoring is one narrow pass over whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import BoundedCache, words_of

# Labelled documents used for fitting, at most; longer texts are not among them.
FIT_DOCUMENTS = 8000
FIT_LENGTH = 50_000
# Parts of the labelled texts that are left out in turn, so that the calibration sees unseen texts.
FOLDS = 3
# Ordinary texts that the common dictionary is trained on, at most.
ORDINARY_TEXTS = 4000
ORDINARY_BYTES = 24 * 1024
TOXIC_BYTES = 1200
# Standard errors by which a word beginning must be commoner in toxic documents.
MIN_EVIDENCE = 7.0
# Toxic texts that must have a word beginning for it to count.
MIN_TEXTS = 3
LEVEL = 3
REJECT_SCORE = 0.7

# Ends every window and both dictionaries: a known match keeps short windows compressible.
_ANCHOR = b" " + bytes(b for b in range(1, 31) if b not in (9, 10, 13))
_SAVED, _LEFT = 7, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of both kinds of text and the calibration of window counts."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


class WindowKinds(BoundedCache):
    """Word to the kind of its window: 0, or a cell of (bytes saved, bytes left)."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0
        )

        def compressor(extra: bytes) -> zstandard.ZstdCompressor:
            content = zstandard.ZstdCompressionDict(
                ordinary + extra + _ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            content.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)

        self._ordinary = compressor(b"\xff" * len(toxic)).compress
        self._toxic = compressor(toxic).compress
        self._floor = len(self._toxic(b" " + _ANCHOR))

    def __missing__(self, word: bytes) -> int:
        window = b" " + word + _ANCHOR
        with_toxic = len(self._toxic(window))
        saved = min(len(self._ordinary(window)) - with_toxic, _SAVED)
        left = min(max(with_toxic - self._floor, 0), _LEFT - 1)
        kind = 1 + (saved - 1) * _LEFT + left if saved > 0 else 0
        self.keep(word, kind)
        return kind

    def features(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        kinds = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        counts = np.bincount(kinds, minlength=_SAVED * _LEFT + 1)
        counts[0] = len(words)
        return np.append(np.log1p(counts), 1.0)


def _beginnings(text: str | None) -> set[bytes]:
    """Beginnings of 4 to 12 bytes of a text's words, and its shorter words."""
    words = set(words_of(text))
    return words.union(*[{w[:k] for w in words} for k in range(4, 13)]) - {w for w in words if len(w) > 12}


class _Beginnings:
    """How many ordinary and toxic texts have each word beginning of the toxic ones."""

    def __init__(self, documents: list[tuple[str, int]], known: set[bytes]):
        self.texts, self.counts = [0, 0], (Counter(), Counter())
        for text, label in documents:
            self.texts[label] += 1
            self.counts[label].update(_beginnings(text) & known)

    def evidence(self, without: "_Beginnings | None" = None) -> list[tuple[float, bytes]]:
        """Beginnings by how much commoner they are in toxic texts, in standard errors."""
        left_out = without or _Beginnings([], set())
        ordinary_texts, toxic_texts = (n - m for n, m in zip(self.texts, left_out.texts))
        if not ordinary_texts or not toxic_texts:
            return []
        ranked = []
        for start, toxic in self.counts[1].items():
            toxic -= left_out.counts[1][start]
            if toxic < MIN_TEXTS:
                continue
            ordinary = self.counts[0][start] - left_out.counts[0][start]
            gap = (toxic + 0.5) / (toxic_texts + 1) - (ordinary + 0.5) / (ordinary_texts + 1)
            mean = (toxic + ordinary + 1) / (ordinary_texts + toxic_texts + 2)
            error = np.sqrt(mean * (1 - mean) * (1 / ordinary_texts + 1 / toxic_texts))
            ranked.append((gap / error * (1 + 0.02 * len(start)), start))
        return sorted(ranked, reverse=True)


def _toxic_dictionary(ranked: list[tuple[float, bytes]]) -> bytes:
    """Word beginnings much commoner in toxic texts, the strongest last."""
    floor = min(MIN_EVIDENCE, ranked[0][0] / 2) if ranked else 0.0
    picked: list[bytes] = []
    content = b""
    for evidence, start in ranked:
        if evidence < floor or len(content) > TOXIC_BYTES:
            break
        if b" " + start not in content:
            picked.append(b" " + start)
            content += picked[-1]
    return b"".join(reversed(picked))


def _common_dictionary(documents: list[tuple[str, int]]) -> bytes:
    """A dictionary that zstandard trains on ordinary texts."""
    ordinary = [b" ".join(words_of(t)) for t, label in documents if not label][:ORDINARY_TEXTS]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, ordinary, level=LEVEL, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: use them as they are
        return b" ".join(ordinary)[-ORDINARY_BYTES:]


def fit(documents: list[tuple[str, int]]) -> ToxicityModel:
    """Train dictionaries on labelled texts, and calibrate on texts left out of the toxic one in turn.

    Without texts of both labels the model scores everything with the share of toxic
    texts it saw.
    """
    seen = Counter(start for text, label in documents if label for start in _beginnings(text))
    known = {start for start, texts in seen.items() if texts >= MIN_TEXTS}
    folds = [_Beginnings(documents[i::FOLDS], known) for i in range(FOLDS)]
    everything = _Beginnings([], set())
    for fold in folds:
        for label in (0, 1):
            everything.texts[label] += fold.texts[label]
            everything.counts[label].update(fold.counts[label])
    common, toxic = _common_dictionary(documents), _toxic_dictionary(everything.evidence())
    labels = np.array([label for _, label in documents], float)
    if not 0 < labels.sum() < len(labels):
        share = float(labels.mean()) if len(labels) else 0.0
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        return ToxicityModel(common, toxic, (0.0,) * (_SAVED * _LEFT + 1) + (float(bias),))
    x = np.zeros((len(documents), _SAVED * _LEFT + 2))
    for i, fold in enumerate(folds[: len(documents)]):
        kinds = WindowKinds(common, _toxic_dictionary(everything.evidence(without=fold)))
        x[i::FOLDS] = [kinds.features(text) for text, _ in documents[i::FOLDS]]
    mean, spread = x.mean(0), x.std(0) + 1e-3
    mean[-1], spread[-1] = 0.0, 1.0
    scaled = (x - mean) / spread
    penalty = np.full(x.shape[1], 3.0)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(scaled @ w, -30, 30)))
        hessian = (scaled * (p * (1 - p))[:, None]).T @ scaled + np.diag(penalty)
        w -= np.linalg.solve(hessian, scaled.T @ (p - labels) + penalty * w)
    w /= spread
    w[-1] -= w @ mean
    return ToxicityModel(common, toxic, tuple(w.tolist()))


def fit_on(docs: DataFrame, labels: DataFrame, max_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic; rows with a null id,
    text or label and texts above ``FIT_LENGTH`` characters are not used.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    # Only the sampled labels, a bounded set, are joined to the texts.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.where(F.length("text") <= FIT_LENGTH).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sorted((r.doc_id, r.text, int(r.toxic > 0)) for r in rows.toLocalIterator())
    order = np.random.default_rng(7).permutation(len(sample))
    return fit([sample[i][1:] for i in order])


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score of a whole text between 0 and 1; null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WindowKinds(model.ordinary, model.toxic)
        weights = np.array(model.weights)
        for batch in texts:
            sums = np.array([kinds.features(t) @ weights for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` scored below the rejection score, with their columns unchanged."""
    return docs.where(toxicity(F.col(text_col), model) < REJECT_SCORE)
