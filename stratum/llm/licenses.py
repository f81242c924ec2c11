"""Licence scan of document texts.

An Aho-Corasick automaton finds notice phrases and SPDX identifier tags in one pass
over each text's words. Tagged licence expressions such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0`` are put into
postfix order by a shunting-yard parser and evaluated: ``OR`` is permissive if one
side is, ``AND`` only if both are, ``WITH`` lifts a copyleft licence's conditions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notice phrases (words in sequence) and the label each stands for.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons": "cc",
    "licensed under cc": "cc",
    "isc license": "isc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# Licence families by the start of their SPDX identifier, and which are permissive.
FAMILIES = ("mit", "apache", "agpl", "lgpl", "gpl", "mpl", "epl", "bsd", "cc0", "cc", "isc", "zlib", "unlicense")
PERMISSIVE = {"mit", "apache", "bsd", "cc0", "isc", "zlib", "unlicense"}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, expressions array<string>, permissive boolean, score double"
)
# Everything below 0x80 but digits and a-z separates words.
_TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else ord(" ") for b in range(256)
)
_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_EXPRESSION = re.compile(r"[()]|[a-z0-9.+:-]+")


def to_postfix(expression: str) -> list[str] | None:
    """Shunting-yard: licence identifiers and operators in postfix order; None if malformed."""
    output: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in _EXPRESSION.findall(expression.lower()):
        if token in PRECEDENCE or token == ")":
            if operand_next:
                return None
            floor = PRECEDENCE.get(token, 0)
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= floor:
                output.append(stack.pop())
            if token == ")":
                if not stack:
                    return None
                stack.pop()
            else:
                stack.append(token)
                operand_next = True
        elif not operand_next:
            break  # the expression ended; what follows is other text
        elif token == "(":
            stack.append(token)
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in stack:
        return None
    return output + stack[::-1]


def family(identifier: str) -> str:
    """Label of an SPDX identifier: its licence family, or itself if unknown."""
    return next((f for f in FAMILIES if re.match(rf"{f}(?![a-z])", identifier)), identifier)


@lru_cache(maxsize=4096)
def evaluate(expression: str) -> tuple[frozenset[str], bool] | None:
    """Labels named by a licence expression and whether it grants permissive terms."""
    postfix = to_postfix(expression)
    if postfix is None:
        return None
    stack: list[tuple[frozenset[str], bool]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            label = family(token)
            stack.append((frozenset([label]), label in PERMISSIVE))
            continue
        (right, right_ok), (left, left_ok) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, True))
        else:
            stack.append((left | right, (left_ok or right_ok) if token == "or" else (left_ok and right_ok)))
    return stack[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """One text's findings, in the order of ``RESULT``."""
    lowered = (text or "").encode().lower()
    words = lowered.translate(_TO_WORDS).split()
    line = " " + b" ".join(words).decode() + " "
    labels, base, ends = set(), [], []
    tagged = False
    spaces = None
    for end, (phrase, label) in _automaton().iter(line):
        tagged |= phrase == TAG
        if label:
            labels.add(label)
        if phrase in BASE_PHRASES:
            base.append(label)
            ends.append((end - len(phrase) - 1, phrase))
    if ends:
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
    starts = [bisect_left(spaces, at) for at, _ in ends]
    expressions, permissive = [], None
    if tagged:
        for match in _TAG_LINE.findall(lowered):
            expression = match.decode(errors="replace").strip()
            value = evaluate(expression)
            if value is not None:
                expressions.append(expression)
                labels |= value[0]
                permissive = value[1] if permissive is None else permissive and value[1]
    if permissive is None and labels:
        permissive = labels <= PERMISSIVE
    score = 1.0 if expressions else 0.9 if base else 0.6 if labels else 0.0
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(set(base))), ",".join(sorted(labels)), expressions, permissive, score,
    )


_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def license_findings(text: str | Column) -> Column:
    """Struct of licence findings of a whole text; a null text has no words."""

    @F.pandas_udf(RESULT)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = pd.DataFrame([scan(t) for t in batch], columns=_NAMES)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return find(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings per document; one narrow pass."""
    found = docs.select(F.col(id_col).alias("doc_id"), license_findings(text_col).alias("found"))
    return found.select("doc_id", "found.*")
