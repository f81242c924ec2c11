"""Conversation repair, token counts and dataset manifests against plain versions.

All turns, texts and documents here are made up or deliberately damaged for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from stratum.llm import conversation_repair, manifest, token_counts

TURNS = "note string, conv_id long, turn long, role string, text string, step int"
ROWS = "doc_id long, source string, text string, tree int"


def _cheapest(turns, faults):
    """(cost, edits, repaired turns) by trying all edits in order of cost and letters."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    found, queue = [], [(0, "", 0, "", ())]
    while queue and (not found or queue[0][0] <= found[0][0]):
        cost, edits, i, last, said = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            found.append((cost, edits, said))
        steps = [(2, "I", i, w, "") for w in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i][1:]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, last, said))
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                steps += [(cut, "K", i + 1, role, text)]
                steps += [(cut + 2, "R", i + 1, w, text) for w in ("user", "assistant")]
        for extra, letter, at, role, text in steps:
            if (last, role[:1]) in follows:
                heapq.heappush(queue, (cost + extra, edits + letter, at, follows[last, role[:1]], (*said, (role, text))))
    return min(found)


def _report(turns):
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        cut = "truncated" if visible and visible[-1] not in ".!?" else None
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else cut)
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, said = _cheapest(turns, faults)
    text = "\n".join(f"{role}:{text}" for role, text in said)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [1 << 13, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(conversation_repair, "ROWS_OUT", 3)
    rng = random.Random(3)
    texts = ["Yes.", "No", "", " \t", "Why?", "é!", "one\ntwo", " ", "Well. "]
    roles = ["user", "assistant", "system", "u", "tool", ""]
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.randint(1, 8)):
            number = rng.choice([turn, turn, turn, turn + 2, None])
            rows.append((conv, number, rng.choices(roles, [5, 5, 2, 1, 1, 1])[0], rng.choice(texts)))
    rows += rows[:20]
    turns = spark.createDataFrame([("x", *r, 1) for r in rows] + [("x", 900, 1, None, None, 1)], TURNS)
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_report(turns).collect()}
    want = {c: _report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got.pop(900)[6] == "D"
    assert got == want


def test_repaired_turns_are_sound(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (2, 5, "user", "")]
    turns = spark.createDataFrame([("x", *r, 1) for r in rows], TURNS)
    edits = conversation_repair.repair_turns(turns).orderBy("conv_id", "step").collect()
    assert [(e.conv_id, e.edit, e.turn, e.said_by, e.role, e.text) for e in edits] == [
        (1, "K", 0, "system", "system", "Be kind."),
        (1, "I", None, None, "user", ""),
        (1, "K", 1, "assistant", "assistant", "Hello."),
        (1, "K", 2, "user", "user", "Bye."),
        (1, "I", None, None, "assistant", ""),
        (2, "D", 5, "user", "user", ""),
    ]
    none = turns.limit(0)
    assert conversation_repair.repair_turns(none).count() == 0
    lost = conversation_repair.repair_report(none, turns).orderBy("conv_id").collect()
    assert [tuple(r) for r in lost] == [(c, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for c in (1, 2)]


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)
    letters = "aB'sStTz09 \t\n.,<|>éÉΣσς中ß\x00\x1c\x85\xa0́İ#_-"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += ["Here's a <|endoftext|> inside", "x<|startoftext|>'s", "", None, "word " * 3000, "é" * 5000, "ΑΣ. ΟΔΟΣ"]
    docs = spark.createDataFrame([(i, "src", t, 0) for i, t in enumerate(texts)] + [(None, None, "a b", 0)], ROWS)
    got = token_counts.count_tokens(docs)
    for r in got.where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), want, want > 2048), repr(text)
    assert got.where("doc_id is null").first().n_tokens == 2
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_token_counts_refuse_vocabularies_that_keep_spaces():
    with pytest.raises(ValueError):
        token_counts.PieceCounts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, i):
    for level in levels[:-1]:
        start = i // 16 * 16
        yield "".join(level[start:i]), "".join(level[i + 1 : start + 16])
        i //= 16


def test_manifest_proofs_match_plain_trees(spark):
    sizes = {None: 3, "": 1, "a": 300, "é": 17, "b": 16, "z": 1} | {f"s{i}": 1 for i in range(20)}
    rows = [(n, s, f"text {s} {n}", 7) for s, size in sizes.items() for n in range(size)]
    rows += [(None, "a", None, 7), rows[10], rows[10], (4, "a", "another text of this id", 7)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, ROWS).withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))
    made = manifest.build_manifest(docs, digest="leaf", order="doc_id", group="source")
    got = [
        (r.row.doc_id, r.row.source, r.leaf, r.subroot, r.siblings, r.folded)
        for r in manifest.prove(made).select("*", F.col("row.leaf"), manifest.siblings().alias("siblings"), manifest.fold("digest").alias("folded")).collect()
    ]

    def leaf(row):
        return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in groups}
    trees = {s: _levels([leaf(r) for r in members[s]]) for s in groups}
    top = _levels([trees[s][-1][0] for s in groups])
    want = []
    for at, s in enumerate(groups):
        for i, r in enumerate(members[s]):
            path = "".join(left + right for left, right in [*_path(trees[s], i), *_path(top, at)])
            want.append((r[0], s, leaf(r), trees[s][-1][0], path, top[-1][0]))
    assert made.root == top[-1][0]
    assert sorted(got, key=str) == sorted(want, key=str)

    some = made.leaves.where("row.source = 'a' and rank in (0, 40, 301) or row.source = 'z'").select("tree", "rank")
    found = manifest.prove(made, some).select("row.source", "rank", manifest.fold("digest").alias("folded")).collect()
    assert sorted((r.source, r.rank) for r in found) == [("a", 0), ("a", 40), ("a", 301), ("z", 0)]
    assert {r.folded for r in found} == {made.root}


def test_manifest_of_nothing_and_of_one_row(spark):
    docs = spark.createDataFrame([(1, "a", "x", 7)], ROWS).withColumn("leaf", manifest.row_digest("text"))
    one = manifest.build_manifest(docs, "leaf", "doc_id", "source")
    assert one.root == _sha("1:x")
    assert manifest.prove(one).first().proof == []
    none = manifest.build_manifest(docs.limit(0), "leaf", "doc_id", "source")
    assert none.root is None and manifest.prove(none).count() == 0
