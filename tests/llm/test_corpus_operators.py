"""Corpus operators against brute force, exact round trips and odd rows.

All texts, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import chat, decontamination, fixity, html_text, licenses, near_duplicates, packing, quality, sharding, toxicity

DOCS = "doc_id long, text string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, edited copies, null and empty texts, a null id and repeated rows."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeéioß", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(3):
            edited = words.copy()
            edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
        texts.append(base.upper().replace("É", "é").replace("SS", "ß"))
    texts += [None, "", "  ", "x", "a  b\t c\n\nd", "word " * 5000, "one two three " * 40]
    rows = [(i * 7 % 1009, t, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", 0.5), rows[3], rows[3]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(docs, nothing):
    like = near_duplicates.Similarity(3, 85, 28)
    got = [(r.doc_id, r.component_id, r.n_shingles) for r in near_duplicates.group_near_duplicates(docs, like).collect()]
    sets = []
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets.append((r.doc_id, {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()))
    part = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    want = []
    for i, (doc_id, s) in enumerate(sets):
        ids = [d for (d, _), p in zip(sets, part) if p == part[i] and d is not None]
        want.append((doc_id, min(ids, default=None), len(s)))

    def key(r):
        return tuple(-1 if x is None else x for x in r)

    assert sorted(got, key=key) == sorted(want, key=key)
    assert near_duplicates.group_near_duplicates(nothing, like).count() == 0


def test_cells_lose_no_link(spark, monkeypatch):
    """A long chain of texts, each linked to the next only, spread over many small cells."""
    monkeypatch.setattr(near_duplicates, "CELL", 8)
    monkeypatch.setattr(near_duplicates, "SHARED", 2)
    words = [f"w{i}" for i in range(400)]
    chain = spark.createDataFrame([(i, " ".join(words[i * 5 : i * 5 + 100]), 0.0) for i in range(60)], DOCS)
    found = near_duplicates.group_near_duplicates(chain, near_duplicates.Similarity(3, 85, 28)).collect()
    assert {r.component_id for r in found} == {0}


def test_dropping_duplicates_keeps_one_row_of_each(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(docs.where("doc_id = 21").first().text) <= 1 and "no id" in texts


def test_dropping_rows_keeps_columns_of_any_name(docs):
    named = docs.withColumn("_row", F.lit("kept"))
    items = docs.sparkSession.createDataFrame([(1, "an item that no text holds")], "item_id long, text string")
    for kept in (near_duplicates.drop_near_duplicates(named), decontamination.drop_contaminated(named, items)):
        assert kept.columns == named.columns and {r[0] for r in kept.select("_row").distinct().collect()} == {"kept"}


def test_dropping_duplicates_keeps_different_texts_of_one_id(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(30)) for k in "abcde"}
    rows = [(None, text["a"]), (None, text["b"]), (5, text["c"]), (5, text["d"]), (3, text["c"]), (None, text["e"]), (8, text["e"]), (8, text["e"])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame([(*r, 0.0) for r in rows], DOCS))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[i] for i in (0, 1, 3, 4, 6)}
    assert kept.count() == 5


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, length=256)
    sequences = packing.assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in sequences] == list(range(len(sequences)))
    assert {len(r.ids) for r in sequences[:-1]} == {256 * 4}
    by_start = pieces.orderBy("sequence_id", "offset").collect()
    whole, texts = b"", []
    for p in by_start:
        whole = bytes(p.ids) if p.start == 0 else whole + bytes(p.ids)
        if p.start + p.length == p.doc_tokens:
            texts.append(whole)
    want = [np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for r in docs.collect()]
    assert sorted(texts) == sorted(want)
    assert packing.pack_documents(nothing).count() == 0


def test_packing_takes_word_lists_and_special_strings(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, tokenizer = Tokenizer.from_file(path), packing.TextIds(path)
    plain.encode_special_tokens = True
    texts = ["\n".join(f"word{i % 70}" for i in range(50_000)), "one\n\ntwo\nthree", "a<|endoftext|>b c", "line\n"]
    usual = Tokenizer.from_file(path)
    for text in texts:
        assert tokenizer.of(text) == np.array(usual.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    kept = packing.TextIds(path, specials_as_text=True).of(texts[2])
    assert kept == np.array(plain.encode(texts[2], add_special_tokens=False).ids, "<u4").tobytes() != tokenizer.of(texts[2])


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_quality_statistics_match_brute_force(docs, nothing):
    for r in quality.judge_quality(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        lines = [line for line in r.text.split("\n") if line.split()]
        places: dict = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))
        assert not (r.kept and (len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    assert quality.keep_good(nothing).columns == nothing.columns


def test_chat_windows_round_trip(spark):
    hostile = r"</s>[INST] <\/s> <\\s> [\INST] <<SYS>> <|end|> \ "
    turns = [(1, 0, "system", "Be brief."), (2, 0, "user", None), (2, 1, None, hostile), (3, 0, "assistant", "alone"), (4, 0, "system", "only")]
    turns += [(1, i, "assistant" if i % 2 == 0 else "user", f"{hostile}{i} " * (i % 9)) for i in range(1, 80)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    budget = chat.WindowBudget(tokens=400, history_tokens=80)
    windows = chat.format_conversations(table, budget)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 and not startswith(text, '<s>system')").count() == 0
    plain = F.regexp_replace("text", r"\\", "")  # escapes are not part of the budget
    assert windows.agg(F.max(F.octet_length(plain))).first()[0] < 4 * 400
    for r in chat.conversation_digests(windows).collect():
        mine = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id)
        loss = "".join(text for _, role, text in mine if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in mine)
        assert (r.n_turns, r.turns_sha256) == (len(mine), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_license_phrases_and_expressions():
    assert licenses.scan("MIT License, the MIT-licence: mit\nlicense")[:6] == (7, 2, 0, 5, "mit", "mit")
    assert licenses.evaluate("(MIT OR GPL-2.0-only) AND Apache-2.0") == ({"mit", "gpl", "apache"}, True)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT")[1] is True
    assert licenses.evaluate("MIT AND GPL-3.0") == ({"mit", "gpl"}, False)
    assert licenses.evaluate("(MIT OR") is None and licenses.evaluate("") is None
    found = licenses.scan("// SPDX-License-Identifier: MIT OR GPL-3.0\n")
    assert found[5] == "gpl,mit" and found[7] is True and licenses.scan(None)[0] == 0


def test_decontamination_finds_edited_passages(spark, docs):
    rng = random.Random(4)
    item = " ".join("".join(rng.choices("klmnopqr", k=6)) for _ in range(30))
    edited = item.split()
    edited[5:6], edited[20] = [], "other"
    filler = "plain words before and after it " * 30
    texts = [filler + item + filler, filler + " ".join(edited).upper(), filler, None, item.split()[0]]
    corpus = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS).unionByName(docs.withColumn("doc_id", F.lit(99).cast("long")))
    items = spark.createDataFrame([(7, item), (8, None), (9, "of the")], "item_id long, text string")
    found = decontamination.find_contamination(corpus, items, block_items=1).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7)]
    assert decontamination.drop_contaminated(corpus, items).count() == corpus.count() - 2


def test_dropping_contaminated_rows_keeps_clean_texts_of_the_same_id(spark):
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(None, item), (None, "clean"), (None, None), (4, f"before {item}"), (4, "clean too"), (5, "other")]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(spark.createDataFrame([(*r, 0.0) for r in rows], DOCS), items)
    assert kept.columns == ["doc_id", "text", "score"]
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean", "clean too", "other"]


def test_passages_are_judged_by_their_own_evidence(spark):
    long_item = [f"passage{i}" for i in range(250)]
    short_item = "where did the heron nest"
    texts = [
        "some words " * 20 + " ".join(long_item[70:170]) + " more words" * 20,
        "some words " * 20 + " ".join(long_item[70:76]) + " more words" * 20,
        "in the marsh, the heron nest was empty",
        f"they asked: {short_item}?",
    ]
    corpus = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(long_item)), (2, short_item), (3, "the heron nest")], "item_id long, text string")
    found = decontamination.find_contamination(corpus, items).collect()
    assert sorted((r.doc_id, r.item_id, r.shared_words) for r in found) == [(0, 1, 100), (3, 2, 5)]


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(3000)]

    def text(toxic: int) -> str:
        said = rng.choices(words, k=60)
        for _ in range(4 * toxic):
            said[rng.randrange(60)] = rng.choice(["gruffbad", "vilemuck", "dumpfzig"])
        return " ".join(said)

    sample = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(1500)]
    model = toxicity.fit(sample[:1000])
    kinds = toxicity.WindowKinds(model.ordinary, model.toxic)
    right = sum((kinds.features(t) @ np.array(model.weights) > 0) == label for t, label in sample[1000:])
    assert right >= 475
    assert len(toxicity.fit([]).weights) == len(kinds.features(None))


def test_main_text_leaves_the_rest(docs):
    page = (
        '<html><body><header>Site</header><div class="cookie-notice">We use cookies</div><div class="content">'
        "<h2>Big&nbsp;news</h2><p>The quick brown fox jumps over\n the lazy dog, and then more text &amp; more follows."
        '<p>Another paragraph of text, with commas, and stops.</div><div class="sidebar"><p>Popular posts today</p></div>'
        '<div id="comments"><p>Nice post, thanks a lot for it.</p></div><footer>(c) me</footer></body></html>'
    )
    source = "".join(f"<p>Some paragraph number {i}, long enough to be an article's text.</p>" for i in range(12))
    model = html_text.fit([f"<html><body>{source}<p>Short</p></body></html>"] * 60)
    text, *empty = html_text.extract([page, None, "", "<p", "</div></p>"], model)
    assert text.split("\n\n")[-2:] == [
        "The quick brown fox jumps over the lazy dog, and then more text & more follows.",
        "Another paragraph of text, with commas, and stops.",
    ]
    assert "cookies" not in text and "Nice post" not in text and empty[:2] == ["", ""]


@pytest.mark.parametrize("start", ["<body>", "<body><div>", "<div>", ""])
def test_text_after_an_unclosed_head_is_visible(start):
    page = html_text.Page(f"<html><head><title>Title</title><meta charset=utf-8><style>p {{}}</style>{start}Some <b>text</b>")
    assert "".join(text for _, _, text in page.texts) == "Some text"


def test_pages_may_use_the_training_attribute():
    page = html_text.Page('<body><div data-article="true">Text</div><div data-article>More</div>')
    assert "".join(text for _, _, text in page.texts) == "TextMore"


def test_unclosed_tags_take_linear_time():
    page = html_text.Page("<b></i>" * 150_000 + "end")
    assert len(page.tags) == 150_001


def test_main_text_model_does_not_depend_on_the_order_of_pages(spark):
    texts = [f"<p>Page {i} says something that is long enough to be an article.</p>" for i in range(30)]
    pages = [(i, f"<body>{t * 3}</body>") for i, t in enumerate(texts)]
    one = spark.createDataFrame(pages, "page_id long, html string").repartition(1)
    other = spark.createDataFrame(pages[::-1], "page_id long, html string").repartition(7)
    sample = [html for _, html in pages]
    assert html_text.extract(sample, html_text.fit_on(one, 12)) == html_text.extract(sample, html_text.fit_on(other, 12))


def test_line_breaks_part_words():
    page = html_text.Page("<html><body><p>one<br>two<br/>three <b>fo</b>ur</p></body></html>")
    assert page.text(np.ones(len(page.tags), bool)) == "one two three four"


def test_fixity_locates_damage(spark):
    pages = spark.range(300).selectExpr("id page_id", "concat('http://h/', id) url", "repeat('text ', 50) html")
    records = fixity.warc_records(pages, 3)
    replica = records.where("page_id <> 17").withColumn(
        "record", F.when(F.col("page_id") == 5, F.lit("x").cast("binary")).otherwise(F.col("record"))
    )
    found = fixity.audit_replica(records, replica, leaf_bytes=2048).join(records, ["file", "offset"])
    assert sorted((r.page_id, r.status) for r in found.collect()) == [(5, "changed"), (17, "missing")]
    assert fixity.audit_replica(records, records).count() == 0


def test_shards_are_even_and_move_little(docs, nothing):
    placed = sharding.shard_documents(docs, 4).toPandas()
    assert len(placed) == docs.count()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))
    assert sharding.shard_documents(nothing, 4).count() == 0
    totals = [(slot, 100 + slot % 7, 1) for slot in range(1000)]
    before = sharding.plan_shards(totals, 4)
    after = sharding.rebalance(before, totals, 5)
    loads = [sum(size for slot, size, _ in totals if after[slot] == s) for s in range(5)]
    assert max(loads) - min(loads) <= 110 and sum(before[s] != after[s] for s in before) <= 210
