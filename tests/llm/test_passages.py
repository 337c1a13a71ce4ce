"""Shared passages and benchmark leaks: planted ones are found, clean texts are left alone."""

from __future__ import annotations

import random
from pathlib import Path

from made_text import prose

from epiframe.llm.decontamination import leaks
from epiframe.llm.fuzzy_passages import shared_passages
from epiframe.session import shared_dir


def with_edits(rng: random.Random, text: str, every: int) -> str:
    """The text with a word replaced in each stretch of ``every`` words."""
    words = text.split()
    for at in range(rng.randrange(every), len(words), every):
        words[at] = "edited"
    return " ".join(words)


def test_fuzzy_passages(spark):
    rng = random.Random(6)
    passages = [prose(rng, 120) for _ in range(4)]
    texts, planted = [], {}
    for key in range(80):
        which = key % 8
        middle = with_edits(rng, passages[which], 25) if which < 4 else prose(rng, 120)
        texts.append(f"{prose(rng, rng.randint(0, 60))} {middle} {prose(rng, 30)}")
        planted.setdefault(which, []).append(key)
    texts += [None, "", "few words", passages[0] + " " + prose(rng, 8000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = shared_passages(docs).collect()
    linked = {r.doc_id for r in rows} | {r.other_doc_id for r in rows}
    assert linked == {k for which in range(4) for k in planted[which]} | {83}
    assert all(r.other_doc_id < r.doc_id and r.equal >= 0.8 and r.end_word - r.start_word >= 50 for r in rows)
    assert shared_passages(docs.limit(0)).count() == 0


def test_short_passages_with_changes_near_their_ends(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(20):
        passage = prose(rng, 55).split()
        changed = passage[:4] + ["edited"] + passage[5:49] + ["edited"] + passage[50:]
        texts += [f"{prose(rng, 40)} {' '.join(words)} {prose(rng, 40)}" for words in (passage, changed)]
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in rows} == {(i + 1, i) for i in range(0, 40, 2)}
    assert all(r.start_word <= 40 and r.end_word >= 95 for r in rows)


def test_passage_whose_halves_occur_earlier(spark):
    rng = random.Random(13)
    passage = prose(rng, 76).split()
    parts = [passage[:38], passage[38:], passage, passage]
    texts = [f"{prose(rng, 60)} {' '.join(words)} {prose(rng, 60)}" for words in parts]
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert (3, 2) in {(r.doc_id, r.other_doc_id) for r in rows}


def test_texts_that_share_nothing_take_no_storage(spark):
    rng = random.Random(14)
    texts = [prose(rng, 300) for _ in range(200)]
    texts.append(texts[0])
    folder = Path(shared_dir(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = stored()
    rows = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.other_doc_id, r.end_word - r.start_word) for r in rows] == [(200, 0, 300)]
    assert stored() - before < sum(map(len, texts)) / 10


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    items = [prose(rng, 30, "second") for _ in range(20)] + [None, "", "too short"]
    texts, expected = [], set()
    for key in range(100):
        text = prose(rng, 200)
        if key % 4 == 0:
            item = rng.randrange(20)
            part = with_edits(rng, items[item], 9) if key % 8 else items[item].upper().replace(" ", ", ")
            text, expected = f"{text} {part} {prose(rng, 50)}", expected | {(key, item)}
        texts.append(text)
    texts += [None, "", items[0]]
    expected |= {(102, 0)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for most in (1_000_000, 0):
        rows = leaks(docs, benchmark, broadcast_rows=most).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected
        assert all(r.n_words >= 13 and r.n_equal >= 0.8 * r.n_words for r in rows)
    assert leaks(docs.limit(0), benchmark).count() == leaks(docs, benchmark.limit(0)).count() == 0


def test_short_leaks_with_changes_near_their_ends(spark):
    rng = random.Random(9)
    items, texts = [prose(rng, n, "second") for n in (15, 20, 25)], []
    for item, changed in zip(items, ([2], [2, 17], [3, 8, 19, 22])):
        words = item.split()
        for at in changed:
            words[at] = "edited"
        texts.append(f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.n_words, r.n_equal) for r in rows} == {(0, 0, 30, 15, 14), (1, 1, 30, 20, 18), (2, 2, 30, 25, 21)}
