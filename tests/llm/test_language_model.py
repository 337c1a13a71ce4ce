"""The word-pair model: exact counts and base scores, and better held-out scores than single words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from epiframe.llm import language_model
from epiframe.llm.language_model import log_probabilities


def made_rows() -> list[tuple]:
    """Texts in which each word has two likely followers."""
    rng, rows = random.Random(2), []
    for key in range(300):
        word, words = rng.randrange(80), []
        for _ in range(rng.randint(1, 120)):
            words.append(f"W{word}" if rng.random() < 0.1 else f"w{word}")
            word = (word * 7 + rng.choice([1, 3])) % 80 if rng.random() < 0.9 else rng.randrange(80)
        rows.append((key, " ".join(words), key % 10 != 0))
    return rows + [(300, None, True), (301, "", False), (302, "unseen É x", False), (303, "w1 " * 20_000, True), (0, "w1 w2", True)]


@pytest.mark.parametrize("block_words, range_pairs", [(500, 300), (1_500_000, 3_000_000)])
def test_counts_and_base_scores(spark, block_words, range_pairs):
    rows = made_rows()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")) + [None]
    counts = Counter(w for _, t, training in rows if training for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (k, len(tokens(t)), sum(w in counts for w in tokens(t)), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)), 5))
        for k, t, _ in rows
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = log_probabilities(docs, block_words=block_words, range_pairs=range_pairs).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total}
    held = [r for r in got if r.doc_id % 10 == 0 and 0 < r.doc_id < 300]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False), (None, None, False)], "doc_id long, text string, training boolean")
    assert sorted(r.n_tokens for r in log_probabilities(docs).collect()) == [1, 3]
    assert log_probabilities(docs.limit(0)).count() == 0


def test_blocks_are_counted_in_slices_of_whole_texts():
    texts = ["a b a", "", "b a b a c", "c", "a a"]
    hashed = [language_model.hashed_words(t) for t in texts]
    words, sizes = np.concatenate(hashed), np.array([len(h) for h in hashed])
    before, pairs = language_model.pair_hashes(words, sizes)
    totals = [{"unit": u, "part": 0, "totals": np.unique(h, return_counts=True)[1].astype(np.int64).tobytes()} for u, h in enumerate((words, pairs))]
    row = SimpleNamespace(words=words.tobytes(), sizes=sizes.tobytes(), training=np.ones(5, bool).tobytes(), ids=np.arange(5), totals=totals)
    for most, slices in ((1, 5), (6, 3), (100, 1)):
        found = list(language_model.word_counts(row, most))
        assert len(found) == slices
        ids, lengths, training, own, earlier, both = (np.concatenate(x) for x in zip(*found))
        assert ids.tolist() == [0, 1, 2, 3, 4] and lengths.tolist() == sizes.tolist() and training.all()
        for got, hashes, keys in ((own, words, words), (earlier, words, before), (both, pairs, pairs)):
            assert got.tolist() == [int((hashes == k).sum()) for k in keys]


def test_blocks_and_counts_are_sent_in_few_bytes(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(400)), True) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").coalesce(1)
    blocks = language_model.word_blocks(docs, "doc_id", "text", "training", 100_000).cache()
    size = lambda df: sum(len(v) for r in df.collect() for v in r if isinstance(v, (bytes, bytearray)))
    assert size(blocks) < 5 * 80_200
    # One total for each distinct word and pair of the block.
    assert size(language_model.corpus_counts(blocks, 2)) < 2 * 80_200
