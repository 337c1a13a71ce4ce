"""Phrase mining: the same rows as counting every phrase of a small corpus in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from epiframe.llm.phrase_mining import added, by_range, collocations


def counted_in_full(rows: list[tuple], support: int, most: int) -> list[tuple]:
    found, totals = {}, Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        wanted = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = lambda p: any(a >= wanted[p] and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, a in wanted.items() if len(q) > len(p))
        scored = []
        for p, a in wanted.items():
            if not inside(p):
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_words, parts", [(300, 7), (500_000, 3)])
def test_equals_full_counts(spark, block_words, parts):
    rng = random.Random(6)
    words = ["The", "new", "York", "é", "È", "and", "of", "times", "\x00", "a-b", "\x1c"]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(0, 40)))
        rows.append((text + (" New  York Times of the day" if i % 3 == 0 else ""), rng.choice(["x", "x", "y", None])))
    rows += [(None, "x"), ("", None), ("same words here. " * 3000, "z"), ("one two", "z"), ("one two", "z")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, size int").repartition(parts)
    got = sorted(map(tuple, collocations(docs, support=9, most=40, block_words=block_words).collect()))
    assert got == counted_in_full(rows, 9, 40)
    assert len(got) > 60


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_are_sent_packed_and_added_up_by_range():
    rng = np.random.default_rng(5)
    sent = [np.unique(rng.integers(0, 1 << 20, 30_000).astype(np.uint64) << np.uint64(44), return_counts=True) for _ in range(3)]
    rows = pd.concat([by_range(*s, 4, block=i) for i, s in enumerate(sent)])
    assert len(rows) == 12 and sum(map(len, rows["phrases"])) < 4 * 90_000
    totals = Counter()
    for part, of in rows.groupby("part"):
        found, first, counts, cuts = added(of)
        assert len(first) == len(found) and cuts[-1] >= len(found)
        totals.update(dict(zip(found.tolist(), counts.tolist())))
    assert totals == sum((Counter(dict(zip(p.tolist(), n.tolist()))) for p, n in sent), Counter())
