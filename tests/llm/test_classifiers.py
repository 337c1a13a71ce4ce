"""Language, toxicity and mixing rates: held-out accuracy, a numeric solution, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from made_text import prose

from epiframe.llm import language_id, source_mixing, toxicity


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = ["first", "second", "third"]
    rows = [(i, prose(rng, rng.randint(5, 80), kinds[i % 3]), kinds[i % 3] if i % 7 else None, 0.5) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.fit(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 300"), model).collect()}
    assert sum(r.lang_pred == kinds[i % 3] for i, r in found.items()) >= 0.98 * 300
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, prose(rng, 50_000, "second")), (4, "é")], "doc_id long, text string")
    rows = language_id.identify(odd, model).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "second"] and len(rows) == 5
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language_id.identify(odd, language_id.fit(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    #: Invented stand-ins for abusive words.
    harsh = ["grubbelsnout", "vilkrottern", "mudbrakker", "snarfgobbler", "drossleprat", "blightwormer"]
    rows = []
    for i in range(900):
        words = prose(rng, rng.randint(20, 150)).split()
        for _ in range(6 if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), " ".join(rng.sample(harsh, 2)))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 600"))
    judged = toxicity.score(docs.where("doc_id >= 600"), model).collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in judged) >= 0.97 * len(judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, prose(rng, 40_000)), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 and r.predicted == 0 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(odd, toxicity.fit(docs.limit(0))).count() == 4


def test_rates_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(3)
    sizes, p, targets, keep = rng.integers(1, 500, 200), rng.dirichlet([0.3] * 3, 200), np.array([0.2, 0.7, 0.1]), 0.002
    weights = spark.createDataFrame([(i, int(n), q.tolist()) for i, (n, q) in enumerate(zip(sizes, p))], "id long, n_words long, p array<double>")
    rates = np.array([r.rate for r in source_mixing.fit_rates(weights, targets, keep).orderBy("id").collect()])
    share = sizes / sizes.sum()
    best = np.ones(200)
    for _ in range(20_000):
        best = np.maximum(0, best - (p @ ((share * best) @ p - targets) + keep * (best - 1)))
    loss = lambda r: ((r * share) @ p - targets) @ ((r * share) @ p - targets) + keep * (share * (r - 1) ** 2).sum()
    assert (rates >= 0).all() and loss(rates) <= loss(best) * 1.02 + 1e-7
    assert np.abs((rates * share) @ p - targets).max() < 0.01


def test_rates_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b", 1), (3, "a b", 1)], "doc_id long, text string, words int")
    nothing = spark.createDataFrame([], "doc_id long, text string, domain int")
    rows = source_mixing.mixing_rates(docs, nothing, {"one": 0.5, "two": 0.5}).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3] and all(r.rate >= 0 for r in rows)
    assert source_mixing.mixing_rates(docs.limit(0), nothing, {"one": 1.0}).count() == 0
