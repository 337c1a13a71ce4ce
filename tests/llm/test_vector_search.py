"""Nearest neighbours against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from epiframe.llm.vector_search import nearest


@pytest.mark.parametrize("shard_rows", [150, 4096])
def test_recall_and_exact_scores(spark, shard_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    vectors = np.concatenate([centres[rng.integers(0, 20, 900)] + rng.normal(size=(900, 24)) * 0.7, rng.normal(size=(300, 24))]).astype(np.float32)
    vectors[400:600] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(5000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 50 = 0"), shard_rows=shard_rows).collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(vectors), 50):
        cosines = exact @ exact[query]
        cosines[query] = -2
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in mine)
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(len(cosines)), -cosines.round(13)))[:5].tolist()))
    assert hits >= 0.95 * 5 * len(range(0, len(vectors), 50))
    assert {r.query_id for r in found} == set(range(0, len(vectors), 50))


def test_scaled_copies_rank_by_key(spark):
    rows = [(i, [float(2**i), 0.0]) for i in range(40)] + [(i, [1.0, float(i)]) for i in range(40, 60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id = 30")).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [0, 1, 2, 3, 4]


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in rows) == [(1, 1, 1.0), (2, 2, 0.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
