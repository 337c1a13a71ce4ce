"""Bounded samples keep their size however large the table is."""

from __future__ import annotations

from epiframe.llm.tables import bounded_sample, hash_share


def test_sample_of_a_huge_table(spark):
    rows = spark.range(30_000_000)
    share = 50_000 / 50_000_000_000  # 50,000 of 50 billion rows
    assert 10 <= rows.where(hash_share("id") < share).count() <= 60


def test_bounded_sample(spark):
    assert bounded_sample(spark.range(500), "id", 1000).count() == 500
    assert 800 < bounded_sample(spark.range(100_000), "id", 1000).count() < 1200
