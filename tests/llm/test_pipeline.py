"""The corpus pipeline over the odd tables: every stage keeps its columns, and only rejected rows go."""

from __future__ import annotations

import random

import corpus_pipeline
from made_text import prose
from pyspark.sql import functions as F

from epiframe.llm.tables import written


def test_stages(spark, data_root):
    tables = str(data_root / "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*docs.columns, "rate"]
    assert 0.5 * docs.count() < mixed.count() < docs.count()
    assert mixed.where("rate is null and doc_id is not null").count() == 0


def test_rows_without_a_key_and_with_a_repeated_one(spark, data_root):
    tables, rng = str(data_root / "odd"), random.Random(5)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = max((r.text or "" for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()), key=lambda t: len(t.split()))
    copy, other, clean = prose(rng, 80), prose(rng, 80), prose(rng, 80)
    made = spark.createDataFrame([(None, copy), (None, copy), (7, other), (7, other), (7, clean), (7, item), (None, item)], "doc_id long, text string")
    rows = made.select(*[c if c in made.columns else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    for _, stage in corpus_pipeline.STAGES[1:3] + corpus_pipeline.STAGES[4:]:
        rows = written(stage(spark, rows, tables), "stage")
    assert sorted((r.doc_id or 0, r.text) for r in rows.collect()) == sorted([(0, copy), (7, other), (7, clean)])


def test_stages_without_rows(spark, data_root):
    tables = str(data_root / "odd")
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables).count() == 0
