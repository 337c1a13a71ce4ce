"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, tables): the documents that the stage before
kept, and the folder with the tables it learns from.  Its result is written
as Parquet and read again as the next stage's documents, so a lost executor
never reaches back beyond one stage.

Between the stages each row has a number of its own in ``ROW``.  Decisions are
applied by it, so rows without a ``doc_id`` and rows that share one are judged
each by itself.  The first stage adds it and the last one drops it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import decontamination, personal_data, simhash, source_mixing, toxicity
from epiframe.llm.tables import read, small_side, written
from epiframe.session import shared_dir


ROW = "_corpus_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a written row number; those that have one stay as they are."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row number is not among the rejected.

    The rejected numbers are written first, so that their number is known and a
    short list reaches the texts without a shuffle.
    """
    listed = small_side(written(rejected.select(ROW).distinct(), "rejected"), 1_000_000)
    return docs.join(listed, ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't read as toxic; null and empty texts stay."""
    model = toxicity.fit(toxicity.labelled_documents(read(spark, tables, "documents"), read(spark, tables, "labels")))
    scored = toxicity.score(docs.select(F.struct(*docs.columns).alias("document"), "text"), model, key="document")
    kept = scored.where(F.col("predicted") == 0).select("document.*")
    return kept if ROW in docs.columns else kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``, or the first such row.

    Null and empty texts are copies of each other.
    """
    docs = numbered(docs)
    groups = simhash.near_duplicates(docs, key=ROW, shingle_words=3, max_bits=2)
    groups = written(groups.join(docs.select(ROW, "doc_id"), ROW).select(ROW, "doc_id", "component_id"), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    return without(docs, groups.join(first, ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null and empty texts stay."""
    docs = numbered(docs)
    found = decontamination.leaks(docs, read(spark, tables, "benchmark"), key=ROW)
    return without(docs, found)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars``, where there is one, counted anew.  Null texts stay null."""
    docs = numbered(docs)
    clean = personal_data.redact(docs, personal_data.fit(docs, key=ROW))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with the ``rate`` at which training should draw them, in place of any such column they had."""
    docs = numbered(docs.drop("rate"))
    labelled = source_mixing.labelled_domains(docs, read(spark, tables, "labels")).withColumnRenamed("doc_id", ROW)
    rates = source_mixing.mixing_rates(docs, labelled, source_mixing.TARGETS, key=ROW).select(ROW, "rate")
    return docs.join(rates, ROW).drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over ``documents``."""
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
