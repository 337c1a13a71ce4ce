"""Jobs over the landed CSV lines in ``feed_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import metrics
from epiframe.operators.clean import clean_panel
from epiframe.plans import panel_jobs, report_jobs
from epiframe.sources import csv_feed, csv_files
from epiframe.sources.panel import table_path


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "feed_lines"))


def ingest_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed lines bound by header name into the panel schema."""
    return csv_feed.ingest_csv_lines(feed_lines(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines that cannot enter the panel, with the first reason each fails."""
    return csv_feed.quarantine_lines(feed_lines(spark, tables_dir))


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every well-formed landed line, with missing-value tokens as NULL."""
    return csv_feed.normalize_missing_fields(feed_lines(spark, tables_dir))


def _stored_feed(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    files = spark.read.parquet(table_path(tables_dir, "feed_files"))
    return csv_files.store_panel(feed_lines(spark, tables_dir).select("file_name", "line_no", "line"), files, root)


def feed_to_panel(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accepted landed lines as raw panel rows, numbered by when their file landed; ``clean_panel`` takes them as they are."""
    return _stored_feed(spark, tables_dir, root or report_jobs.default_root(spark, "feed_panel", tables_dir))[0]


def append_feed_to_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The report over the fetched history followed by the landed files, and what it said before them.

    Every landed row counts as arriving after the history.  Clean table and
    metrics are written under the root, with the rejected lines, replacing
    earlier ones.  ``from_feed`` marks rows that only the files have; the
    ``previous_`` metrics are those of the history alone.
    """
    root = out_root or report_jobs.default_root(spark, "appended_report", tables_dir)
    feed, rejected = _stored_feed(spark, tables_dir, root)
    report_jobs.write_table(rejected, f"{root}/rejected")
    wanted = ["seq", "country", "date", "new_cases", "people_vaccinated", "population"]
    history = panel_jobs.raw_panel(spark, tables_dir).select(*wanted)
    place = lambda source: F.struct(F.lit(source).alias("source"), F.col("seq")).alias("seq")
    both = history.select(place(0), *wanted[1:]).unionByName(feed.select(place(1), *wanted[1:]))
    clean = report_jobs.write_table(clean_panel(both, None, keep_seq=True), f"{root}/kept")
    report_jobs.write_report(clean.drop("seq"), root)
    # Of one pair the history's row comes first, so the kept rows of the history are its own clean table.
    now = metrics.all_metrics(clean).select("location", "date", (F.col("seq.source") == 1).alias("from_feed"), "incidence_7d", "growth_factor_7d")
    before = metrics.all_metrics(clean.where(F.col("seq.source") == 0))
    before = before.select(
        F.col("location").alias("__location"), F.col("date").alias("__date"),
        F.col("incidence_7d").alias("previous_incidence_7d"), F.col("growth_factor_7d").alias("previous_growth_factor_7d"),
    )
    same = (F.col("location") == F.col("__location")) & F.col("date").eqNullSafe(F.col("__date"))
    return now.join(before, same, "left").drop("__location", "__date")
