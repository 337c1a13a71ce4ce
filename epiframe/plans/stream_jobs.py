"""Streaming jobs: each consumes the landed rows of a folder of tables as a
stream and returns the table it maintains, read back from storage.

The state of a stream lives under ``<shared folder>/streams/<job>-<source id>``
unless a root is given, so calling a job again over the same source resumes
its stream, and a new run over unchanged input finds nothing new to consume.
A history that has already landed is taken in at most about four micro-batches,
unless ``files_per_trigger`` sets how many files one takes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import arrivals
from epiframe.plans import panel_jobs
from epiframe.session import shared_dir
from epiframe.sources.panel import names_key, table_path
from epiframe.streaming import day_metrics, panel_stream


def stream_root(spark: SparkSession, job: str, source: str, key: str = "") -> str:
    source_id = hashlib.sha1(f"{source}|{key}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{job}-{source_id}"


def _panel(spark: SparkSession, tables_dir: str, allowed, root: str | None, files_per_trigger: int | None) -> str:
    source = table_path(tables_dir, "country_days")
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    root = root or stream_root(spark, "panel", source, names_key(names))
    panel_stream.maintain_panel(spark, source, root, names, files_per_trigger)
    return root


def stream_clean_panel(spark: SparkSession, tables_dir: str, allowed=panel_jobs.DEFAULT, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The clean table maintained over the streamed raw rows."""
    return panel_stream.stored_clean(spark, _panel(spark, tables_dir, allowed, root, files_per_trigger))


def stream_incidence_7d(spark: SparkSession, tables_dir: str, allowed=panel_jobs.DEFAULT, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """7-row incidence maintained over the streamed raw rows; late rows revise later windows."""
    stored = panel_stream.stored_metrics(spark, _panel(spark, tables_dir, allowed, root, files_per_trigger))
    return stored.select("date", F.col("location").alias("country"), "incidence_7d")


def stream_growth_factor_7d(spark: SparkSession, tables_dir: str, allowed=panel_jobs.DEFAULT, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Weekly growth factor and flags maintained over the streamed raw rows."""
    stored = panel_stream.stored_metrics(spark, _panel(spark, tables_dir, allowed, root, files_per_trigger))
    return stored.drop("incidence_7d")


def stream_metrics_on_date(
    spark: SparkSession, tables_dir: str, day: str = panel_jobs.DEFAULT_DAY, allowed=panel_jobs.DEFAULT, root: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Incidence and growth factor on ``day``, kept current over the streamed raw rows; day and names are fixed for a stream."""
    source = table_path(tables_dir, "country_days")
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    root = root or stream_root(spark, "day_metrics", source, f"{day}|{names_key(names)}")
    day_metrics.maintain_day(spark, source, root, day, names, files_per_trigger)
    return day_metrics.stored_day(spark, root, day)


def stream_input_rule_counts(spark: SparkSession, tables_dir: str, as_of: str | None = None, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The five input rules over the streamed raw rows, with ``as_of`` fixed for the whole stream."""
    source = table_path(tables_dir, "country_days")
    root = root or stream_root(spark, "input_rules", source, as_of or "")
    day = panel_stream.fixed_day(spark, root, as_of)
    panel_stream.maintain_rule_counts(spark, source, root, day, files_per_trigger)
    return panel_stream.stored_rule_summary(spark, root)


def stream_duplicate_keys(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Repeated (country, date) pairs over the streamed raw rows, rows compared as stored."""
    source = table_path(tables_dir, "country_days")
    root = root or stream_root(spark, "duplicate_keys", source)
    panel_stream.maintain_duplicate_keys(spark, source, root, files_per_trigger)
    return panel_stream.stored_duplicate_keys(spark, root)


def stream_late_arrivals(spark: SparkSession, tables_dir: str, lag_days: int = arrivals.LAG_DAYS, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per country, running counts of rows landing more than ``lag_days`` after their date."""
    source = table_path(tables_dir, "country_days")
    root = root or stream_root(spark, "late_arrivals", source, str(lag_days))
    panel_stream.maintain_late_arrivals(spark, source, root, lag_days, files_per_trigger)
    return panel_stream.stored_late_arrivals(spark, root)


def _feed(spark: SparkSession, tables_dir: str, root: str | None, files_per_trigger: int | None) -> str:
    source = table_path(tables_dir, "feed_lines")
    root = root or stream_root(spark, "feed", source)
    panel_stream.maintain_feed(spark, source, root, files_per_trigger)
    return root


def stream_feed_ingest(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Landed CSV lines parsed into panel rows as they arrive."""
    return panel_stream.stored_feed(spark, _feed(spark, tables_dir, root, files_per_trigger))[0]


def stream_feed_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The quarantine side output of the streamed CSV feed."""
    return panel_stream.stored_feed(spark, _feed(spark, tables_dir, root, files_per_trigger))[1]
