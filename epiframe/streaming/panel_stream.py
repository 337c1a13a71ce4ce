"""Streaming maintenance of the clean table, the rolling metrics, the input
rule counts, the repeated keys, the arrival lags and the CSV feed.

Raw rows are read with the file stream source from a landing folder (or one
file), oldest file first, in micro-batches of ``files_per_trigger`` files or,
without that number, of a size that grows with what has landed; files land in
``seq`` order.  Each stream runs until the files present at start
are consumed (``availableNow``) and keeps its progress under its own root:
``checkpoint/`` for Spark's offset, commit and state logs, and one change log
(see ``changelog``) per maintained table.  Starting a stream again with the
same root resumes after its last committed micro-batch.

Keyed results add up: every micro-batch logs the counts, or the first
rows, of its own rows alone, and a table is read by combining what all batches
logged for a key.  So a micro-batch costs what its rows cost, however many keys
came before, and no executor holds the keys in memory.  Nothing is dropped
for lateness: no watermark is set, because keep-first follows ``seq`` and
rolling windows follow row order, not event time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import arrivals, metrics, quality
from epiframe.operators.clean import CLEAN_COLUMNS, KEYS, clean_panel, content_copies, drop_null_rows, filter_entities, repeated_keys
from epiframe.sources import csv_feed
from epiframe.sources.panel import normalize_nan
from epiframe.streaming import changelog

CLEAN_SCHEMA = (
    "location string, date date, new_cases double, people_vaccinated double, population double, seq bigint"
)
METRIC_SCHEMA = (
    "location string, date date, new_cases double, people_vaccinated double, population double, "
    "week_cases double, prev_week_cases double, growth_factor_7d double, is_null_factor boolean, "
    "is_outlier_factor boolean, incidence_7d double"
)
RULE_KEY_SCHEMA = (
    "country string, date string, copies bigint, no_future_dates bigint, keys_not_null bigint, "
    "population_positive bigint, new_cases_non_negative bigint"
)
CONTENT_SCHEMA = (
    "country string, date string, content struct<a: bigint, b: bigint>, copies bigint, first_seq bigint, last_seq bigint"
)
LATE_SCHEMA = "country string, rows bigint, late_rows bigint, max_lag_days bigint"
INGEST_SCHEMA = (
    "file_name string, line_no bigint, location string, date string, code string, continent string, "
    "figures map<string,double>"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

#: A micro-batch takes at least this much of what has landed, in stored bytes, or a fourth of all of it.
BATCH_BYTES = 1 << 30
MOST_BATCHES = 4


# --- running a stream -----------------------------------------------------------


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet landing folder (or one file in a folder) as a stream, oldest file first.

    With ``None`` for ``files_per_trigger``, a micro-batch takes
    ``BATCH_BYTES`` or a ``MOST_BATCHES``-th of the folder, whichever is more.
    Catching up with a long history then takes a few large micro-batches, and
    work that reads the stored table once for each of them stays in proportion
    to the table.

    The schema is taken from what has landed.  A single file is streamed as
    its folder filtered to that file name, since the file source watches
    folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", max(BATCH_BYTES, -(-changelog.stored_bytes(spark, path) // MOST_BATCHES)))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if changelog.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_consumed(stream: DataFrame, root: str, process: Callable[[DataFrame, int], None]) -> None:
    """Runs ``stream`` into ``process`` until the input present at start is consumed."""
    query = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream under {root} failed: {error}")


# --- clean table and rolling metrics ------------------------------------------------


def recompute_metrics(clean_root: str, changed: DataFrame) -> DataFrame:
    """Metric rows whose windows may have changed: per changed location, from its earliest changed date on.

    A row at date d enters the windows of the rows after it, so every row of
    its location dated d or later is recomputed; a changed row with a NULL
    date sorts first and makes the whole series change.  Only the changed
    locations' series are read back from the clean log, by a left-semi join
    that the planner broadcasts or shuffles by its measured size.
    """
    spark = changed.sparkSession
    since = changed.groupBy("location").agg(
        F.min("date").alias("__since"), F.count_if(F.col("date").isNull()).alias("__null_dates")
    )
    logged = changelog.read_all(spark, clean_root, CLEAN_SCHEMA)
    logged = logged.join(since.select("location"), "location", "left_semi")
    series = changelog.latest_of(logged, ["location", "date"], CLEAN_SCHEMA, first_by="seq").select(*CLEAN_COLUMNS)
    growth = metrics.growth_factor_7d(series).withColumn(
        "incidence_7d", metrics.rolling_mean(metrics.rate_per_population("new_cases", "population"))
    )
    joined = growth.join(since, "location", "inner")
    keep = (F.col("__null_dates") > 0) | F.col("date").isNull() | (F.col("date") >= F.col("__since"))
    return joined.where(keep).select(*[f.name for f in changelog.as_struct(METRIC_SCHEMA).fields])


def maintain_panel(
    spark: SparkSession,
    source: str,
    root: str,
    allowed,
    files_per_trigger: int | None = 1,
    snapshot_every: int = changelog.SNAPSHOT_EVERY,
) -> None:
    """Keeps the clean table and both rolling metrics current over the landed raw rows."""
    clean_root, metric_root = f"{root}/clean", f"{root}/metrics"

    keys = ["location", "date"]

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(clean_panel(batch, None, keep_seq=True), clean_root, batch_id)
        stored = spark.read.schema(changelog.as_struct(CLEAN_SCHEMA)).parquet(
            f"{clean_root}/{changelog.BATCH_COLUMN}={int(batch_id)}"
        )
        metric_rows = recompute_metrics(clean_root, stored)
        changelog.write_batch_and_snapshot(metric_rows, metric_root, batch_id, METRIC_SCHEMA, keys, snapshot_every)
        if snapshot_every > 0 and batch_id > 0 and batch_id % snapshot_every == 0:
            changelog.write_snapshot(spark, clean_root, CLEAN_SCHEMA, keys, batch_id, first_by="seq")

    raw = normalize_nan(file_stream(spark, source, files_per_trigger)).select("seq", *KEYS, *CLEAN_COLUMNS[2:])
    run_until_consumed(filter_entities(drop_null_rows(raw), "country", allowed), root, process)


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    firsts = changelog.read_latest(spark, f"{root}/clean", CLEAN_SCHEMA, ["location", "date"], first_by="seq")
    return firsts.select(*CLEAN_COLUMNS)


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    return changelog.read_latest(spark, f"{root}/metrics", METRIC_SCHEMA, ["location", "date"])


# --- input rules, repeated keys and arrival lags ----------------------------------


def fixed_day(spark: SparkSession, root: str, as_of: str | None) -> str:
    """The reference day of the stream under ``root``, stored when it first starts.

    A later start without ``as_of`` keeps the stored day; one with another
    day is refused, because its counts would mix two days.  A first start
    without ``as_of`` takes today's date in the session's time zone.
    """
    path = f"{root}/reference_day"
    if changelog.is_dir(spark, f"{path}"):
        stored = spark.read.schema("as_of string").parquet(f"{path}").first()
        if stored is not None:
            if as_of not in (None, stored.as_of):
                raise ValueError(f"the stream under {root} counts as of {stored.as_of}, not {as_of}")
            return stored.as_of
    today = spark.range(1).select(F.coalesce(F.lit(as_of), F.current_date().cast("string")).alias("as_of"))
    today.write.mode("overwrite").parquet(f"{path}")
    return spark.read.parquet(f"{path}").first().as_of


def log_parts(stream: DataFrame, root: str, count: Callable[[DataFrame], DataFrame]) -> None:
    """Logs what ``count`` finds in the rows of each micro-batch, under a folder of its own with the stream's progress."""

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(count(batch), f"{root}/parts/log", batch_id)

    run_until_consumed(stream, f"{root}/parts", process)


def logged_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return changelog.read_all(spark, f"{root}/parts/log", schema)


def total(name: str) -> Column:
    return F.sum(name).cast("bigint").alias(name)


def maintain_rule_counts(spark: SparkSession, source: str, root: str, as_of: str, files_per_trigger: int | None = 1) -> None:
    """Per-key copies and row-rule counts over the landed raw rows."""
    raw = normalize_nan(file_stream(spark, source, files_per_trigger)).select(*KEYS, "population", "new_cases")
    log_parts(raw, root, lambda batch: quality.key_rule_counts(batch, as_of))


def stored_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    counts = [f.name for f in changelog.as_struct(RULE_KEY_SCHEMA).fields if f.name not in KEYS]
    return quality.rule_summary(logged_parts(spark, root, RULE_KEY_SCHEMA).groupBy(*KEYS).agg(*map(total, counts)))


def maintain_duplicate_keys(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = 1) -> None:
    """Per (country, date, row content): copies and the first and last seq over the landed raw rows."""
    log_parts(file_stream(spark, source, files_per_trigger), root, content_copies)


def stored_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    contents = logged_parts(spark, root, CONTENT_SCHEMA).groupBy(*KEYS, "content")
    return repeated_keys(contents.agg(total("copies"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq")))


def maintain_late_arrivals(spark: SparkSession, source: str, root: str, lag_days: int, files_per_trigger: int | None = 1) -> None:
    """Per-country row counts, late rows and largest lag over the landed raw rows."""
    raw = file_stream(spark, source, files_per_trigger).select(*KEYS, "fetched_at")
    log_parts(raw, root, lambda batch: arrivals.late_arrivals(batch, lag_days))


def stored_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    countries = logged_parts(spark, root, LATE_SCHEMA).groupBy("country")
    return countries.agg(total("rows"), total("late_rows"), F.max("max_lag_days").alias("max_lag_days"))


# --- the CSV feed ------------------------------------------------------------------


def maintain_feed(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = 1) -> None:
    """Parses landed CSV lines as they arrive into accepted rows and quarantined lines.

    A file's header is kept in a header log when it arrives; data lines are
    bound to every header seen so far.  Data lines whose header has not
    arrived yet wait in a pending log and are read when it does.
    """
    heads_root, pending_root = f"{root}/headers", f"{root}/pending"
    head_schema = csv_feed.headers(spark.createDataFrame([], LINE_SCHEMA)).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*[f.name for f in changelog.as_struct(LINE_SCHEMA).fields])
        changelog.write_batch(csv_feed.headers(lines), heads_root, batch_id)
        logged_heads = changelog.read_all(spark, heads_root, head_schema)
        heads = logged_heads.drop(changelog.BATCH_COLUMN)
        new_heads = logged_heads.where(F.col(changelog.BATCH_COLUMN) == batch_id).select("file_name")
        body = lines.where(F.col("line_no") > 1)
        waiting = changelog.read_all(spark, pending_root, LINE_SCHEMA).where(F.col(changelog.BATCH_COLUMN) < batch_id)
        ready = waiting.drop(changelog.BATCH_COLUMN).join(new_heads, "file_name", "left_semi")
        todo = body.unionByName(ready)
        changelog.write_batch(body.join(heads.select("file_name"), "file_name", "left_anti"), pending_root, batch_id)
        changelog.write_batch(csv_feed.ingest_csv_lines(todo, heads), f"{root}/accepted", batch_id)
        changelog.write_batch(csv_feed.quarantine_lines(todo, heads), f"{root}/quarantine", batch_id)

    run_until_consumed(file_stream(spark, source, files_per_trigger), root, process)


def stored_feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    keys = ["file_name", "line_no"]
    return (
        changelog.read_latest(spark, f"{root}/accepted", INGEST_SCHEMA, keys),
        changelog.read_latest(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, keys),
    )

