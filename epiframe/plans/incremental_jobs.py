"""Keeping a stored clean table current as raw rows land, batch by batch.

Raw rows arrive in ``seq`` order.  Each batch covers a ``seq`` range
(mark, upper]; its first complete rows of allowed entities enter the stored
table only for keys that no earlier batch kept, so a later row never
replaces a kept one.  A batch is written to its own folder
``clean/upto=<upper>`` with overwrite, and only then is the progress mark
``progress/upto=<upper>`` recorded.  A run that stops between the two
takes those rows again on restart.  Only batches with a recorded mark are
read, so a folder left without one counts for nothing, wherever the restart
cuts its ranges.  A batch at or below the mark is skipped, so a rerun changes
nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_strict
from epiframe.operators import clean as clean_ops
from epiframe.plans import panel_jobs
from epiframe.session import shared_dir
from epiframe.sources.panel import names_key, table_path
from epiframe.streaming import changelog

STORED_SCHEMA = "location string, date date, new_cases double, people_vaccinated double, population double, seq bigint, upto bigint"
DEFAULT_BATCHES = 4


def incremental_root(spark: SparkSession, source: str, key: str) -> str:
    return f"{shared_dir(spark)}/incremental/clean-{hashlib.sha1(f'{source}|{key}'.encode()).hexdigest()[:16]}"


def progress_mark(spark: SparkSession, root: str) -> int | None:
    """The upper ``seq`` of the last recorded batch, or None before the first."""
    if not changelog.is_dir(spark, f"{root}/progress"):
        return None
    return spark.read.parquet(f"{root}/progress").agg(F.max("upto")).first()[0]


def stored_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The stored clean rows with their ``seq`` and batch ``upto``, of recorded batches (up to ``before`` when given)."""
    path = f"{root}/clean"
    full = changelog.as_struct(STORED_SCHEMA)
    if not changelog.is_dir(spark, f"{root}/progress"):
        return spark.createDataFrame([], full)
    recorded = spark.read.schema("upto bigint").parquet(f"{root}/progress")
    stored = spark.read.schema(full).parquet(path).join(recorded, "upto", "left_semi").select(*full.fieldNames())
    return stored if before is None else stored.where(F.col("upto") <= F.lit(before))


def batch_dates(rows: DataFrame, allowed) -> tuple:
    """The smallest and largest date of the batch's complete rows of allowed entities, and whether any date is NULL.

    One partial aggregate over the batch's ``seq`` range; the deduplication
    does not change which dates occur, so it is left out.
    """
    df = clean_ops.filter_entities(clean_ops.drop_null_rows(rows), "country", allowed)
    d = parse_date_strict("date")
    return tuple(df.agg(F.min(d), F.max(d), F.max(d.isNull().cast("int"))).first())


def stored_keys_for(stored: DataFrame, lo, hi, has_null: bool) -> DataFrame:
    """The stored keys whose date lies in [lo, hi], plus NULL-date keys when ``has_null``.

    Only these can equal a key of a batch with those dates.  The range
    reaches the Parquet scan, so files and row groups of batches with other
    dates are skipped by their min/max statistics.
    """
    date = F.col("date")
    cond = date.between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    if has_null:
        cond = cond | date.isNull()
    return stored.where(cond).select("location", "date")


def apply_batch(spark: SparkSession, raw: DataFrame, allowed, root: str, mark: int | None, upper: int) -> None:
    """Adds the rows of the ``seq`` range (mark, upper] to the stored table, then records the mark.

    A candidate key is dropped when an earlier batch stored it; that
    anti-join reads only the stored keys within the batch's date range.
    Each batch folder is sorted by date within its files so the range
    skips what it can.
    """
    rows = raw.where(F.col("seq") <= F.lit(upper))
    if mark is not None:
        rows = rows.where(F.col("seq") > F.lit(mark))
    candidates = clean_ops.clean_panel(rows, allowed, keep_seq=True)
    if mark is not None:
        kept = stored_keys_for(stored_rows(spark, root, mark), *batch_dates(rows, allowed))
        cond = candidates["location"].eqNullSafe(kept["location"]) & candidates["date"].eqNullSafe(kept["date"])
        candidates = candidates.join(kept, cond, "left_anti")
    out = candidates.withColumn("upto", F.lit(upper).cast("bigint")).sortWithinPartitions("date")
    out.write.mode("overwrite").parquet(f"{root}/clean/upto={upper}")
    spark.createDataFrame([(upper,)], "upto bigint").write.mode("overwrite").parquet(f"{root}/progress/upto={upper}")


def batch_bounds(raw: DataFrame, mark: int | None, batches: int) -> list[int]:
    """Upper ``seq`` bounds that cut the rows after ``mark`` into ``batches`` ranges of equal width."""
    pending = raw if mark is None else raw.where(F.col("seq") > F.lit(mark))
    lo, hi = pending.agg(F.min("seq"), F.max("seq")).first()
    if hi is None:
        return []
    start = lo - 1 if mark is None else mark
    width = max(1, -(-(hi - start) // batches))
    return sorted({min(hi, start + width * (i + 1)) for i in range(batches)})


def clean_panel_incremental(
    spark: SparkSession,
    tables_dir: str,
    allowed=panel_jobs.DEFAULT,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    upto: int | None = None,
) -> DataFrame:
    """Brings the stored clean table up to date with the landed raw rows and returns it.

    Rows after the progress mark (up to ``upto`` when given) are applied in
    ``batches`` ranges of increasing ``seq``.
    """
    source = table_path(tables_dir, "country_days")
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    root = root or incremental_root(spark, source, names_key(names))
    raw = panel_jobs.raw_panel(spark, tables_dir)
    if upto is not None:
        raw = raw.where(F.col("seq") <= F.lit(upto))
    mark = progress_mark(spark, root)
    for upper in batch_bounds(raw, mark, batches):
        apply_batch(spark, raw, names, root, mark, upper)
        mark = upper
    return stored_rows(spark, root, mark).select(*clean_ops.CLEAN_COLUMNS)
