"""Both metrics of one day, kept current over the streamed raw rows with a fixed amount of state for each location.

The metrics of a row depend on the 14 latest clean rows up to it, so that is
all a location keeps: rows dated after the day never matter, and a row older
than all 14 never will again.  Rows arrive in ``seq`` order, and the first
complete report of a date stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_strict
from epiframe.operators import reports
from epiframe.operators.clean import drop_null_rows, filter_entities, keep_first
from epiframe.operators.history import REACH
from epiframe.sources.panel import normalize_nan
from epiframe.streaming import changelog
from epiframe.streaming.panel_stream import file_stream, run_until_consumed

ROW_COLUMNS = ("date", "new_cases", "people_vaccinated", "population", "seq")
STATE_SCHEMA = (
    "location string, rows array<struct<date: date, new_cases: double, people_vaccinated: double, population: double, seq: bigint>>"
)


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest ``REACH`` rows of each location, one for each date; an undated row is the earliest."""
    newest = Window.partitionBy("location").orderBy(F.col("date").desc_nulls_last())
    ranked = keep_first(rows, ("location", "date")).withColumn("__n", F.row_number().over(newest))
    return ranked.where(F.col("__n") <= REACH).drop("__n")


def maintain_day(spark: SparkSession, source: str, root: str, day: str, allowed, files_per_trigger: int | None = 1) -> None:
    """Keeps each location's latest rows up to ``day`` current; a batch writes only the locations it has rows of.

    A batch that runs again after a stop reads the state before it, and so
    writes the same rows again.
    """
    state_root = f"{root}/latest_rows"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("country").alias("location"), parse_date_strict("date").alias("date"), *ROW_COLUMNS[1:])
        rows = latest_rows(reports.up_to(rows, day)).persist()
        before = changelog.read_all(spark, state_root, STATE_SCHEMA, before=batch_id).join(rows.select("location").distinct(), "location", "left_semi")
        held = changelog.latest_of(before, ["location"], STATE_SCHEMA).select("location", F.inline("rows"))
        merged = latest_rows(held.unionByName(rows)).groupBy("location").agg(F.collect_list(F.struct(*ROW_COLUMNS)).alias("rows"))
        changelog.write_batch_and_snapshot(merged, state_root, batch_id, STATE_SCHEMA, ["location"], changelog.SNAPSHOT_EVERY)
        rows.unpersist()

    raw = normalize_nan(file_stream(spark, source, files_per_trigger)).select("country", *ROW_COLUMNS)
    run_until_consumed(filter_entities(drop_null_rows(raw), "country", allowed), root, process)


def stored_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Incidence and growth factor of every location with a clean row dated ``day``."""
    state = changelog.read_latest(spark, f"{root}/latest_rows", STATE_SCHEMA, ["location"])
    return reports.metrics_on_date(state.select("location", F.inline("rows")), day)
