"""Reading landed CSV files from storage, line by line, and giving their rows one arrival order.

Executors read the files as text, in splits.  A line's number in its file is
its place in its split plus the lines of the splits before it, so no task has
to hold a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.sources import csv_feed
from epiframe.sources.panel import FIGURE_COLUMNS, NUMERIC_COLUMNS, STATIC_COLUMNS


def read_lines(spark: SparkSession, root: str, stored: str) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of every text file under ``root``.

    A file is named by the partition folder ``file_name=...`` it lies in, or
    else by its path below ``root``.  The lines are first written to
    ``stored``, replacing what was there, because their order within a split
    is only certain in one reading.
    """
    text = spark.read.option("lineSep", "\n").text(root)
    path = F.col("_metadata.file_path")
    name = F.col("file_name").cast("string") if "file_name" in text.columns else F.substring_index(path, f"{root.rstrip('/')}/", -1)
    lines = text.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    lines.write.mode("overwrite").parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    splits = lines.groupBy("file_name", "start").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return lines.join(splits, ["file_name", "start"]).select("file_name", (F.col("id") - F.col("first_id") + F.col("before") + 1).alias("line_no"), "line")


def file_offsets(lines: DataFrame, files: DataFrame, stored: str) -> DataFrame:
    """Per file, when it landed and how many lines the files before it have, by landing time and then name.

    The files are sorted over many tasks.  Each adds up its own files, and one
    row per task is enough to add what came before.  A file without a landing
    time counts as the earliest.
    """
    sizes = lines.groupBy("file_name").agg(F.max("line_no").alias("n")).join(files.select("file_name", "landed_at"), "file_name", "left")
    ordered = sizes.repartitionByRange("landed_at", "file_name").withColumn("task", F.spark_partition_id())
    ordered.write.mode("overwrite").parquet(stored)
    ordered = lines.sparkSession.read.schema(ordered.schema).parquet(stored)
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = ordered.withColumn("own", earlier(Window.partitionBy("task").orderBy("landed_at", "file_name")))
    tasks = ordered.groupBy("task").agg(F.sum("n").alias("n")).select("task", earlier(Window.orderBy("task")).alias("others"))
    return own.join(tasks, "task").select("file_name", "landed_at", (F.col("own") + F.col("others")).alias("offset"))


def panel_rows(accepted: DataFrame, offsets: DataFrame) -> DataFrame:
    """Accepted lines (see ``csv_feed.parsed_lines``) as raw panel rows: ``seq`` by file and line, then ``fetched_at`` and the 61 columns."""
    figures = {c: F.col("figures")[i].alias(c) for i, c in enumerate(NUMERIC_COLUMNS)}
    return accepted.join(offsets, "file_name").select(
        (F.col("offset") + F.col("line_no")).alias("seq"), F.col("landed_at").alias("fetched_at"), "country", "date",
        *[figures[c] for c in FIGURE_COLUMNS], "code", "continent", *[figures[c] for c in STATIC_COLUMNS],
    )


def store_panel(lines: DataFrame, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The raw panel of the accepted lines and the rejected lines with their reasons.

    Every line is parsed once.  What was parsed is written under ``root``,
    replacing earlier output, and both results are read from there.
    """
    parsed = csv_feed.parsed_lines(lines)
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    parsed = lines.sparkSession.read.schema(parsed.schema).parquet(f"{root}/parsed")
    offsets = file_offsets(lines, files, f"{root}/files")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return panel_rows(parsed.where(F.col("reason").isNull()), offsets), rejected
