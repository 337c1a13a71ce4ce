"""Jobs that write results to storage: the CSV export of the clean table, the
three-table report and the whole checked report run.

Outputs go under a root folder given by the caller or, by default, under the
session's shared folder (``spark.checkpoint.dir``).  Each dataset is written
with overwrite, so a dataset of the same name is replaced and a rerun after a
stop leaves no partial output of the earlier attempt.  Every returned figure
is read back from what was written.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import metrics, quality
from epiframe.operators import clean as clean_ops
from epiframe.plans import panel_jobs
from epiframe.session import shared_dir
from epiframe.sources import csv_files as csv_lines
from epiframe.sources import csv_sink as csv_files
from epiframe.sources.panel import names_key

CLEAN_CSV_COLUMNS = ["location", "date", "new_cases", "people_vaccinated", "population"]
# Dataset name of each report table and the column its total sums.
REPORT_TABLES = (("clean", "new_cases"), ("incidence_7d", "incidence_7d"), ("growth_factor_7d", "growth_factor_7d"))
SUMMARY_SCHEMA = "table_name string, rows bigint, total double"
RUN_SCHEMA = "item string, kind string, rows bigint, passed boolean"


def default_root(spark: SparkSession, job: str, tables_dir: str, names=None) -> str:
    """A folder of its own for each job, folder of tables and set of names."""
    made_from = hashlib.sha1(f"{tables_dir.rstrip('/')}|{names_key(names)}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/reports/{job}-{made_from}"


def csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None, allowed=panel_jobs.DEFAULT) -> DataFrame:
    """Writes the clean table as CSV with a header and returns its rows read back as text."""
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    target = out_dir or default_root(spark, "clean_csv", tables_dir, names)
    csv_files.write_csv(panel_jobs.clean_panel(spark, tables_dir, names), target)
    return csv_files.read_csv_text(spark, target, CLEAN_CSV_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``path``, replacing it, and returns the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def summarize(stored: DataFrame, name: str, total_column: str) -> DataFrame:
    """One row: the dataset name, its row count and the sum of ``total_column`` (NULL when no value)."""
    return stored.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.col(total_column).cast("double")).alias("total"),
    )


def write_report(clean: DataFrame, root: str) -> dict[str, DataFrame]:
    """Writes the clean table, then both metrics computed from the stored clean table.

    The clean table is computed once; the metrics read it back from storage,
    which also cuts their lineage from the raw panel.
    """
    root = root.rstrip("/")
    stored_clean = write_table(clean, f"{root}/clean")
    return {
        "clean": stored_clean,
        "incidence_7d": write_table(metrics.incidence_7d(stored_clean), f"{root}/incidence_7d"),
        "growth_factor_7d": write_table(metrics.growth_factor_7d(stored_clean), f"{root}/growth_factor_7d"),
    }


def bundle_summary(stored: dict[str, DataFrame]) -> DataFrame:
    parts = [summarize(stored[name], name, column) for name, column in REPORT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_bundle(spark: SparkSession, tables_dir: str, out_root: str | None = None, allowed=panel_jobs.DEFAULT) -> DataFrame:
    """Writes clean, incidence_7d and growth_factor_7d under one root; one summary row per dataset."""
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    root = out_root or default_root(spark, "report_bundle", tables_dir, names)
    stored = write_report(panel_jobs.clean_panel(spark, tables_dir, names), root)
    return bundle_summary(stored)


def full_report_run(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    allowed=panel_jobs.DEFAULT,
    as_of: str | None = None,
) -> DataFrame:
    """The whole checked run: input rules, clean table, both metrics, the report and three output checks.

    Checks report verdicts and never stop the run or change data; the report
    is written whatever they find.  Every dataset is written with overwrite
    and every figure read back from storage, so a run started again after a
    stop ends with the same report and rows as one uninterrupted run.
    """
    names = panel_jobs.resolve_allowed(spark, tables_dir, allowed)
    root = out_root or default_root(spark, "full_report_run", tables_dir, names)
    return checked_report(panel_jobs.raw_panel(spark, tables_dir), names, root, as_of)[1]


def checked_report(raw: DataFrame, names, root: str, as_of: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Writes the report of a raw panel and runs all four checks: the stored datasets, and their sizes and verdicts."""
    # One pass over the raw rows gives both the rows checked and every rule's count.
    totals = quality.rule_totals(quality.key_rule_counts(raw, as_of)).first()
    input_passed = all((totals[name] or 0) == 0 for _, name, _ in quality.INPUT_RULES)
    stored = write_report(clean_ops.clean_panel(raw, names), root)

    summary = {r.table_name: r.rows for r in bundle_summary(stored).collect()}
    checks = [
        ("check_input", totals["rows"], input_passed),
        ("check_clean", *_rows_passed(quality.check_clean(stored["clean"], names))),
        ("check_incidence", *_rows_passed(quality.check_incidence(stored["incidence_7d"]))),
        ("check_growth", summary["growth_factor_7d"], quality.check_growth(stored["growth_factor_7d"]).first().passed),
    ]
    rows = [(name, "table", summary[name], None) for name, _ in REPORT_TABLES]
    rows += [(name, "check", int(n), bool(passed)) for name, n, passed in checks]
    return stored, raw.sparkSession.createDataFrame(rows, RUN_SCHEMA)


class FileReport(NamedTuple):
    """``rows``: the clean rows with both metrics; ``run``: datasets written and check verdicts; ``rejected``: lines with reasons."""

    rows: DataFrame
    run: DataFrame
    rejected: DataFrame


def csv_files_report(spark: SparkSession, csv_root: str, files: DataFrame, out_root: str, allowed=None, as_of: str | None = None) -> FileReport:
    """The whole job from a folder of CSV files to the written report.

    ``files`` has each file's ``file_name`` and ``landed_at``, which give the
    rows their arrival order.  Every file's own header says where its columns
    are.  Under ``out_root`` lie the three report datasets, ``run``,
    ``rejected`` and ``panel``, the raw panel; a rerun replaces them all.
    """
    root = out_root.rstrip("/")
    lines = csv_lines.read_lines(spark, csv_root, f"{root}/lines")
    panel, rejected = csv_lines.store_panel(lines, files, root)
    stored, run = checked_report(write_table(panel, f"{root}/panel"), allowed, root, as_of)
    return FileReport(metrics.all_metrics(stored["clean"]), write_table(run, f"{root}/run"), write_table(rejected, f"{root}/rejected"))


def profile_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Profiles the raw panel and returns the profile: type, null count and null share of every data column.

    Writes ``profile``, ``preview`` (the first five rows by arrival) and
    ``date_range`` as CSV with a header under one root, replacing earlier
    ones; the returned profile is read back from there.
    """
    root = out_root or default_root(spark, "profile", tables_dir)
    profile = panel_jobs.null_profile(spark, tables_dir)
    csv_files.write_csv(profile, f"{root}/profile")
    csv_files.write_csv(panel_jobs.head_rows(spark, tables_dir), f"{root}/preview")
    csv_files.write_csv(panel_jobs.date_range(spark, tables_dir), f"{root}/date_range")
    back = csv_files.read_csv_text(spark, f"{root}/profile", profile.columns)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in profile.schema])


def _rows_passed(check: DataFrame) -> tuple[int, bool]:
    r = check.first()
    return r.total_rows, r.passed
