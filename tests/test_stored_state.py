"""Stored state: one table per set of names, restarts after a stop, fixed reference days, folders of their own."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from epiframe.operators import clean as clean_ops
from epiframe.plans import incremental_jobs, panel_jobs, report_jobs, stream_jobs
from epiframe.session import shared_dir
from epiframe.sources import csv_feed, csv_sink


def test_each_set_of_names_has_its_own_table(spark, data_root):
    tables = str(data_root / "odd")
    for name in ("Aldoria", "Brevania"):
        names = spark.createDataFrame([(name,)], "name string")
        expected = spark_rows(panel_jobs.clean_panel(spark, tables, names))
        assert expected and spark_rows(incremental_jobs.clean_panel_incremental(spark, tables, names)) == expected
        assert spark_rows(stream_jobs.stream_clean_panel(spark, tables, names)) == expected


def test_a_batch_without_a_mark_counts_for_nothing(spark, data_root, tmp_path):
    tables, root = str(data_root / "odd"), str(tmp_path / "state")
    raw = panel_jobs.raw_panel(spark, tables)
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    middle, stopped = lo + (hi - lo) // 3, lo + (hi - lo) // 2
    incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=1, upto=middle)
    # A run that stops after writing its rows and before recording its mark.
    names = panel_jobs.resolve_allowed(spark, tables, panel_jobs.DEFAULT)
    late = clean_ops.clean_panel(raw.where(F.col("seq").between(middle + 1, stopped)), names, keep_seq=True)
    late.withColumn("upto", F.lit(stopped).cast("bigint")).write.parquet(f"{root}/clean/upto={stopped}")
    restarted = incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=3)
    assert spark_rows(restarted) == spark_rows(panel_jobs.clean_panel(spark, tables))


def test_the_shared_folder_is_the_configured_one(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_a_rule_stream_keeps_its_day(spark, data_root, tmp_path):
    tables, root = str(data_root / "odd"), str(tmp_path / "rules")
    first = spark_rows(stream_jobs.stream_input_rule_counts(spark, tables, "2020-01-01", root=root))
    assert first == spark_rows(stream_jobs.stream_input_rule_counts(spark, tables, root=root))
    with pytest.raises(ValueError):
        stream_jobs.stream_input_rule_counts(spark, tables, "2099-01-01", root=root)


def test_report_jobs_do_not_replace_each_other(spark, data_root):
    tables = str(data_root / "odd")
    summary = report_jobs.report_bundle(spark, tables)
    report_jobs.full_report_run(spark, tables)
    assert summary.count() == 3


def test_profile_run_writes_all_three_parts(spark, data_root, tmp_path):
    tables, root = str(data_root / "odd"), str(tmp_path / "profile")
    for _ in range(2):
        profile = report_jobs.profile_run(spark, tables, root)
    expected = panel_jobs.null_profile(spark, tables)
    assert profile.dtypes == expected.dtypes and spark_rows(profile) == spark_rows(expected)
    assert spark.read.csv(f"{root}/preview", header=True).count() == 5
    assert spark.read.csv(f"{root}/date_range", header=True).count() == 1
    assert spark.read.csv(f"{root}/profile", header=True).columns == expected.columns


def test_empty_fields_beside_quoted_ones(spark):
    # Lines made up for the test.
    lines = {',2021,"x, y"': ["", "2021", "x, y"], '"a ""b""",,c': ['a "b"', "", "c"], '"a,b",': ["a,b", ""], ',,""': ["", "", ""], "a,,": ["a", "", ""]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.f for r in rows.select("line", csv_feed.split_fields(F.col("line")).alias("f")).collect()} == lines


def test_csv_keeps_spaces_around_names(spark, tmp_path):
    # Invented names that differ only in spaces.
    names = ["Land", "Land ", " Land"]
    csv_sink.write_csv(spark.createDataFrame([(n,) for n in names], "location string"), f"{tmp_path}/out")
    assert sorted(r.location for r in csv_sink.read_csv_text(spark, f"{tmp_path}/out", ["location"]).collect()) == sorted(names)
