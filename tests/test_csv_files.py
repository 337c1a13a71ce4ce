"""From CSV files to the report: headers bind columns, files arrive in landing order, reruns change nothing.

All rows and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import spark_rows

from epiframe.operators import metrics
from epiframe.operators.clean import clean_panel
from epiframe.plans import feed_jobs, panel_jobs, report_jobs
from epiframe.sources import csv_files

COLUMNS = ["country", "date", "new_cases", "people_vaccinated", "population", "code", "continent"]


def made_files() -> dict[str, tuple[dt.datetime, list[list[str]]]]:
    """Three files with 40 days of two countries; the one that lands first has the last name."""
    rng, files = random.Random(1), {}
    for name, day in (("c.csv", 1), ("a.csv", 2), ("b.csv", 2)):
        rows = []
        for i in range(40):
            for country in ("Nord, \"Alt\"", "Sud"):
                rows.append([country, str(dt.date(2021, 1, 1) + dt.timedelta(days=i)), str(rng.randrange(500)), "NA" if i % 9 == 0 else "5", "1e6", "X", ""])
        files[name] = (dt.datetime(2021, 3, day), rows)
    return files


def write(folder, files, order: list[str]) -> None:
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if "," in v or '"' in v else v
    for name, (_, rows) in files.items():
        target = folder / f"file_name={name}"
        target.mkdir(parents=True)
        lines = ["﻿" + ",".join(order)] + [",".join(quoted(dict(zip(COLUMNS, r))[c]) for c in order) for r in rows]
        (target / "part.csv").write_text("\r\n".join([*lines, "", "Sud,2021-13-01", "Sud"]) + "\n", encoding="utf-8")


def test_column_order_and_reruns_change_nothing(spark, tmp_path):
    files = made_files()
    landed = spark.createDataFrame([(n, t) for n, (t, _) in files.items()], "file_name string, landed_at timestamp")
    results = []
    for run, order in enumerate([COLUMNS, COLUMNS[::-1], ["note", *COLUMNS[2:], *COLUMNS[:2]]]):
        write(tmp_path / f"in{run}", {n: (t, [[*r] for r in rows]) for n, (t, rows) in files.items()}, [c for c in order if c != "note"])
        for _ in range(2):
            report = report_jobs.csv_files_report(spark, str(tmp_path / f"in{run}"), landed, str(tmp_path / "out"), as_of="2021-02-05")
            results.append(spark_rows(report.rows))
    assert all(r == results[0] for r in results)
    rejected = [tuple(r) for r in report.rejected.orderBy("file_name", "line_no").collect()]
    assert [r[:3] for r in rejected[:2]] == [("a.csv", 83, "field_count"), ("a.csv", 84, "field_count")] and len(rejected) == 6
    verdicts = {r.item: r.passed for r in report.run.collect() if r.kind == "check"}
    assert verdicts["check_input"] is False and len(verdicts) == 4
    # The first file to land has the first reports of every day.
    kept = {(r[0], r[1]): float(r[2]) for r in files["c.csv"][1] if r[3] != "NA"}
    got = {(r.location, str(r.date)): r.new_cases for r in report.rows.collect()}
    assert got == kept
    assert spark.read.parquet(str(tmp_path / "out" / "clean")).count() == len(kept)


def test_line_numbers_over_many_splits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("x.csv", "y.csv"):
        (tmp_path / "in" / name).write_text("".join(f"{name}:{i}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_files.read_lines(spark, str(tmp_path / "in"), str(tmp_path / "lines")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 10_000
    assert all(r.line == f"{r.file_name}:{r.line_no}" for r in lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_panel_holds_every_accepted_line_in_landing_order(spark, data_root, tmp_path, scale):
    tables = str(data_root / scale)
    panel = feed_jobs.feed_to_panel(spark, tables, root=str(tmp_path / "feed")).cache()
    accepted = feed_jobs.ingest_csv_files(spark, tables)
    assert panel.count() == accepted.count()
    assert panel.select("seq").distinct().count() == panel.count()
    assert panel.columns == panel_jobs.raw_panel(spark, tables).columns
    rows = panel.select("seq", "fetched_at").orderBy("seq").collect()
    assert all(a.fetched_at <= b.fetched_at for a, b in zip(rows, rows[1:]))
    assert clean_panel(panel, None).count() > 0


def test_appended_feed_keeps_the_history(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.01")
    got = feed_jobs.append_feed_to_report(spark, tables, out_root=str(tmp_path / "report")).cache()
    history = panel_jobs.clean_all_locations(spark, tables)
    assert got.where("not from_feed").count() == history.count()
    before = got.where("not from_feed").selectExpr("location", "date", "previous_incidence_7d incidence_7d", "previous_growth_factor_7d growth_factor_7d")
    assert spark_rows(before) == spark_rows(metrics.all_metrics(history).select(before.columns))
    panel = feed_jobs.feed_to_panel(spark, tables, root=str(tmp_path / "feed"))
    pairs = clean_panel(panel, None).select("location", "date").union(history.select("location", "date")).distinct()
    assert got.count() == pairs.count() == spark.read.parquet(str(tmp_path / "report" / "clean")).count()
