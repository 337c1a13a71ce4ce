"""Streaming jobs over landing folders of several files, in several
micro-batches and across a restart, give the batch jobs' results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from epiframe.plans import feed_jobs, panel_jobs, stream_jobs

PARTS = 4


def land(table: Path, folder: Path, order: str, parts: int = PARTS, upto: int | None = None) -> None:
    """Writes ``table`` into ``folder`` as ``parts`` files in ``order``, oldest first; only the first ``upto`` files."""
    data = pq.read_table(table).sort_by(order)
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(parts if upto is None else upto):
        target = folder / f"part-{i:03d}.parquet"
        if target.exists():
            continue
        pq.write_table(data.slice(i * step, step), target)
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def same(a, b) -> None:
    cols, got = spark_rows(a)
    _, want = spark_rows(b.select(*cols))
    assert got == want


@pytest.fixture
def tables(tmp_path, data_root, request):
    """A copy of one scale's tables whose raw panel and feed are landing folders of several files."""
    src = data_root / request.param
    out = tmp_path / "tables"
    out.mkdir()
    for name in ("watch_lists", "locations"):
        shutil.copy(src / f"{name}.parquet", out / f"{name}.parquet")
    land(src / "country_days.parquet", out / "country_days.parquet", "seq")
    land(src / "feed_lines.parquet", out / "feed_lines.parquet", "line_id")
    return src, out, tmp_path


@pytest.mark.parametrize("tables", ["sf0.01", "odd"], indirect=True)
def test_panel_streams_equal_batch_jobs(spark, tables):
    src, landed, tmp = tables
    s = str(src)
    root = str(tmp / "panel-state")
    same(stream_jobs.stream_clean_panel(spark, str(landed), root=root, files_per_trigger=1), panel_jobs.clean_panel(spark, s))
    same(stream_jobs.stream_incidence_7d(spark, str(landed), root=root, files_per_trigger=1), panel_jobs.incidence_7d(spark, s))
    same(stream_jobs.stream_growth_factor_7d(spark, str(landed), root=root, files_per_trigger=1), panel_jobs.growth_factor_7d(spark, s))
    same(stream_jobs.stream_input_rule_counts(spark, str(landed), as_of="2025-12-31", root=str(tmp / "rules"), files_per_trigger=1),
         panel_jobs.check_input(spark, s, as_of="2025-12-31"))
    same(stream_jobs.stream_duplicate_keys(spark, str(landed), root=str(tmp / "dups"), files_per_trigger=1), panel_jobs.duplicate_key_groups(spark, s))
    same(stream_jobs.stream_late_arrivals(spark, str(landed), root=str(tmp / "late"), files_per_trigger=1), panel_jobs.late_arrivals_by_location(spark, s))


@pytest.mark.parametrize("tables", ["odd"], indirect=True)
def test_feed_stream_equals_batch_reading(spark, tables):
    src, landed, tmp = tables
    root = str(tmp / "feed-state")
    same(stream_jobs.stream_feed_ingest(spark, str(landed), root=root, files_per_trigger=2), feed_jobs.ingest_csv_files(spark, str(src)))
    same(stream_jobs.stream_feed_quarantine(spark, str(landed), root=root), feed_jobs.feed_quarantine(spark, str(src)))


def test_restart_resumes_and_rerun_changes_nothing(spark, data_root, tmp_path):
    src = data_root / "odd"
    landed = tmp_path / "tables"
    landed.mkdir()
    shutil.copy(src / "watch_lists.parquet", landed / "watch_lists.parquet")
    raw = landed / "country_days.parquet"
    root = str(tmp_path / "state")
    land(src / "country_days.parquet", raw, "seq", upto=2)
    first = stream_jobs.stream_growth_factor_7d(spark, str(landed), root=root, files_per_trigger=1)
    _, half = spark_rows(first)
    assert half  # the first two files already hold clean rows
    land(src / "country_days.parquet", raw, "seq")
    resumed = stream_jobs.stream_growth_factor_7d(spark, str(landed), root=root, files_per_trigger=1)
    same(resumed, panel_jobs.growth_factor_7d(spark, str(src)))
    again = stream_jobs.stream_growth_factor_7d(spark, str(landed), root=root, files_per_trigger=1)
    assert spark_rows(again) == spark_rows(resumed)


@pytest.mark.parametrize("tables", ["odd"], indirect=True)
def test_snapshots_keep_results_equal(spark, tables):
    from epiframe.streaming import changelog, panel_stream

    src, landed, tmp = tables
    root = str(tmp / "snap-state")
    names = panel_jobs.resolve_allowed(spark, str(src), panel_jobs.DEFAULT)
    panel_stream.maintain_panel(spark, str(landed / "country_days.parquet"), root, names, snapshot_every=2)
    assert changelog.latest_snapshot(spark, f"{root}/clean") == 2
    same(panel_stream.stored_clean(spark, root), panel_jobs.clean_panel(spark, str(src)))
    metrics = panel_stream.stored_metrics(spark, root)
    same(metrics.drop("incidence_7d"), panel_jobs.growth_factor_7d(spark, str(src)))


def made_panel(copies: int) -> list[tuple]:
    """Rows made up for the test: ``copies`` reports of each of four days of one country, cases differing in the last one."""
    rows = [("A", f"2021-01-0{d}", 5.0 * d + (i == copies - 1), 1.0, 100.0, dt.datetime(2021, 1, 20)) for i in range(copies) for d in range(1, 5)]
    return [(i, *r) for i, r in enumerate(rows)]


MADE_SCHEMA = "seq long, country string, date string, new_cases double, people_vaccinated double, population double, fetched_at timestamp"


def test_a_micro_batch_logs_its_own_rows_only(spark, tmp_path):
    from epiframe.streaming import panel_stream

    source, rows = str(tmp_path / "landing"), made_panel(6)
    for i in range(6):
        spark.createDataFrame(rows[4 * i : 4 * i + 4], MADE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    streams = {
        "rules": lambda root: panel_stream.maintain_rule_counts(spark, source, root, "2021-01-03"),
        "keys": lambda root: panel_stream.maintain_duplicate_keys(spark, source, root),
    }
    for name, run in streams.items():
        root = str(tmp_path / name)
        run(root)
        logged = spark.read.parquet(f"{root}/parts/log")
        assert logged.groupBy("batch_id").agg(F.max("copies"), F.count("*")).distinct().count() == 6
        assert logged.agg(F.max("copies")).first()[0] == 1
        assert not (tmp_path / name / "parts" / "checkpoint" / "state").exists()
    repeated = panel_stream.stored_duplicate_keys(spark, str(tmp_path / "keys")).collect()
    assert sorted((r.date[-1], r.copies, r.first_seq, r.last_seq, r.exact_copies) for r in repeated) == [(str(d), 6, d - 1, 19 + d, 4) for d in range(1, 5)]
    affected = {r.rule: r.affected_rows for r in panel_stream.stored_rule_summary(spark, str(tmp_path / "rules")).collect()}
    assert affected["no_future_dates"] == 6 and affected["unique_key"] == 24


def test_a_landed_history_takes_few_micro_batches(spark, tmp_path, monkeypatch):
    from epiframe.streaming import panel_stream

    monkeypatch.setattr(panel_stream, "BATCH_BYTES", 1)
    tables, rows = tmp_path / "tables", made_panel(12)
    for i in range(12):
        spark.createDataFrame(rows[4 * i : 4 * i + 4], MADE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tables / "country_days.parquet"))
    root = tmp_path / "state"
    got = spark_rows(stream_jobs.stream_incidence_7d(spark, str(tables), allowed=None, root=str(root)))
    assert got == spark_rows(panel_jobs.incidence_7d(spark, str(tables), allowed=None))
    assert 2 <= len([f for f in (root / "checkpoint" / "commits").iterdir() if f.name.isdigit()]) <= 5


def test_metrics_are_recomputed_from_the_changed_day_on(spark, tmp_path):
    # Rows made up for the test: two logged batches, the second changing one
    # day of "A" and adding a NULL-date row of "B".
    from epiframe.streaming import changelog, panel_stream

    schema = changelog.as_struct(panel_stream.CLEAN_SCHEMA)
    first = [("A", f"2021-01-{d:02d}", float(d), 1.0, 100.0, d) for d in range(1, 10)]
    first += [("B", f"2021-01-{d:02d}", 2.0 * d, 1.0, 50.0, 20 + d) for d in range(1, 10)]
    second = [("A", "2021-01-04", 40.0, 1.0, 100.0, 40), ("B", None, 7.0, 1.0, 50.0, 41)]
    root = str(tmp_path / "clean")

    def rows(data):
        return spark.createDataFrame(data, "location string, date string, new_cases double, people_vaccinated double, population double, seq bigint").select(
            "location", F.to_date("date").alias("date"), "new_cases", "people_vaccinated", "population", "seq"
        ).select(*schema.fieldNames())

    changelog.write_batch(rows(first), root, 0)
    changelog.write_snapshot(spark, root, schema, ["location", "date"], 0)
    changelog.write_batch(rows(second), root, 1)
    changed = spark.read.schema(schema).parquet(f"{root}/batch_id=1")
    recomputed = panel_stream.recompute_metrics(root, changed)
    # "A" from its changed day on, and all of "B" because of its NULL date.
    got = sorted((r.location, r.date is None) for r in recomputed.collect())
    assert got.count(("A", False)) == 6 and got.count(("B", False)) == 9 and got.count(("B", True)) == 1
