"""The incrementally kept clean table equals the clean table of all rows received so far."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from epiframe.operators import clean as clean_ops
from epiframe.plans import incremental_jobs, panel_jobs


def test_batches_restart_and_rerun(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    root = str(tmp_path / "clean-state")
    raw = panel_jobs.raw_panel(spark, tables)
    names = panel_jobs.resolve_allowed(spark, tables, panel_jobs.DEFAULT)
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    middle = (lo + hi) // 2

    part = incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=3, upto=middle)
    want_part = clean_ops.clean_panel(raw.where(F.col("seq") <= middle), names)
    assert spark_rows(part) == spark_rows(want_part)
    assert incremental_jobs.progress_mark(spark, root) == middle

    # An empty batch and a repeated call over the same rows change nothing.
    again = incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=3, upto=middle)
    assert spark_rows(again) == spark_rows(want_part)

    full = incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=5)
    assert spark_rows(full) == spark_rows(panel_jobs.clean_panel(spark, tables))
    assert incremental_jobs.progress_mark(spark, root) == hi


def test_a_batch_repeated_after_a_stop_leaves_the_table_unchanged(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    root = str(tmp_path / "clean-state")
    raw = panel_jobs.raw_panel(spark, tables)
    names = panel_jobs.resolve_allowed(spark, tables, panel_jobs.DEFAULT)
    hi = raw.agg(F.max("seq")).first()[0]
    first = incremental_jobs.clean_panel_incremental(spark, tables, root=root, batches=2)
    before = spark_rows(first)
    # Run the last batch again, as a restart would after its rows were written.
    bounds = sorted(r.upto for r in spark.read.parquet(f"{root}/progress").collect())
    incremental_jobs.apply_batch(spark, raw, names, root, bounds[-2], hi)
    assert spark_rows(incremental_jobs.stored_rows(spark, root).select(*clean_ops.CLEAN_COLUMNS)) == before


@pytest.mark.parametrize("as_frame", [False, True])
def test_batches_over_built_rows_with_repeated_keys_and_null_dates(spark, tmp_path, as_frame):
    # Rows made up for the test: key ("A", "2021-01-02") comes back in later
    # batches, NULL dates appear in two batches, one batch holds only an
    # entity that is not allowed, and one only rows missing a figure.
    schema = "country string, date string, new_cases double, people_vaccinated double, population double, seq bigint"
    raw = spark.createDataFrame(
        [
            ("A", "2021-01-01", 1.0, 10.0, 100.0, 1),
            ("A", "2021-01-02", 2.0, 20.0, 100.0, 2),
            ("B", None, 3.0, 30.0, 50.0, 3),
            ("A", "2021-01-02", 9.0, 90.0, 100.0, 4),
            ("B", None, 4.0, 40.0, 50.0, 5),
            ("B", "2021-01-05", 5.0, 50.0, 50.0, 6),
            ("C", "2021-01-01", 6.0, 60.0, 10.0, 7),
            ("A", "2021-01-03", None, 70.0, 100.0, 8),
            ("A", "2021-01-02", 8.0, 80.0, 100.0, 9),
            ("A", "2021-01-03", 3.0, 30.0, 100.0, 10),
        ],
        schema,
    )
    names = ["A", "B"]
    if as_frame:
        names = spark.createDataFrame([("A",), ("B",), ("B",)], "name string")
    root = str(tmp_path / "clean-state")
    mark = None
    for upper in (2, 5, 7, 8, 10):
        incremental_jobs.apply_batch(spark, raw, names, root, mark, upper)
        mark = upper
    got = incremental_jobs.stored_rows(spark, root).select(*clean_ops.CLEAN_COLUMNS)
    assert spark_rows(got) == spark_rows(clean_ops.clean_panel(raw, names))

    # The stored keys read for a batch are those of its dates only.
    stored = incremental_jobs.stored_rows(spark, root)
    dates = incremental_jobs.batch_dates(raw.where(F.col("seq") > 8), names)
    keys = incremental_jobs.stored_keys_for(stored, *dates)
    assert sorted((r.location, str(r.date)) for r in keys.collect()) == [("A", "2021-01-02"), ("A", "2021-01-03")]
