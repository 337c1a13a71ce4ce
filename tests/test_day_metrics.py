"""The streamed metrics of one day: late and undated rows count, whatever the batches and restarts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import spark_rows
from test_streams import land

from epiframe.operators.clean import clean_panel
from epiframe.operators.reports import metrics_on_date
from epiframe.plans import panel_jobs, stream_jobs
from epiframe.streaming import day_metrics

DAY = "2021-02-10"
SCHEMA = "seq long, country string, date string, new_cases double, people_vaccinated double, population double"


def made_rows() -> list[tuple]:
    """Sixty days of three countries in random order, with undated, repeated, incomplete and later rows."""
    rng, rows = random.Random(8), []
    for country in ("a", "b", "c"):
        for i in range(60):
            day = str(dt.date(2021, 1, 1) + dt.timedelta(days=i))
            for _ in range(rng.choice([1, 1, 2, 3])):
                rows.append((country, day if rng.random() > 0.02 else None, rng.choice([None, 5.0, 80.0, 200.0]), 1.0, 1e5))
    rows += [("late", None, 9.0, 1.0, 1e5), ("late", DAY, 3.0, 1.0, 1e5), ("none", "2021-02-11", 3.0, 1.0, 1e5), (None, DAY, 3.0, 1.0, 1e5)]
    rng.shuffle(rows)
    return [(i, *r) for i, r in enumerate(rows)]


@pytest.mark.parametrize("cuts", [[1.0], [0.05, 0.1, 0.11, 0.5, 0.9, 1.0]])
def test_any_batches_and_restarts(spark, tmp_path, cuts):
    rows, start = made_rows(), 0
    source, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, cut in enumerate(cuts):
        end = int(len(rows) * cut)
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i % 2 == 0 or cut == 1.0:  # each start resumes the stream, with one or two new files
            day_metrics.maintain_day(spark, source, root, DAY, None)
        start = end
    day_metrics.maintain_day(spark, source, root, DAY, None)
    expected = metrics_on_date(clean_panel(spark.createDataFrame(rows, SCHEMA), None), DAY)
    got = spark_rows(day_metrics.stored_day(spark, root, DAY))
    assert got == spark_rows(expected)
    assert len(got[1]) >= 3
    state = spark.read.parquet(f"{root}/latest_rows")
    assert state.selectExpr("max(size(rows))").first()[0] == 14


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_batch_job(spark, data_root, tmp_path, scale):
    tables = tmp_path / "tables"
    land(data_root / scale / "country_days.parquet", tables / "country_days.parquet", "seq")
    got = stream_jobs.stream_metrics_on_date(spark, str(tables), allowed=None, root=str(tmp_path / "state"), files_per_trigger=1)
    assert spark_rows(got) == spark_rows(panel_jobs.metrics_on_date(spark, str(data_root / scale), allowed=None))
