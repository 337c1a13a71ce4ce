"""Operators on small tables built here, with the odd rows that real feeds carry."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epiframe.functions import expressions as X
from epiframe.operators import clean, metrics

RAW_SCHEMA = "seq bigint, country string, date string, new_cases double, people_vaccinated double, population double"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_date_parsing_lenient_and_strict(spark):
    df = spark.createDataFrame([("2021-01-05",), ("2021-02-31",), ("05/01/2021",), (None,)], "d string")
    got = [r[0] for r in df.select(X.parse_date_lenient("d")).collect()]
    assert got == [dt.date(2021, 1, 5), None, None, None]
    with pytest.raises(Exception):
        df.select(X.parse_date_strict("d")).collect()


def test_nan_is_null_and_rates_never_infinite(spark):
    df = spark.createDataFrame([(float("nan"), 10.0), (5.0, 0.0), (5.0, None), (5.0, 50_000.0)], "c double, p double")
    c = X.nan_to_null("c")
    got = [tuple(r) for r in df.select(c, X.rate_per_population(c, "p")).collect()]
    assert got[0] == (None, None)
    assert got[1] == (5.0, None) and got[2] == (5.0, None)
    assert got[3] == (5.0, 10.0)


def test_percent_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(1, 32), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(X.percent_rounded("a", "b")).collect()]
    assert got == [3.12, 33.33]


def test_clean_panel_drops_then_keeps_first_by_seq(spark):
    rows = [
        (5, "A", "2021-01-01", 1.0, 1.0, 100.0),
        (2, "A", "2021-01-01", None, 1.0, 100.0),  # incomplete: dropped before keep-first
        (9, "A", "2021-01-01", 3.0, 1.0, 100.0),  # later copy of the key
        (1, "B", "2021-01-01", 4.0, 2.0, 200.0),  # not allowed
        (3, None, "2021-01-01", 4.0, 2.0, 200.0),  # no entity
        (4, "A", "2021-01-02", float("nan"), 1.0, 100.0),  # NaN counts as missing
        (6, "A", "2021-01-03", -2.0, 1.0, 0.0),  # negatives and zero population are kept
    ]
    from epiframe.sources.panel import normalize_nan

    out = clean.clean_panel(normalize_nan(raw(spark, rows)), ["A"]).orderBy("date").collect()
    assert [(r.location, str(r.date), r.new_cases, r.population) for r in out] == [
        ("A", "2021-01-01", 1.0, 100.0),
        ("A", "2021-01-03", -2.0, 0.0),
    ]


def test_keep_first_treats_null_keys_as_one_key(spark):
    rows = [(3, None, None, 1.0, 1.0, 1.0), (1, None, None, 2.0, 1.0, 1.0), (2, "A", None, 3.0, 1.0, 1.0)]
    got = sorted(r.seq for r in clean.dedupe_keep_first(raw(spark, rows)).collect())
    assert got == [1, 2]
    marks = {r.seq: r.is_repeated_key for r in clean.mark_duplicates(raw(spark, rows)).collect()}
    assert marks == {1: True, 2: False, 3: True}


def _clean(spark, cases, population=100_000.0, location="A"):
    start = dt.date(2021, 1, 1)
    rows = [(location, start + dt.timedelta(days=i), c, 1.0, population) for i, c in enumerate(cases)]
    return spark.createDataFrame(rows, "location string, date date, new_cases double, people_vaccinated double, population double")


def test_incidence_is_mean_of_available_rates_over_seven_rows(spark):
    cases = [7.0, None, 14.0, 0.0, 0.0, 0.0, 0.0, 7.0]
    got = [r.incidence_7d for r in metrics.incidence_7d(_clean(spark, cases)).orderBy("date").collect()]
    assert got[0] == pytest.approx(7.0) and got[1] == pytest.approx(7.0) and got[2] == pytest.approx(10.5)
    assert got[6] == pytest.approx(21.0 / 6)
    assert got[7] == pytest.approx(21.0 / 6)  # first row left the window, second (NULL) did not count


def test_growth_factor_needs_full_weeks_and_a_base_of_ten(spark):
    cases = [1.0] * 7 + [2.0] * 7 + [3.0] * 7 + [30.0] * 7
    rows = metrics.growth_factor_7d(_clean(spark, cases)).orderBy("date").collect()
    assert all(r.week_cases is None for r in rows[:6]) and rows[6].week_cases == 7.0
    assert rows[13].prev_week_cases is None and rows[13].is_null_factor  # base 7 is below 10
    assert rows[20].prev_week_cases == 14.0 and rows[20].growth_factor_7d == pytest.approx(1.5)
    assert rows[27].growth_factor_7d == pytest.approx(10.0) and not rows[27].is_outlier_factor
    assert not any(r.is_outlier_factor is None or r.is_null_factor is None for r in rows)


def test_growth_outlier_above_ten(spark):
    cases = [2.0] * 7 + [30.0] * 7
    last = metrics.growth_factor_7d(_clean(spark, cases)).orderBy("date").collect()[-1]
    assert math.isclose(last.growth_factor_7d, 15.0) and last.is_outlier_factor


def test_side_by_side_equals_separate_metrics(spark):
    df = _clean(spark, [float(i % 5) * 3 for i in range(30)]).unionByName(_clean(spark, [4.0] * 20, location="B"))
    side = {(r.location, r.date): (r.incidence_7d, r.growth_factor_7d) for r in metrics.metrics_side_by_side(df).collect()}
    inc = {(r.country, r.date): r.incidence_7d for r in metrics.incidence_7d(df).collect()}
    gro = {(r.location, r.date): r.growth_factor_7d for r in metrics.growth_factor_7d(df).collect()}
    assert side == {k: (inc[k], gro[k]) for k in gro}


def test_names_as_list_or_frame_keep_the_same_rows(spark, data_root):
    from epiframe.plans import panel_jobs
    from epiframe.sources.panel import watch_list_names

    tables = str(data_root / "odd")
    lists = panel_jobs.watch_lists(spark, tables)
    as_frame = watch_list_names(lists)
    as_list = [r.name for r in as_frame.collect()]
    raw = panel_jobs.raw_panel(spark, tables)
    by_join = sorted(map(tuple, clean.clean_panel(raw, as_frame).collect()), key=str)
    by_list = sorted(map(tuple, clean.clean_panel(raw, as_list).collect()), key=str)
    assert by_join == by_list
