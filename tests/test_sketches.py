"""Approximate summaries against exact answers computed directly from the tables."""

from __future__ import annotations

import math

import pytest
from compare import run_sql

from epiframe.plans import panel_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_values_within_the_rank_bound(spark, data_root, scale):
    tables = str(data_root / scale)
    values: dict[str, list[float]] = {}
    for r in panel_jobs.incidence_all_locations(spark, tables).where("incidence_7d IS NOT NULL").collect():
        values.setdefault(r.country, []).append(r.incidence_7d)
    got = {r.country: r for r in panel_jobs.approx_incidence_quantiles(spark, tables).collect()}
    assert got.keys() == values.keys()
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country].rows == n
        for f, q in ((0.5, got[country].p50), (0.9, got[country].p90)):
            target = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (country, f)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_dates_within_five_percent(spark, data_root, scale):
    tables = str(data_root / scale)
    exact = run_sql(tables, "SELECT country, count(*) AS rows, count(DISTINCT date) AS d FROM country_days WHERE date IS NOT NULL GROUP BY country")
    want = {r.country if isinstance(r.country, str) else None: (r.rows, r.d) for r in exact.itertuples()}
    got = {r.country: r for r in panel_jobs.approx_distinct_dates(spark, tables).collect()}
    assert got.keys() == want.keys()
    close = 0
    for c, (rows, d) in want.items():
        assert got[c].rows == rows and got[c].distinct_dates <= rows
        close += abs(got[c].distinct_dates - d) <= 0.05 * d
    assert close >= 0.95 * len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_countries_by_share(spark, data_root, scale):
    tables = str(data_root / scale)
    exact = run_sql(tables, "SELECT country, count(*) AS n FROM country_days WHERE country IS NOT NULL GROUP BY country")
    total = int(exact.n.sum())
    counts = dict(zip(exact.country, exact.n))
    got = {r.country: r.est_rows for r in panel_jobs.approx_heavy_countries(spark, tables).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * total
