"""The Spark reader of landed CSV lines against a line-by-line Python reading."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from feed_reference import read_lines

from epiframe.plans import feed_jobs
from epiframe.sources import csv_feed


def _same_figures(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    for k in a:
        x, y = a[k], b[k]
        if x is None or y is None:
            if x is not y:
                return False
        elif not (x == y or (math.isnan(x) and math.isnan(y))):
            return False
    return True


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_python_reading(spark, data_root, scale):
    tables = str(data_root / scale)
    pdf = pd.read_parquet(f"{tables}/feed_lines.parquet").sort_values(["file_name", "line_no"])
    accepted, quarantined, normalized = read_lines(
        list(pdf[["file_name", "line_no", "line"]].itertuples(index=False, name=None))
    )
    got = {
        (r.file_name, r.line_no): (r.location, r.date, r.code, r.continent, dict(r.figures))
        for r in feed_jobs.ingest_csv_files(spark, tables).collect()
    }
    want = {(f, n): (a, b, c, e, fig) for f, n, a, b, c, e, fig in accepted}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][:4] == w[:4], k
        assert _same_figures(got[k][4], w[4]), k

    got_q = sorted(tuple(r) for r in feed_jobs.feed_quarantine(spark, tables).collect())
    assert got_q == sorted(quarantined)
    assert not (set(got) & {(f, n) for f, n, _, _ in got_q})

    got_n = sorted((tuple(r) for r in feed_jobs.normalize_missing(spark, tables).collect()), key=str)
    assert got_n == sorted(normalized, key=str)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )


def test_quoting_missing_tokens_and_reasons(spark):
    # Made-up landed file: header with a byte-order mark and extra column,
    # quoted commas and quotes, missing tokens, a cut line, bad date and number.
    rows = [
        ("a.csv", 1, "﻿date,country,new_cases,source_note\r"),
        ("a.csv", 2, '2021-01-01,"Land, ""North""",12,"note, with comma"'),
        ("a.csv", 3, "2021-01-02,Land,NA,x\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "2021-01-03,Land"),
        ("a.csv", 6, "2021-02-31,Land,1,x"),
        ("a.csv", 7, "2021-01-04,Land,1e3,x"),
        ("a.csv", 8, "2021-01-05,Land,12a,x"),
        ("a.csv", 9, "null,Null, NA,x"),
    ]
    lines = _lines(spark, rows)
    got = {r.line_no: r for r in csv_feed.ingest_csv_lines(lines).collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2].location == 'Land, "North"' and got[2].figures["new_cases"] == 12.0
    assert got[3].figures["new_cases"] is None and got[3].figures["population"] is None
    assert got[7].figures["new_cases"] == 1000.0
    reasons = {r.line_no: r.reason for r in csv_feed.quarantine_lines(lines).collect()}
    assert reasons == {5: "field_count", 6: "bad_date", 8: "bad_number", 9: "bad_number"}
    norm = {(r.line_no, r.column_name): r.value for r in csv_feed.normalize_missing_fields(lines).collect()}
    assert norm[(9, "date")] is None and norm[(9, "country")] == "Null" and norm[(9, "new_cases")] == " NA"
