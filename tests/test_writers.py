"""Jobs that write: the CSV export reads back exactly, reports replace earlier output."""

from __future__ import annotations

import math

from compare import spark_rows

from epiframe.plans import panel_jobs, report_jobs
from epiframe.sources import csv_sink


def test_csv_export_reads_back_the_clean_table(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    out = str(tmp_path / "export")
    text = {(r.location, r.date): r for r in report_jobs.csv_sink(spark, tables, out_dir=out).collect()}
    clean = panel_jobs.clean_panel(spark, tables).collect()
    assert len(text) == len(clean)
    for r in clean:
        t = text[(r.location, r.date.isoformat() if r.date else None)]
        for c in ("new_cases", "people_vaccinated", "population"):
            v, s = getattr(r, c), getattr(t, c)
            assert (v is None and s is None) or float(s) == v or (math.isnan(v) and math.isnan(float(s)))
    # A second export replaces the first instead of adding to it.
    again = report_jobs.csv_sink(spark, tables, out_dir=out)
    assert again.count() == len(clean)


def test_csv_quotes_commas_and_quotes(spark, tmp_path):
    # Made-up entity names with the characters that need quoting.
    rows = [('Land, "North"', "2021-01-01", 1.5e7, None, -0.0), ("Plain", None, 0.1, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "location string, date string, new_cases double, people_vaccinated double, population double")
    out = str(tmp_path / "quoted")
    csv_sink.write_csv(df, out)
    back = sorted(tuple(r) for r in csv_sink.read_csv_text(spark, out, df.columns).collect())
    assert back[0][0] == 'Land, "North"' and float(back[0][2]) == 1.5e7 and back[0][3] is None
    assert back[1] == ("Plain", None, "0.1", "2.0", "3.0")


def test_report_bundle_rewrites_and_reads_back(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    root = str(tmp_path / "report")
    first = spark_rows(report_jobs.report_bundle(spark, tables, out_root=root))
    second = spark_rows(report_jobs.report_bundle(spark, tables, out_root=root))
    assert first == second
    assert spark.read.parquet(f"{root}/clean").count() == panel_jobs.clean_panel(spark, tables).count()


def test_full_run_matches_jobs_run_alone(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    out = {r.item: r for r in report_jobs.full_report_run(spark, tables, out_root=str(tmp_path / "run")).collect()}
    assert out["clean"].rows == panel_jobs.clean_panel(spark, tables).count()
    assert out["check_input"].passed == panel_jobs.input_verdict(spark, tables).first().passed
    assert out["check_clean"].passed == panel_jobs.check_clean(spark, tables).first().passed
    assert out["check_incidence"].passed == panel_jobs.check_incidence(spark, tables).first().passed
    assert out["check_growth"].passed == panel_jobs.check_growth(spark, tables).first().passed
    assert {r.kind for r in out.values()} == {"table", "check"}
