"""Watch lists of any length filter the scan, and the entity column may have either name."""

from __future__ import annotations

import pytest
from compare import spark_rows

from epiframe.operators import clean
from epiframe.plans import panel_jobs


@pytest.mark.parametrize("literal", [200, 1])
def test_name_tables_reach_the_scan(spark, data_root, monkeypatch, capsys, literal):
    monkeypatch.setattr(clean, "LITERAL_NAMES", literal)
    tables = str(data_root / "sf0.01")
    df = panel_jobs.clean_panel(spark, tables)
    df.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "country" in line)
    assert ("In(country" in pushed) if literal == 200 else ("GreaterThanOrEqual(country" in pushed and "LessThanOrEqual(country" in pushed)
    assert spark_rows(df) == spark_rows(panel_jobs.clean_panel(spark, tables, ["Aldoria", "Brevania"]))


def test_empty_and_null_names(spark):
    rows = spark.createDataFrame([("a",), (None,)], "country string")
    assert clean.filter_entities(rows, "country", rows.where("country IS NULL")).count() == 0
    assert clean.filter_entities(rows, "country", rows).count() == 1


def test_input_that_already_has_location(spark, data_root):
    raw = panel_jobs.raw_panel(spark, str(data_root / "odd"))
    renamed = clean.rename_columns(raw, {"country": "location", "absent": "other"})
    assert "location" in renamed.columns and "other" not in renamed.columns
    assert spark_rows(clean.clean_panel(renamed, None)) == spark_rows(clean.clean_panel(raw, None))
