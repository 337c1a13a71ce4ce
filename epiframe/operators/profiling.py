"""Column profiling of the raw panel: types, null counts and shares, date range,
per-entity null and calendar coverage, and a preview.

Every profile is one aggregation over the table, reshaped into one row per
column with ``inline``; a table is never scanned once per column.  Grouped
profiles aggregate per entity with a map-side combine, so an entity holding
a large share of the rows adds partial rows, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_lenient, percent_rounded

ARRIVAL_COLUMNS = ("seq", "fetched_at")


def data_columns(df: DataFrame, skip: Sequence[str] = ARRIVAL_COLUMNS) -> list[tuple[int, str, str]]:
    """(1-based position, name, type name) of every column except ``skip``, in table order."""
    fields = [f for f in df.schema.fields if f.name not in skip]
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def _null_count(name: str):
    return F.count_if(F.col(f"`{name}`").isNull())


def _stack(aggregated: DataFrame, records) -> DataFrame:
    return aggregated.select(F.inline(F.array(*records)))


def column_info(df: DataFrame, skip: Sequence[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """position, column_name, data_type and non_null_count of every data column.

    NaN is expected to have been read as NULL, so it is not counted.
    """
    cols = data_columns(df, skip)
    agg = df.agg(*[F.count(F.col(f"`{name}`")).alias(f"c{pos}") for pos, name, _ in cols])
    records = [
        F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"c{pos}").cast("bigint").alias("non_null_count"),
        )
        for pos, name, dtype in cols
    ]
    return _stack(agg, records)


def null_profile(df: DataFrame, skip: Sequence[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """position, column_name, data_type, null_count and null_pct of every data column.

    ``null_pct`` is rounded to 2 places with ties to even on the binary value,
    and is NULL on an empty table.  Empty strings are values, not nulls.
    """
    cols = data_columns(df, skip)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_null_count(name).alias(f"n{pos}") for pos, name, _ in cols],
    )
    records = [
        F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"n{pos}").cast("bigint").alias("null_count"),
            percent_rounded(F.col(f"n{pos}"), F.col("rows")).alias("null_pct"),
        )
        for pos, name, dtype in cols
    ]
    return _stack(agg, records)


def null_profile_by_group(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group and column: rows, null_count and null_pct (2 places, ties to even)."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_null_count(c).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    records = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").cast("bigint").alias("rows"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            percent_rounded(F.col(f"__n{i}"), F.col("__rows")).alias("null_pct"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(group, F.inline(F.array(*records)))


def date_range(df: DataFrame, c: str = "date") -> DataFrame:
    """min_date and max_date among the readable yyyy-MM-dd dates; unreadable text is ignored."""
    d = parse_date_lenient(c)
    return df.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def head_rows(df: DataFrame, n: int = 5, order: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order``: a per-partition top-k, then a merge of k rows each."""
    return df.orderBy(F.col(order).asc()).limit(n)


def date_coverage(df: DataFrame, group: str = "country", c: str = "date") -> DataFrame:
    """Per group: rows, distinct readable dates, first and last date, and calendar days missing.

    ``missing_days`` counts the days from first to last date that have no row,
    so a gapless daily series has 0; it is NULL when no date is readable.
    """
    d = parse_date_lenient(c)
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(d).alias("distinct_dates"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return agg.select(
        group,
        F.col("rows").cast("bigint"),
        F.col("distinct_dates").cast("bigint"),
        "first_date",
        "last_date",
        (span - F.col("distinct_dates")).cast("bigint").alias("missing_days"),
    )
