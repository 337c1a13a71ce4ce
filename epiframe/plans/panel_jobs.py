"""Jobs over a folder of panel tables: each takes a session and the folder
that holds ``country_days.parquet`` and ``watch_lists.parquet`` and returns
a lazy DataFrame.

These are the entry points a scheduler or notebook calls.  The allowed
entities default to the ``pair_default`` watch list; ``allowed=None`` keeps
every entity that has a name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import arrivals, history, metrics, profiling, quality, regions, reports, sketches
from epiframe.operators import clean as clean_ops
from epiframe.sources.panel import (
    DEFAULT_WATCH_LIST,
    FIGURE_COLUMNS,
    normalize_nan,
    read_raw_panel,
    read_watch_lists,
    table_path,
    watch_list_names,
)

DEFAULT_DAY = "2021-07-01"
# Columns that identify a raw row: arrival order, fetch time and the key.
ROW_ID_COLUMNS = ("seq", "fetched_at", "country", "date")


class _Default:
    """Marker for "use the default watch list"."""


DEFAULT = _Default()


def raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_panel(spark, table_path(tables_dir, "country_days"))


def watch_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_watch_lists(spark, table_path(tables_dir, "watch_lists"))


def resolve_allowed(spark: SparkSession, tables_dir: str, allowed) -> list[str] | DataFrame | None:
    """The allowed entities: the default watch list, a given list, or ``None`` for all."""
    if isinstance(allowed, _Default):
        return watch_list_names(watch_lists(spark, tables_dir), DEFAULT_WATCH_LIST)
    if allowed is None or isinstance(allowed, DataFrame):
        return allowed
    return list(allowed)


def clean_panel(spark: SparkSession, tables_dir: str, allowed: Iterable[str] | None | _Default = DEFAULT) -> DataFrame:
    """The clean five-column table of the allowed entities."""
    return clean_ops.clean_panel(raw_panel(spark, tables_dir), resolve_allowed(spark, tables_dir, allowed))


def clean_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of every entity that has a name."""
    return clean_panel(spark, tables_dir, allowed=None)


def incidence_7d(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return metrics.incidence_7d(clean_panel(spark, tables_dir, allowed))


def growth_factor_7d(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return metrics.growth_factor_7d(clean_panel(spark, tables_dir, allowed))


def daily_incidence_rate(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return metrics.daily_incidence_rate(clean_panel(spark, tables_dir, allowed))


def incidence_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.incidence_7d(clean_all_locations(spark, tables_dir))


def growth_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.growth_factor_7d(clean_all_locations(spark, tables_dir))


def metrics_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.metrics_side_by_side(clean_all_locations(spark, tables_dir))


# --- input rules over the whole raw panel ------------------------------------


def check_input(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The five input rules over every raw row, one summary row per rule."""
    return quality.check_input(raw_panel(spark, tables_dir), as_of)


def input_verdict(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Overall verdict of the input rules: passed, total_rules and the failed rule names."""
    return quality.input_verdict(check_input(spark, tables_dir, as_of))


def rule_no_future_dates(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return quality.rule_no_future_dates(raw_panel(spark, tables_dir), as_of)


def rule_keys_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_keys_not_null(raw_panel(spark, tables_dir))


def rule_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_unique_key(raw_panel(spark, tables_dir))


def rule_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_positive(raw_panel(spark, tables_dir))


def rule_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_non_negative(raw_panel(spark, tables_dir))


def quarantine_input_rows(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return quality.quarantine_input_rows(raw_panel(spark, tables_dir), as_of)


def rule_counts_by_location(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return quality.rule_counts_by_location(raw_panel(spark, tables_dir), as_of)


# --- rules and checks over the clean table and metrics -------------------------


def check_clean(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    names = resolve_allowed(spark, tables_dir, allowed)
    clean = clean_ops.clean_panel(raw_panel(spark, tables_dir), names)
    return quality.check_clean(clean, names)


def rule_no_nulls(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.rule_no_nulls(clean_panel(spark, tables_dir, allowed))


def rule_no_duplicate_rows(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.rule_no_duplicate_rows(clean_panel(spark, tables_dir, allowed))


def rule_allowed_values(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    names = resolve_allowed(spark, tables_dir, allowed)
    clean = clean_ops.clean_panel(raw_panel(spark, tables_dir), names)
    return quality.rule_allowed_values(clean, names)


def check_incidence(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.check_incidence(incidence_7d(spark, tables_dir, allowed))


def incidence_examples(spark: SparkSession, tables_dir: str, allowed=DEFAULT, n: int = 5) -> DataFrame:
    """Up to ``n`` out-of-range incidence rows, first by country then date."""
    return quality.incidence_examples(incidence_7d(spark, tables_dir, allowed), n)


def rule_in_range(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.rule_in_range(incidence_7d(spark, tables_dir, allowed))


def check_growth(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.check_growth(growth_factor_7d(spark, tables_dir, allowed))


def rule_no_outliers(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    return quality.rule_no_outliers(growth_factor_7d(spark, tables_dir, allowed))


# --- profiling ----------------------------------------------------------------


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_info(raw_panel(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null count and null share of every data column of the raw panel."""
    return profiling.null_profile(raw_panel(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(raw_panel(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profiling.head_rows(raw_panel(spark, tables_dir).select(*ROW_ID_COLUMNS), n)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.distinct_values(raw_panel(spark, tables_dir), "country")


def values_outside_domain(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    names = resolve_allowed(spark, tables_dir, allowed)
    return clean_ops.values_outside_domain(raw_panel(spark, tables_dir), "country", names)


def null_profile_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile_by_group(raw_panel(spark, tables_dir), "country", FIGURE_COLUMNS)


def date_coverage_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_coverage(raw_panel(spark, tables_dir), "country")


# --- keys and arrivals -----------------------------------------------------------


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-arrived raw row of every (country, date) pair: its seq, fetch time and key."""
    return clean_ops.dedupe_keep_first(raw_panel(spark, tables_dir).select(*ROW_ID_COLUMNS))


def mark_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.mark_duplicates(raw_panel(spark, tables_dir)).select("seq", "is_repeated_key")


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys; rows are compared as stored, so NaN equals NaN but not NULL."""
    stored = spark.read.parquet(table_path(tables_dir, "country_days"))
    return clean_ops.duplicate_key_groups(stored)


def late_arrivals_by_location(spark: SparkSession, tables_dir: str, lag_days: int = arrivals.LAG_DAYS) -> DataFrame:
    return arrivals.late_arrivals(raw_panel(spark, tables_dir), lag_days)


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.out_of_order_arrivals(raw_panel(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.series_gaps(clean_all_locations(spark, tables_dir))


# --- approximate summaries -------------------------------------------------------


def approx_incidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_quantiles(incidence_all_locations(spark, tables_dir), "country", "incidence_7d")


def approx_distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct(raw_panel(spark, tables_dir), "country", "date")


def approx_heavy_countries(spark: SparkSession, tables_dir: str, share: float = sketches.HEAVY_SHARE) -> DataFrame:
    return sketches.heavy_groups(raw_panel(spark, tables_dir), "country", share)


# --- metric reports ------------------------------------------------------------------


def metrics_on_date(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, allowed=DEFAULT) -> DataFrame:
    return reports.metrics_on_date(clean_panel(spark, tables_dir, allowed), day)


def latest_metrics_per_location(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return reports.latest_metrics(clean_all_locations(spark, tables_dir), as_of)


def peak_incidence_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_incidence(incidence_all_locations(spark, tables_dir))


def top_incidence_locations(spark: SparkSession, tables_dir: str, k: int = reports.TOP_K, as_of: str | None = None) -> DataFrame:
    return reports.top_incidence(latest_metrics_per_location(spark, tables_dir, as_of), k)


def incidence_rank_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.incidence_rank_by_date(incidence_all_locations(spark, tables_dir))


def growth_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.growth_outliers(growth_all_locations(spark, tables_dir))


def watch_list_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidence for every named watch list, one row per list and metric row."""
    lists = watch_lists(spark, tables_dir)
    pairs = lists.select("list_name", "country").where(F.col("country").isNotNull()).distinct()
    listed = lists.select("country")
    clean = clean_ops.clean_panel(raw_panel(spark, tables_dir), listed)
    return reports.watch_list_incidence(clean, pairs)


# --- across runs, continents and countries ---------------------------------------


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_nan(spark.read.parquet(table_path(tables_dir, "locations")))


def monthly_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run at each past month end would have reported for every country."""
    return history.monthly_reports(raw_panel(spark, tables_dir))


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics of every country with the first and with the latest report of each day."""
    return history.revision_impact(raw_panel(spark, tables_dir))


def continent_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-row incidence of whole continents, from the totals of their reporting countries."""
    return regions.continent_incidence(raw_panel(spark, tables_dir), locations(spark, tables_dir))


def clean_panel_locations_join(spark: SparkSession, tables_dir: str, allowed=None) -> DataFrame:
    """The clean table with continent and static figures from the locations table."""
    names = resolve_allowed(spark, tables_dir, allowed)
    return regions.clean_panel_with_locations(raw_panel(spark, tables_dir), locations(spark, tables_dir), names)


def comparison_countries(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    """How closely every other country's incidence moves with that of each allowed one."""
    return regions.comparison_countries(incidence_all_locations(spark, tables_dir), resolve_allowed(spark, tables_dir, allowed))


def growth_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken periods of growing weekly cases of every country."""
    return reports.growth_periods(clean_all_locations(spark, tables_dir))


def clean_step_audit(spark: SparkSession, tables_dir: str, allowed=DEFAULT) -> DataFrame:
    """For every raw row, whether cleaning kept it or which step removed it."""
    return clean_ops.clean_step_audit(raw_panel(spark, tables_dir), resolve_allowed(spark, tables_dir, allowed))
