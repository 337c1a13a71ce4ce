"""Rolling per-entity metrics over the clean panel: 7-row incidence per
100,000 people and the week-over-week growth factor.

Windows count rows, not calendar days: a "week" is the row and the six rows
just before it in the entity's date order, whatever gaps lie between them.
Rows are ordered by date with a NULL date first; (location, date) is unique in
the clean table, so the order is total and the results do not depend on
storage order.

All windows of one entity share a single partitioning and sort.  After
keep-first deduplication an entity holds at most one row per calendar day, so
a window partition is bounded by the length of the calendar, not by how many
copies of its history an entity re-sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epiframe.functions.expressions import above, null_below_floor, rate_per_population, safe_ratio

WINDOW_ROWS = 7
PER_PEOPLE = 100_000.0
MIN_BASE = 10.0
MAX_FACTOR = 10.0

INCIDENCE_COLUMNS = ("date", "country", "incidence_7d")
GROWTH_EXTRA = ("week_cases", "prev_week_cases", "growth_factor_7d", "is_null_factor", "is_outlier_factor")


def series_window(entity: str = "location", order: str = "date") -> WindowSpec:
    """Per-entity window in date order, a NULL date first."""
    return Window.partitionBy(entity).orderBy(F.col(order).asc_nulls_first())


def rolling_mean(c: str | Column, entity: str = "location", order: str = "date", rows: int = WINDOW_ROWS) -> Column:
    """Mean of the non-NULL values of this row and up to ``rows - 1`` rows before it.

    NULL rows take a slot but are not averaged; NULL when every value is NULL.
    """
    w = series_window(entity, order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(c).over(w)


def rolling_sum(c: str | Column, entity: str = "location", order: str = "date", rows: int = WINDOW_ROWS) -> Column:
    """Sum of this row and the ``rows - 1`` rows before it; NULL unless all ``rows`` values exist."""
    c = F.col(c) if isinstance(c, str) else c
    w = series_window(entity, order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.count(c).over(w) >= rows, F.sum(c).over(w))


def group_lag(c: str | Column, offset: int = WINDOW_ROWS, entity: str = "location", order: str = "date") -> Column:
    """The value ``offset`` rows earlier in the same entity; NULL when there is none."""
    return F.lag(c, offset).over(series_window(entity, order))


def with_daily_rate(clean: DataFrame, per: float = PER_PEOPLE) -> DataFrame:
    """Clean rows with ``rate`` = new_cases / population x per (NULL for a NULL or zero population)."""
    return clean.withColumn("rate", rate_per_population("new_cases", "population", per))


def daily_incidence_rate(clean: DataFrame, per: float = PER_PEOPLE) -> DataFrame:
    """location, date and the daily rate per ``per`` people of every clean row; negative cases give negative rates."""
    return clean.select("location", "date", rate_per_population("new_cases", "population", per).alias("rate"))


def incidence_7d(clean: DataFrame, per: float = PER_PEOPLE, rows: int = WINDOW_ROWS) -> DataFrame:
    """One row per clean row: date, country and the rolling mean of the daily rate.

    An entity's first row has its own rate; the daily rate itself is not output.
    """
    rate = rate_per_population("new_cases", "population", per)
    return clean.select(
        "date",
        F.col("location").alias("country"),
        rolling_mean(rate, rows=rows).alias("incidence_7d"),
    )


def growth_factor_7d(
    clean: DataFrame,
    rows: int = WINDOW_ROWS,
    min_base: float = MIN_BASE,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Clean rows plus the weekly growth factor and its flags.

    ``week_cases`` sums the last ``rows`` rows (NULL until an entity's
    ``rows``-th row); ``prev_week_cases`` is the ``week_cases`` of the row
    ``rows`` places earlier, NULL when below ``min_base`` (``min_base`` itself
    is kept); the factor is their ratio, so the first one falls on an entity's
    ``2 x rows``-th row.  Flags are never NULL.
    """
    with_week = clean.withColumn("week_cases", rolling_sum("new_cases", rows=rows))
    with_prev = with_week.withColumn(
        "prev_week_cases", null_below_floor(group_lag("week_cases", rows), min_base)
    )
    factor = safe_ratio("week_cases", "prev_week_cases")
    return with_prev.withColumn("growth_factor_7d", factor).withColumns(
        {
            "is_null_factor": F.col("growth_factor_7d").isNull(),
            "is_outlier_factor": above("growth_factor_7d", max_factor),
        }
    )


def metrics_side_by_side(clean: DataFrame, per: float = PER_PEOPLE, rows: int = WINDOW_ROWS) -> DataFrame:
    """Incidence and growth of every clean row in one row.

    Both metrics are windows over the same partitioning and order, so they are
    computed in one pass over one sort rather than joined back together.
    """
    rate = rate_per_population("new_cases", "population", per)
    growth = growth_factor_7d(clean, rows=rows)
    return growth.select(
        "location",
        "date",
        rolling_mean(rate, rows=rows).alias("incidence_7d"),
        "week_cases",
        "growth_factor_7d",
        "is_outlier_factor",
    )


def all_metrics(clean: DataFrame) -> DataFrame:
    """The columns of ``growth_factor_7d`` and the row's ``incidence_7d``, in one window pass."""
    rate = rate_per_population("new_cases", "population", PER_PEOPLE)
    return growth_factor_7d(clean).withColumn("incidence_7d", rolling_mean(rate))
