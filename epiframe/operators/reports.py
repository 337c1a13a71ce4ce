"""Reports over the rolling metrics: one day's values, each entity's latest and
peak values, a top-k, per-day ranks, outliers and watch-list views.

Windows only look backwards, so when a report needs values up to a day, rows
dated after it are dropped before the windows are computed (a NULL date sorts
first and is kept).  That prunes work without changing any reported value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators import metrics

TOP_K = 10


def _as_date(day: str | Column | None) -> Column:
    if day is None:
        return F.current_date()
    return F.to_date(F.lit(day)) if isinstance(day, str) else day


def up_to(clean: DataFrame, day: str | Column | None) -> DataFrame:
    """Clean rows dated on or before ``day`` plus undated rows: all a backward window up to ``day`` needs."""
    return clean.where(F.col("date").isNull() | (F.col("date") <= _as_date(day)))


def metrics_on_date(clean: DataFrame, day: str | Column) -> DataFrame:
    """Per entity with a clean row dated ``day``: that row's incidence and growth factor."""
    both = metrics.metrics_side_by_side(up_to(clean, day))
    return both.where(F.col("date") == _as_date(day)).select("location", "incidence_7d", "growth_factor_7d")


def latest_metrics(clean: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Per entity, its metrics on its latest date not after ``as_of``; undated rows never qualify.

    The pick is a rank over the same per-entity partitioning the metric windows
    use, so it adds no shuffle.
    """
    both = metrics.metrics_side_by_side(up_to(clean, as_of)).where(F.col("date").isNotNull())
    newest = Window.partitionBy("location").orderBy(F.col("date").desc())
    ranked = both.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") == 1)
    return ranked.select("location", "date", "incidence_7d", "growth_factor_7d", "is_outlier_factor")


def top_incidence(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` entities with the highest latest incidence, ranked 1 to ``k``.

    Ties on incidence go to the smaller name in binary text order.  The limit
    is a per-partition top-k merged on one task, so only ``k`` rows per
    partition move.
    """
    order = [F.col("incidence_7d").desc(), F.col("location").asc()]
    top = latest.where(F.col("incidence_7d").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "location", "date", "incidence_7d")


def peak_incidence(incidence: DataFrame) -> DataFrame:
    """Per country: the largest incidence, the earliest date it was reached, and the metric row count.

    One grouped maximum of (incidence, -day) picks both: NULL incidence sorts
    lowest, and among equal values the earliest date wins while a NULL date
    loses to any dated row.
    """
    key = F.struct(
        F.col("incidence_7d").alias("v"),
        (-F.unix_date("date")).alias("neg_day"),
    )
    agg = incidence.groupBy("country").agg(F.max(key).alias("__peak"), F.count(F.lit(1)).alias("rows"))
    peak = F.col("__peak.v")
    day = F.when(peak.isNotNull() & F.col("__peak.neg_day").isNotNull(), F.date_from_unix_date(-F.col("__peak.neg_day")))
    return agg.select(
        "country",
        peak.alias("peak_incidence"),
        day.alias("peak_date"),
        F.col("rows").cast("bigint"),
    )


def incidence_rank_by_date(incidence: DataFrame, per_cell: float = 1.0) -> DataFrame:
    """Per date: each country's rank by incidence (ties share a rank, the next skips) and how many were ranked.

    Equal values of a date are counted first.  The counts are ranked in cells
    of values ``per_cell`` apart on a logarithmic scale: a value's rank is what
    the cells above hold, plus the higher values of its own cell.  So a task
    ranks a cell, never a whole date, and only cells are added up by date.
    """
    ranked = incidence.where(F.col("date").isNotNull() & F.col("incidence_7d").isNotNull())
    size = F.log1p(F.abs("incidence_7d"))
    cell = F.floor(F.signum("incidence_7d") * size * 8 / per_cell)
    values = ranked.groupBy("date", "incidence_7d").agg(F.count("*").alias("n")).withColumn("cell", cell)
    higher = lambda *keys, order: F.coalesce(
        F.sum("n").over(Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    cells = values.groupBy("date", "cell").agg(F.sum("n").alias("n"))
    cells = cells.select("date", "cell", higher("date", order="cell").alias("above"), F.sum("n").over(Window.partitionBy("date")).alias("n_locations"))
    places = values.withColumn("inside", higher("date", "cell", order="incidence_7d")).join(cells, ["date", "cell"])
    places = places.select("date", "incidence_7d", (F.col("above") + F.col("inside") + 1).cast("int").alias("rank"), "n_locations")
    return ranked.join(places, ["date", "incidence_7d"]).select("date", "country", "incidence_7d", "rank", "n_locations")


def growth_outliers(growth: DataFrame) -> DataFrame:
    """Growth rows whose factor is above the outlier limit, all columns unchanged."""
    return growth.where(F.col("is_outlier_factor"))


def watch_list_incidence(clean_listed: DataFrame, list_pairs: DataFrame) -> DataFrame:
    """Incidence of the entities of every watch list at once.

    ``clean_listed`` is the clean table of the entities named in any list;
    ``list_pairs`` holds distinct (list_name, country) pairs.  An entity's
    windows involve only its own rows, so its incidence is computed once and
    then joined to every list that names it.
    """
    incidence = metrics.incidence_7d(clean_listed)
    return incidence.join(list_pairs, "country", "inner").select("list_name", "date", "country", "incidence_7d")


def growth_periods(clean: DataFrame) -> DataFrame:
    """The unbroken runs of rows with a growth factor above 1: first and last date, rows, cases and peak incidence.

    A run is numbered by how many rows without growth its location has before
    it; calendar gaps don't end it.
    """
    both = metrics.all_metrics(clean)
    grows = F.coalesce(F.col("growth_factor_7d") > 1, F.lit(False))
    numbered = both.withColumn("__period", F.count_if(~grows).over(metrics.series_window()))
    periods = numbered.where(grows).groupBy("location", "__period").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days_reported"),
        F.sum("new_cases").alias("new_cases"), F.max("incidence_7d").alias("peak_incidence_7d"),
    )
    return periods.drop("__period")
