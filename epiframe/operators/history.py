"""What earlier runs would have reported, and what a later choice of reports would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import null_below_floor, parse_date_strict, rate_per_population, safe_ratio, utc_day
from epiframe.operators import metrics
from epiframe.operators.clean import KEYS, drop_null_rows

#: Rows that the metrics of one row can depend on: its own week and the week before.
REACH = 2 * metrics.WINDOW_ROWS


def _month(day: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def monthly_reports(raw: DataFrame) -> DataFrame:
    """Each month's report as a run on its last day would have made it, from the rows fetched by then.

    The runs go from the month of the earliest fetch to that of the latest
    (UTC).  Per run and location: the metrics of its latest clean row dated on
    or before the run's day.

    All runs are evaluated in one plan.  A (country, date) pair keeps, for
    each month in which reports of it came in, the one that arrived first.  It
    is copied only to runs whose answer it can change: from the month it is
    known until the ``REACH`` dates after it are known too.
    """
    fetched = _month(utc_day("fetched_at"))
    first_run, last_run = raw.agg(F.min(fetched), F.max(fetched)).first()
    if last_run is None:
        first_run, last_run = 0, -1
    complete = drop_null_rows(raw).where(F.col("country").isNotNull())
    report = F.struct("seq", "new_cases", "people_vaccinated", "population")
    monthly = complete.groupBy(*KEYS, fetched.alias("month")).agg(F.min(report).alias("first"))
    known = monthly.groupBy(*KEYS).agg(F.collect_list(F.struct("first", "month")).alias("reports"), F.min("month").alias("since"))
    known = known.select(F.col("country").alias("location"), parse_date_strict("date").alias("date"), "reports", "since")
    known = known.withColumn("since", F.greatest("since", _month(F.col("date")))).where(F.col("since") <= last_run)

    following = metrics.series_window().rowsBetween(1, REACH)
    until = F.when(F.count("since").over(following) == REACH, F.max("since").over(following)).otherwise(F.lit(last_run + 1))
    used = known.withColumn("until", until).where(F.col("since") < F.col("until"))
    used = used.withColumn("run", F.explode(F.sequence(F.col("since"), F.col("until") - 1)))
    kept = F.array_min(F.filter("reports", lambda r: r["month"] <= F.col("run")))["first"]
    seen = used.select(F.struct("location", "run").alias("location"), "date", kept.alias("kept"))
    both = metrics.metrics_side_by_side(seen.select("location", "date", "kept.new_cases", "kept.people_vaccinated", "kept.population"))
    newest = Window.partitionBy("location").orderBy(F.col("date").desc())
    latest = both.where(F.col("date").isNotNull()).withColumn("__n", F.row_number().over(newest)).where(F.col("__n") == 1)
    run = F.col("location.run")
    run_date = F.last_day(F.make_date(F.floor(run / 12).cast("int"), run % 12 + 1, F.lit(1)))
    return latest.select(run_date.alias("run_date"), "location.location", "date", "incidence_7d", "growth_factor_7d", "is_outlier_factor")


def revision_impact(raw: DataFrame) -> DataFrame:
    """Both metrics of every clean row if its first report is kept, and if its latest one is.

    One aggregate finds both reports of each (country, date) pair and counts
    all; both series then go through the same windows in one pass.
    """
    complete = drop_null_rows(raw).where(F.col("country").isNotNull())
    report = F.struct("seq", "new_cases", "population")
    pairs = complete.groupBy(*KEYS).agg(F.count("*").alias("reports"), F.min(report).alias("first"), F.max(report).alias("latest"))
    rows = pairs.select(F.col("country").alias("location"), parse_date_strict("date").alias("date"), "reports", "first", "latest")
    kinds = ("first", "latest")
    rows = rows.withColumns({f"{k}_week": metrics.rolling_sum(F.col(f"{k}.new_cases")) for k in kinds})
    incidence = {k: metrics.rolling_mean(rate_per_population(f"{k}.new_cases", f"{k}.population", metrics.PER_PEOPLE)) for k in kinds}
    growth = {k: safe_ratio(f"{k}_week", null_below_floor(metrics.group_lag(f"{k}_week"), metrics.MIN_BASE)) for k in kinds}
    return rows.select(
        "location", "date", "reports",
        *[F.col(f"{k}.new_cases").alias(f"{k}_cases") for k in kinds],
        *[incidence[k].alias(f"{k}_incidence") for k in kinds],
        *[growth[k].alias(f"{k}_growth") for k in kinds],
    )
