"""Reports that bring entities together: by continent, with their static figures, and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_strict, rate_per_population
from epiframe.operators import metrics
from epiframe.operators.clean import Allowed, clean_panel, drop_null_rows, filter_entities, keep_first
from epiframe.sources.panel import STATIC_COLUMNS


def continent_incidence(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per continent and date: reporting countries, their cases and people, and the 7-row incidence of the totals.

    An entity counts once a day, by its code, with its first complete report.
    Continent and population come from ``locations``; entities without either
    are left out.  Rows are added up by continent and date before the windows,
    which so hold one row a day.
    """
    complete = drop_null_rows(raw, ("new_cases", "people_vaccinated", "date", "code"))
    first = keep_first(complete, ("code", "date")).select("code", "date", "new_cases")
    known = locations.where(F.col("continent").isNotNull() & (F.col("population") > 0)).select("code", "continent", "population")
    daily = first.join(known, "code").groupBy("continent", "date").agg(
        F.count("*").alias("countries"), F.sum("new_cases").alias("new_cases"), F.sum("population").alias("population")
    )
    daily = daily.withColumn("date", parse_date_strict("date"))
    rate = rate_per_population("new_cases", "population", metrics.PER_PEOPLE)
    return daily.select("continent", "date", "countries", "new_cases", "population", metrics.rolling_mean(rate, entity="continent").alias("incidence_7d"))


def clean_panel_with_locations(raw: DataFrame, locations: DataFrame, allowed: Allowed = None) -> DataFrame:
    """The clean table with each row's code and the continent and static figures that ``locations`` has for it.

    Rows whose code is NULL or unknown stay, with NULLs.  ``population`` is
    the raw row's; that of ``locations`` is ``location_population``.
    """
    clean = clean_panel(raw, allowed, extra=("code",))
    static = [F.col(c).alias("location_population" if c == "population" else c) for c in STATIC_COLUMNS]
    joined = clean.join(locations.select("code", "continent", *static), "code", "left")
    return joined.select(*[c for c in clean.columns if c != "code"], "code", "continent", "location_population", *STATIC_COLUMNS[1:])


def comparison_countries(incidence: DataFrame, allowed: Allowed) -> DataFrame:
    """Per allowed location and other location: the dates both have an incidence for, and its correlation over them.

    NULL for a single shared date or if either incidence never changes there.
    """
    known = incidence.where(F.col("date").isNotNull() & F.col("incidence_7d").isNotNull())
    own = filter_entities(known, "country", allowed).select("date", F.col("country").alias("location"), F.col("incidence_7d").alias("x"))
    other = known.select("date", F.col("country").alias("other_location"), F.col("incidence_7d").alias("y"))
    pairs = own.join(other, "date").where(F.col("location") != F.col("other_location"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.groupBy("location", "other_location").agg(
        F.count("*").alias("shared_dates"), F.when(varies, correlation).alias("correlation")
    )
