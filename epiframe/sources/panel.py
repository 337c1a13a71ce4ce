"""Reading the raw country-by-day panel and its watch lists.

The raw panel has one row per fetched report: ``seq`` (arrival order),
``fetched_at``, the entity name ``country``, the ``date`` text, 47 daily
figures, ``code``, ``continent`` and 10 static columns per entity.  Figures are
doubles in which NaN means missing, so every double column is read with NaN
turned into NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from epiframe.functions.expressions import nan_to_null

# The 47 daily figure columns of the panel, in table order.
FIGURE_COLUMNS = [
    "total_cases", "new_cases", "new_cases_smoothed", "total_cases_per_million",
    "new_cases_per_million", "new_cases_smoothed_per_million", "total_deaths", "new_deaths",
    "new_deaths_smoothed", "total_deaths_per_million", "new_deaths_per_million",
    "new_deaths_smoothed_per_million", "excess_mortality", "excess_mortality_cumulative",
    "excess_mortality_cumulative_absolute", "excess_mortality_cumulative_per_million",
    "hosp_patients", "hosp_patients_per_million", "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million", "icu_patients", "icu_patients_per_million",
    "weekly_icu_admissions", "weekly_icu_admissions_per_million", "stringency_index",
    "reproduction_rate", "total_tests", "new_tests", "total_tests_per_thousand",
    "new_tests_per_thousand", "new_tests_smoothed", "new_tests_smoothed_per_thousand",
    "positive_rate", "tests_per_case", "total_vaccinations", "people_vaccinated",
    "people_fully_vaccinated", "total_boosters", "new_vaccinations", "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred",
    "new_vaccinations_smoothed_per_million", "new_people_vaccinated_smoothed",
    "new_people_vaccinated_smoothed_per_hundred",
]

# The 10 per-entity static columns, in table order.
STATIC_COLUMNS = [
    "population", "population_density", "median_age", "life_expectancy", "gdp_per_capita",
    "extreme_poverty", "diabetes_prevalence", "handwashing_facilities",
    "hospital_beds_per_thousand", "human_development_index",
]

TEXT_COLUMNS = ["country", "date", "code", "continent"]

# The 61 data columns of a landed report, in file order.
DATA_COLUMNS = ["country", "date", *FIGURE_COLUMNS, "code", "continent", *STATIC_COLUMNS]
NUMERIC_COLUMNS = [*FIGURE_COLUMNS, *STATIC_COLUMNS]

# Columns that only record arrival, left out of profiles and whole-row rules.
ARRIVAL_COLUMNS = ["seq", "fetched_at"]

DEFAULT_WATCH_LIST = "pair_default"


def normalize_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column; other columns are untouched."""
    exprs = [
        nan_to_null(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*exprs)


def read_raw_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw panel from Parquet, with NaN read as NULL.

    The projection is lazy, so column pruning and filters still reach the scan.
    """
    return normalize_nan(spark.read.parquet(path))


def read_watch_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def watch_list_names(watch_lists: DataFrame, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Distinct entity names of one watch list, as a one-column ``name`` DataFrame."""
    return (
        watch_lists.where(F.col("list_name") == F.lit(list_name))
        .select(F.col("country").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def names_key(allowed: Iterable[str] | DataFrame | None) -> str:
    """A short text that differs between different sets of allowed names, for naming what is stored for them."""
    if allowed is None:
        return "all"
    if not isinstance(allowed, DataFrame):
        return hashlib.sha1(repr(sorted(set(allowed))).encode()).hexdigest()
    name = F.col(allowed.columns[0])
    names = allowed.select(name.alias("name")).where(name.isNotNull()).distinct()
    sums = [F.sum(F.xxhash64("name", F.lit(i)).cast("decimal(20,0)")) for i in range(2)]
    return "-".join(str(x) for x in names.agg(F.count("*"), *sums).first())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
