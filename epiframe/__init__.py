"""epiframe: panel time-series cleaning, rolling metrics and data-quality
checks for entity-by-day tables, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
