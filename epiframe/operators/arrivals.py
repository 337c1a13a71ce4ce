"""How raw reports arrive: late rows, rows out of date order, repeated keys and
calendar gaps in the clean series.

Raw rows are grouped by entity with map-side combines.  Where a result
depends on arrival order inside one entity (a running maximum over earlier
rows), the entity's rows are cut into fixed ``seq`` ranges first, so an
entity that holds a large share of the table is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import parse_date_lenient, utc_day

LAG_DAYS = 7
# Width of the seq ranges that split one entity's arrivals across tasks.
SEQ_BUCKET = 1 << 20


def late_arrivals(raw: DataFrame, lag_days: int = LAG_DAYS, group: str = "country") -> DataFrame:
    """Per entity: rows with a readable date, rows landing more than ``lag_days`` after it, and the largest lag.

    The lag is counted from the date to the UTC calendar day of ``fetched_at``;
    rows dated after their fetch day have a negative lag.
    """
    d = parse_date_lenient("date")
    dated = raw.select(group, F.datediff(utc_day("fetched_at"), d).alias("lag")).where(F.col("lag").isNotNull())
    return dated.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag") > F.lit(lag_days)).cast("bigint").alias("late_rows"),
        F.max("lag").cast("bigint").alias("max_lag_days"),
    )


def _prefix_max_before(df: DataFrame, group: str, order: str, value: str, bucket_width: int) -> DataFrame:
    """``df`` with ``__before``: the largest ``value`` among earlier rows (by ``order``) of the same group.

    Rows are cut into ``order`` ranges of ``bucket_width``.  Inside a range a
    window gives the running maximum; across ranges a small per-range
    aggregate gives the maximum of all earlier ranges, joined back by
    (group, range).  No task holds more than one range of one group.
    """
    bucketed = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    inside = Window.partitionBy(group, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = bucketed.withColumn("__local", F.max(value).over(inside))
    per_bucket = bucketed.groupBy(group, "__bucket").agg(F.max(value).alias("__bucket_max"))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(group, "__bucket", F.max("__bucket_max").over(earlier).alias("__prior"))
    joined = with_local.join(prefix, [group, "__bucket"], "inner")
    return joined.withColumn("__before", F.greatest("__local", "__prior")).drop("__bucket", "__local", "__prior")


def out_of_order_arrivals(raw: DataFrame, group: str = "country", bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Per entity: rows with a readable date, and rows that arrived after a row with a later date."""
    rows = raw.select(group, "seq", parse_date_lenient("date").alias("d")).where(
        F.col(group).isNotNull() & F.col("d").isNotNull()
    )
    flagged = _prefix_max_before(rows, group, "seq", "d", bucket_width)
    return flagged.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.coalesce(F.col("d") < F.col("__before"), F.lit(False))).cast("bigint").alias("out_of_order_rows"),
    )


def series_gaps(clean: DataFrame, entity: str = "location") -> DataFrame:
    """Calendar gaps between consecutive dated rows of each clean series.

    A clean series holds at most one row per day, so each entity's window is
    bounded by the length of the calendar.
    """
    dated = clean.select(entity, "date").where(F.col("date").isNotNull())
    w = Window.partitionBy(entity).orderBy("date")
    with_prev = dated.withColumn("__prev", F.lag("date").over(w))
    gaps = with_prev.where(F.datediff("date", "__prev") > 1)
    return gaps.select(
        entity,
        F.date_add("__prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "__prev") - 1).cast("int").alias("missing_days"),
    )
