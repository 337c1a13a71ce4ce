"""Approximate summaries: quantiles, distinct counts and heavy entities.

Each is a grouped aggregate whose per-group state is a fixed-size sketch
(``percentile_approx`` keeps a bounded summary, ``approx_count_distinct`` a
HyperLogLog++ register array), merged map-side before the shuffle, so cost
stays linear in rows and a hot entity never needs its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy; the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_quantiles(df: DataFrame, group: str, value: str, fractions=(0.5, 0.9), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group with a non-NULL value: exact row count and one approximate quantile per fraction."""
    valued = df.where(F.col(value).isNotNull())
    agg = valued.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(value, list(fractions), accuracy).alias("__q"),
    )
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return agg.select(group, "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: rows with a non-NULL value and an estimate of its distinct values, never above the rows."""
    valued = df.where(F.col(value).isNotNull())
    agg = valued.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(value, rsd).alias("__est"),
    )
    return agg.select(group, "rows", F.least(F.col("__est"), F.col("rows")).cast("bigint").alias(f"distinct_{value}s"))


def heavy_groups(df: DataFrame, group: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Groups holding at least ``share`` of the rows with a non-NULL group, with their row counts.

    Counts are exact: a grouped count combines map-side into one partial row
    per group and partition, which is as cheap as a sketch and has no error.
    The total is one scalar.
    """
    named = df.where(F.col(group).isNotNull())
    counts = named.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("est_rows"))
    total = named.count()
    return counts.where(F.col("est_rows") >= F.lit(share * total))
