"""Reading tables, bounded samples for fitting, and written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import shared_dir


#: Partitions of a bounded sample that many short jobs go over; each job's results on the driver grow with them.
SAMPLE_PARTS = 8


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row by its key's text: crc32 modulo ``folds`` (0 for a null key)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their key; all rows if there are fewer."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(hash_share(key) < size / total)


def hash_share(key: str) -> Column:
    """A number from 0 to 1 made from the row's key, in steps of a millionth of a millionth, so that tiny shares still select rows."""
    coarse, fine = (F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(1_000_000)) for salt in ("sample", "finer"))
    return (coarse + fine / 1_000_000) / 1_000_000


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send Python at most so many rows at once, for tables whose rows hold megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder of the shared storage and read back.

    This cuts the lineage: a lost executor costs only its running tasks.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int) -> DataFrame:
    """A written table, marked for broadcast only if it has at most ``most_rows`` rows; else the planner chooses."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
