"""A table kept as a log of micro-batch outputs, read as the latest row per key.

Each micro-batch writes its rows under ``<root>/batch_id=<id>`` with
overwrite.  A batch that is run again after a stop, with the same id and the
same input, replaces its own folder, so replays neither lose nor duplicate
rows; folders of batches that never committed are replaced the same way when
the stream resumes.  Reading takes, per key, the row of the highest batch id,
an aggregate that combines on the map side before it shuffles.

Every ``snapshot_every`` batches the latest row of every key is also written
to ``<root>/_snapshots/upto=<id>`` (a folder that partition discovery of the
log skips).  Reads start from the newest complete snapshot and add only the
batch folders after it, which partition pruning selects, so the cost of a
read is bounded by the table plus the batches since the last snapshot, not
by the whole history of the log.  Older folders are left in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_EVERY = 20

BATCH_COLUMN = "batch_id"


def as_struct(schema: StructType | str) -> StructType:
    """A schema given as a ``StructType`` or as DDL text."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def _status(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path) if fs.exists(path) else None


def _exists(spark: SparkSession, root: str) -> bool:
    return _status(spark, root) is not None


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS or object store)."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


SNAPSHOTS = "_snapshots"


def _children(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path)]


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The batch id of the newest complete snapshot under ``root``, or None."""
    folder = f"{root.rstrip('/')}/{SNAPSHOTS}"
    ids = sorted(
        (int(name.split("=", 1)[1]) for name in _children(spark, folder) if name.startswith("upto=")),
        reverse=True,
    )
    for i in ids:
        if _exists(spark, f"{folder}/upto={i}/_SUCCESS"):
            return i
    return None


def read_all(spark: SparkSession, root: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """Logged rows with their ``batch_id``, from the newest snapshot on; empty of ``schema`` when nothing was logged.

    With ``before``, only batches below it are read (and only snapshots below it used).
    """
    full = StructType([*as_struct(schema).fields]).add(BATCH_COLUMN, "long")
    if not _exists(spark, root):
        return spark.createDataFrame([], full)
    snap = latest_snapshot(spark, root)
    if snap is not None and before is not None and snap >= before:
        snap = _snapshot_below(spark, root, before)
    changes = spark.read.schema(full).parquet(root) if _has_batches(spark, root) else spark.createDataFrame([], full)
    if before is not None:
        changes = changes.where(F.col(BATCH_COLUMN) < F.lit(before))
    if snap is None:
        return changes
    base = spark.read.schema(as_struct(schema)).parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/upto={snap}")
    base = base.withColumn(BATCH_COLUMN, F.lit(snap).cast("long"))
    return base.unionByName(changes.where(F.col(BATCH_COLUMN) > F.lit(snap)))


def _snapshot_below(spark: SparkSession, root: str, before: int) -> int | None:
    folder = f"{root.rstrip('/')}/{SNAPSHOTS}"
    ids = sorted((int(n.split("=", 1)[1]) for n in _children(spark, folder) if n.startswith("upto=")), reverse=True)
    return next((i for i in ids if i < before and _exists(spark, f"{folder}/upto={i}/_SUCCESS")), None)


def _has_batches(spark: SparkSession, root: str) -> bool:
    return any(name.startswith(f"{BATCH_COLUMN}=") for name in _children(spark, root))


def write_snapshot(
    spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str], batch_id: int, first_by: str | None = None
) -> None:
    """Writes the latest row of every key (or the first by ``first_by``), through batch ``batch_id``, as a snapshot of the log.

    It reads the previous snapshot and the batches up to this one, never the
    folder it writes, so a repeated call after a stop writes the same rows.
    Each file is sorted by the keys, so a read that filters on the first key
    skips the row groups of other keys by their min/max statistics.
    """
    logged = read_all(spark, root, schema, before=batch_id + 1)
    latest = latest_of(logged, keys, schema, first_by).sortWithinPartitions(*keys)
    latest.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/upto={int(batch_id)}")


def write_batch_and_snapshot(
    df: DataFrame, root: str, batch_id: int, schema: StructType | str, keys: Sequence[str], snapshot_every: int
) -> None:
    """Logs a batch and, every ``snapshot_every`` batches, a snapshot through it."""
    write_batch(df, root, batch_id)
    if snapshot_every > 0 and batch_id > 0 and batch_id % snapshot_every == 0:
        write_snapshot(df.sparkSession, root, schema, keys, batch_id)


def read_latest(
    spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str], first_by: str | None = None
) -> DataFrame:
    """The row of the latest batch (or the first by ``first_by``) for every key; NULL keys equal each other."""
    return latest_of(read_all(spark, root, schema), keys, schema, first_by)


def latest_of(logged: DataFrame, keys: Sequence[str], schema: StructType | str, first_by: str | None = None) -> DataFrame:
    """Of logged rows (with ``batch_id``), the row of the latest batch, or of the smallest ``first_by``, for every key."""
    schema = as_struct(schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return logged.select(*keys).distinct()
    row = F.struct(*values)
    chosen = F.min_by(row, F.col(first_by)) if first_by else F.max_by(row, F.col(BATCH_COLUMN))
    latest = logged.groupBy(*keys).agg(chosen.alias("__v"))
    return latest.select(*[F.col(f.name) if f.name in keys else F.col(f"__v.{f.name}") for f in schema.fields])
