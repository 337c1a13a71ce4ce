"""Session settings and the shared working folder.

Jobs that write intermediate tables, reports or stream state put them under
the folder that the cluster names in ``spark.checkpoint.dir``.  On a local
master with no such setting a fresh temporary folder is taken instead; on a
cluster the setting is required, because a machine-local folder is not shared
between executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "epiframe",
    shuffle_partitions: int = 8,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``driver_memory`` only takes effect when this call starts the JVM, as in
    a local run; on a cluster it is set at submission.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder, the same in every session with the same setting; a new one if a local run has no setting."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epiframe-"))
    return sc.getCheckpointDir().rstrip("/")
