"""Session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Stored bytes that one task takes at most: about a million order lines.
TASK_BYTES = 8 << 20


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shelfmark") -> SparkSession:
    """A session with the settings the analyses are tuned for.

    AQE re-plans joins from runtime sizes (small sides become broadcasts,
    skewed partitions are split) and coalesces small shuffle partitions.  The
    master and the number of shuffle partitions stay the cluster's own unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  A local run that names
    none gets a fresh folder; a cluster must name one, as its executors cannot
    see the driver's own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfmark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/shelfmark/{job}/{uuid.uuid4().hex}"


def spread_tasks(source: DataFrame, task_bytes: int | None = None) -> int | None:
    """Number of tasks for a table of the stored size of ``source``; None if it is small or of unknown size."""
    spark = source.sparkSession
    size = int(str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = -(-size // (task_bytes or TASK_BYTES))
    if not spark.sparkContext.defaultParallelism < tasks < 1 << 20:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str, source: DataFrame | None = None, task_bytes: int | None = None) -> DataFrame:
    """``df`` partitioned by ``keys`` into tasks that stay the same size however large the table is.

    Adaptive execution merges shuffle partitions up to a number of compressed bytes; narrow, regular rows compress
    so well that one task then gets many millions of them.  A number of tasks set here stays as it is.
    It follows from the stored size of ``source`` (``df`` unless given); small tables and those of unknown size are left to Spark.
    """
    tasks = spread_tasks(source or df, task_bytes)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
