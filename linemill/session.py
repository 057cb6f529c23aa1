"""Session helpers: building a session and finding a shared work folder.

Jobs that write intermediate or output files under a folder of their own take
it from the session's checkpoint directory (``spark.checkpoint.dir``), which on
a cluster names storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# State store that keeps streaming state on local disk instead of the JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Removes the shuffle files of a query when it ends; Spark reads it where a DataFrame is made.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "linemill", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; timestamps are read and printed in
    UTC; streaming state lives in RocksDB so it may outgrow the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It is read from the session.  Only a local session (one machine, so a local
    folder is shared by every task) gets a fresh folder of its own when none is
    configured; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint directory, cutting its lineage.

    The directory comes from the session (see ``ensure_checkpoint_dir``), so
    the checkpoint lives on storage every executor can read and survives the
    loss of any of them.  The shuffle files that led to it are removed at once,
    so a job of many rounds holds those of one round only.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    usual = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, usual)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint directory."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/linemill/{name}-{uuid.uuid4().hex[:12]}"
