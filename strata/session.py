"""Session settings and shared locations.

The warehouse relies on ANSI arithmetic (32-bit overflow is an error), UTC
for dates, adaptive execution for runtime re-planning and skew splitting,
and a reliable checkpoint folder for cutting lineage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task after a shuffle holds some 25 times what it reads, so it gets less than the default of 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Tasks that group the rows of a scan hold some 20 times what they read; the default lets them read 128 MB.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A job of many steps would otherwise keep the shuffle files of all of them on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Streaming state (seen lines, per-day totals) lives in RocksDB, which spills to local disk
    # and checkpoints to the query's checkpoint folder, instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the warehouse expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Set the warehouse's SQL settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; the SparkContext is pointed at it so
    ``DataFrame.checkpoint`` writes there. Raises when no folder is set,
    since a machine-local default would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def run_clock() -> _dt.datetime:
    """Wall-clock time for a run, read once (naive, UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
