"""Spark session set-up and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_DIR_CONF = "clicklens.results.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "clicklens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    Times are interpreted in UTC, AQE re-plans joins and partition counts at
    run time (including skew-join splitting), and Arrow carries the few
    vectorised Python functions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions are coalesced towards this size after each stage,
        # and scans split files into pieces of at most this size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Spark deletes a checkpoint once nothing refers to it any more, so
        # long-running jobs don't fill the shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the context's checkpoint folder, below ``spark.checkpoint.dir``.

    A cluster names a shared folder there. Only when it is unset, and only
    for a local master, a fresh temporary folder is taken instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the results root: ``clicklens.results.dir`` when set,
    else ``<spark.checkpoint.dir>/clicklens``, so stored results outlive the
    Spark application that wrote them."""
    root = spark.conf.get(RESULTS_DIR_CONF, None)
    if not root:
        base = _configured_checkpoint_dir(spark) or ensure_checkpoint_dir(spark)
        root = base.rstrip("/") + "/clicklens"
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the results root for one run's output."""
    return shared_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder: it cuts the
    lineage, so a lost executor re-reads the written data instead of
    recomputing the plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


__all__ = ["build_session", "ensure_checkpoint_dir", "shared_dir", "fresh_dir", "checkpointed",
           "RESULTS_DIR_CONF"]
