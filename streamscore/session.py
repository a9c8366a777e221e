"""Session construction and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or write side tables
(quarantine, skipped rows, saved artifacts) put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session with no such
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "streamscore", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; RocksDB keeps streaming state (dedup offsets, window counts) off the
    JVM heap so it can grow with the topic.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpointed intermediate tables (term counts, ranked terms) are
        # deleted once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    then registered as its checkpoint folder; a cluster session without it is
    an error, because a machine-local folder would not survive losing that
    machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamscore-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
