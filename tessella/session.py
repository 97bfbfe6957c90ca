"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs use for written tables, checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tessella",
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create (or return) a session with the settings the jobs are written for.

    On a cluster, pass the cluster master and a shuffle partition count sized so
    each partition holds roughly 128-256 MB after the map-side combine.
    ``rocksdb_state`` keeps streaming state (the ids already counted) in RocksDB
    on local disk instead of executor memory, for streams with many ids.
    """
    builder = SparkSession.builder
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Remove checkpoint files of this session once their data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach. Only when the setting is
    absent and the session runs in local mode do we create a private folder (as in
    tests); a cluster without the setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except (PySparkNotImplementedError, PySparkAttributeError):
        # A remote (Spark Connect) session has no local context; the server's setting applies.
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir on the Spark Connect server") from None
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessella jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="tessella-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path below the shared work folder, unique per call."""
    root = checkpoint_root(spark)
    # getCheckpointDir() returns a URI such as file:/tmp/x/<uuid>; Spark readers and writers accept it.
    return f"{root.rstrip('/')}/tessella-work/{purpose}-{uuid.uuid4().hex[:12]}"
