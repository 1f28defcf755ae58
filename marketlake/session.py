"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen addresses, running counts) lives in RocksDB on
    # local disk, not on the JVM heap, and is snapshotted to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "marketlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library expects (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Log instants and UTC days are computed in the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context (``spark.checkpoint.dir``). Only a local-mode
    session without the setting gets a fresh folder of its own; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared checkpoint folder, optionally made unique."""
    root = checkpoint_root(spark)
    path = "/".join([root.rstrip("/"), *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def lake_home(spark: SparkSession) -> str:
    """Where lake tables live unless a job is given another folder: the setting
    ``spark.marketlake.home``, else a folder in the session's warehouse. Unlike
    checkpoints it outlives the session."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return spark.conf.get("spark.marketlake.home", f"{warehouse.rstrip('/')}/marketlake")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for the few local-only helpers (JDBC files)."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "ensure_utc", "checkpoint_root", "shared_dir", "lake_home", "local_path"]
