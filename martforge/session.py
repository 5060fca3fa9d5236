"""Session helpers: a sensible session for running the jobs, and the shared
folders (store and checkpoint) the jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Session setting naming the folder that holds stored marts and job outputs.
STORE_DIR_CONF = "martforge.store.dir"


def build_session(master: str | None = None, app_name: str = "martforge",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the analytics jobs.

    Adaptive execution re-plans joins and aggregations at run time: it turns a
    join into a broadcast once the measured side is small, splits skewed join
    partitions (the walk-in card and fleet buyers are hot keys) and coalesces
    small shuffle partitions.  The state store for streaming jobs is RocksDB so
    that dedup state for every order number can outgrow executor memory; its
changelog checkpointing commits only the changes of each micro-batch, and
not tracking the total row count saves a lookup per write (the state
metrics then omit that total).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def store_root(spark: SparkSession) -> str:
    """Folder for stored marts and job outputs.

    ``martforge.store.dir`` when set, else a ``martforge`` folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = _conf(spark, STORE_DIR_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/martforge"


def source_namespace(source_root: str) -> str:
    """Stable folder name for outputs derived from one folder of source tables,
    so marts built from different inputs never overwrite each other."""
    norm = os.path.abspath(source_root) if "://" not in source_root else source_root
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the context or named by
    ``spark.checkpoint.dir``; when neither is set, a ``_checkpoints`` folder in
    the store root (shared storage, never a machine-local temp folder).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir") or sc.getConf().get("spark.checkpoint.dir")
    target = configured or store_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
