"""Stored tables: marts written once and read by later jobs, and session
snapshots that freeze an intermediate result for reuse.

A :class:`MartStore` is a folder of Parquet tables on shared storage, one
folder per source database so that marts built from different inputs never
mix.  Writing refuses to replace an existing table unless ``overwrite`` is
asked for, as a stored mart is an artefact other jobs reconcile against; a
replacement is written as a new version and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.session import checkpoint_dir, source_namespace, store_root

#: Session setting that removes the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write ``df`` once as a Parquet table in the session's checkpoint folder
    and return the table read back.

    This cuts the lineage like ``checkpoint()`` - later passes read the same
    rows, never recompute them, and survive lost executors - but stores them
    columnar and compressed instead of as serialized rows.  The shuffle files of
    the write go as soon as it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/martforge-frozen/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)


class MartExistsError(RuntimeError):
    """Raised when a stored table exists and ``overwrite`` was not asked for."""


class MartStore:
    """A folder of stored tables derived from one source database.

    Each write of a table goes to a new version folder named by its write time;
    readers see the newest completely written version.  Replacing a table
    therefore never deletes the previous build: a reader in flight keeps
    reading the version it started with, and old builds can be expired by
    whatever retention policy the storage has.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots: dict[str, DataFrame] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> "MartStore":
        """The store for tables derived from the source folder ``source_root``."""
        return cls(spark, f"{store_root(spark)}/{source_namespace(source_root)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Completely written versions of ``name`` (``_SUCCESS`` present), oldest first."""
        folder, fs = self._fs_path(self.path(name))
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v") and \
                    fs.exists(self._fs_path(child.toString() + "/_SUCCESS")[0]):
                found.append(child.toString())
        return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])

    def exists(self, name: str) -> bool:
        """True when ``name`` has a completely written version."""
        return bool(self.versions(name))

    def write(self, df: DataFrame, name: str, overwrite: bool = False,
              cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Store ``df`` as a new version of table ``name`` and return it.

        Executors write their partitions in parallel; nothing passes through the
        driver.  ``cluster_by`` sorts each task's rows before writing (no
        shuffle), so Parquet row-group statistics on those columns become
        narrow and range filters skip most row groups.  Raises
        :class:`MartExistsError` when the table exists and ``overwrite`` is false.
        """
        if not overwrite and self.exists(name):
            raise MartExistsError(
                f"table {name!r} already exists at {self.path(name)}; pass overwrite=True to replace it")
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        version = f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        return self.spark.read.parquet(version)

    def read(self, name: str) -> DataFrame:
        """The newest complete version of table ``name``."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(versions[-1])

    def snapshot(self, df: DataFrame, name: str) -> DataFrame:
        """Freeze ``df`` for reuse within this session under the view ``name``.

        The result is frozen in the session's shared checkpoint folder (see
        :func:`freeze`), which cuts its lineage: later readers neither
        recompute it nor lose it when an executor goes away.
        """
        frozen = freeze(df, name)
        frozen.createOrReplaceTempView(name)
        self._snapshots[name] = frozen
        return frozen

    def release(self, name: str | None = None) -> None:
        """Drop one snapshot view, or all of them; a missing one is ignored."""
        names = [name] if name else list(self._snapshots)
        for item in names:
            self.spark.catalog.dropTempView(item)
            self._snapshots.pop(item, None)
