"""Path utilities for any Hadoop file system, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_STAGING_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


class StoragePath:
    """A path on local disk, HDFS or an object store, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def full_uri(self) -> str:
        """The fully qualified URI, which resolves the same way on any machine."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        """Create this folder and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        return sorted(self._each_name())

    def holds_data(self) -> bool:
        """Return whether this path has data, ignoring names starting with '_' or '.' like Spark."""
        return self._first_data_name() != ""

    def holds_partitions(self) -> bool:
        """Return whether the data is partitioned into `column=value` folders."""
        return "=" in self._first_data_name()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file; fails if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        folder = ManagedFolder(self.spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        return folder

    def _first_data_name(self) -> str:
        return next(
            (name for name in self._each_name() if not name.startswith(("_", "."))), ""
        )

    def _each_name(self) -> Iterator[str]:
        for entry in self._files.listStatus(self._path) if self.exists() else ():
            yield entry.getPath().getName()


class ManagedFolder(StoragePath):
    """A folder created by `StoragePath.new_folder` in this run. Only these can be deleted."""

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def hand_over(self, subfolder: str, target: StoragePath) -> None:
        """Move the files in `subfolder` into `target`, keeping its existing files."""
        source = self / subfolder
        for name in source.names():
            target.make_folder()
            if not self._files.rename((source / name)._path, (target / name)._path):
                raise OSError(f"could not move {source.uri}/{name} to {target.uri}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _create_managed_scratch(spark, label).uri


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = _create_managed_scratch(spark, label)
    df.write.parquet(f"{folder.uri}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.uri}/rows")
    _STAGING_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("rows")), label
    )
    return materialized_df, observation.get.get("rows", 0)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        if df in _STAGING_FOLDERS:
            _STAGING_FOLDERS.pop(df).remove()


def _create_managed_scratch(spark: SparkSession, label: str) -> ManagedFolder:
    folder = StoragePath(spark, _get_checkpoint_root(spark)).new_folder(
        f"mailtrail-{label}"
    )
    folder.remove_at_exit()
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailtrail-"))
    return sc.getCheckpointDir()
