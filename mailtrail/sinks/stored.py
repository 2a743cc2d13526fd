"""A versioned Parquet table whose writes add folders and never overwrite files.

Spark can't overwrite a Parquet table that the same job reads, and a failed overwrite loses data.
Each write therefore creates a folder, `<root>/<number>.<kind>.<label>-<unique>/`, which becomes
visible only once its commit marker exists. A failed write leaves the table unchanged, and
previously read DataFrames stay valid. Each version has its own schema and partitioning.
Concurrent writers are not supported.

Folders listed by `outdated` are no longer read and can be expired. A write's label is retained
only as long as its folder exists.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailtrail.folders import StoragePath, ManagedFolder
from mailtrail.operators.rows import union_all

# A version is a full snapshot, a delta, or a compaction of all deltas since the last full snapshot.
FULL = "full"
CHANGES = "changes"
MERGED = "merged"

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)\.({FULL}|{CHANGES}|{MERGED})\.({_LABEL_PATTERN.pattern})-[0-9a-f]+"
)
_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"


class Version(NamedTuple):
    """Metadata for one write, parsed from its folder `name`."""

    number: int
    kind: str
    label: str
    name: str


class StoredTable:
    """A table at `root` with atomic replace and append, partitioning new files by `partition_by`."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.partition_by = list(partition_by)
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_committed, self._versions()))

    def has_applied(self, label: str) -> bool:
        """Return whether a write with `label` was committed, so jobs can skip repeated loads."""
        return any(self._is_committed(v) for v in self._versions() if v.label == label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't change the result."""
        read_groups: dict[tuple[str, str], list[Version]] = {}
        for version in self._current():
            # Spark reads partitioned data one root at a time, but can combine unpartitioned paths.
            partition_root = version.name if self._is_partitioned(version) else ""
            read_groups.setdefault((self._schema(version), partition_root), []).append(
                version
            )
        return union_all(self._rows(*versions) for versions in read_groups.values())

    def last_write(self, label_prefix: str) -> tuple[str, DataFrame] | None:
        """Return the label and rows of the latest committed write matching `label_prefix`, if any."""
        for version in reversed(self._versions()):
            if version.label.startswith(label_prefix) and self._is_committed(version):
                return version.label, self._rows(version)
        return None

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        check: Callable[[DataFrame], None] | None = None,
        **options,
    ) -> None:
        """Atomically replace the table with `df`, unless `check` raises on the data read back."""
        self._write(FULL, df, label, check, **options)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Atomically append `df` to the table."""
        self._write(CHANGES, df, label)

    def outdated(self) -> list[str]:
        """List the folders that are no longer read: superseded versions and failed writes."""
        current = self._current()
        return [
            f"{self.root.uri}/{v.name}" for v in self._versions() if v not in current
        ]

    def discard_own_history(self, spare_last: bool = True) -> None:
        """Delete the outdated versions written by this instance.

        With `spare_last`, versions superseded only by the latest rewrite are retained so that
        in-flight readers can finish. This still bounds the file count of a long-running stream.
        """
        retained_versions = self._current()
        if spare_last:
            last_rewrite = max(
                (v.number for v in retained_versions if v.kind != CHANGES), default=0
            )
            retained_versions += self._as_of(last_rewrite - 1)
        for name in self._written.keys() - {
            version.name for version in retained_versions
        }:
            self._written.pop(name).remove()

    def _write(
        self, kind: str, df: DataFrame, label: str, check=None, **options
    ) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        version_number = max((v.number for v in self._versions()), default=0) + 1
        folder = self.root.new_folder(f"{version_number:010d}.{kind}.{label}")
        self._written[folder.name] = folder
        partition_by = [name for name in self.partition_by if name in df.columns]
        df.write.options(**options).parquet(
            f"{folder.uri}/rows", partitionBy=partition_by
        )
        (folder / _SCHEMA_FILE).write_text(df.schema.json())
        if check:
            check(self._rows(Version(version_number, kind, label, folder.name)))
        (folder / _COMMIT_MARKER).write_text("")

    def _rows(self, *versions: Version) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._schema(versions[0])))
        paths = (f"{self.root.uri}/{version.name}/rows" for version in versions)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _schema(self, version: Version) -> str:
        return (self.root / f"{version.name}/{_SCHEMA_FILE}").read_text()

    def _is_partitioned(self, version: Version) -> bool:
        return (self.root / f"{version.name}/rows").holds_partitions()

    def _current(self) -> list[Version]:
        if current := self._as_of(float("inf")):
            return current
        raise FileNotFoundError(f"no table has been stored at {self.root.uri}")

    def _as_of(self, version_number: float) -> list[Version]:
        """Return the versions that make up the table as of `version_number`, oldest first."""
        snapshot: list[Version] = []
        for version in reversed(self._versions()):
            is_compacted = (
                version.kind != FULL and snapshot and snapshot[-1].kind == MERGED
            )
            if (
                version.number <= version_number
                and not is_compacted
                and self._is_committed(version)
            ):
                snapshot.append(version)
                if version.kind == FULL:
                    break
        return snapshot[::-1]

    def _versions(self) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, self.root.names()))
        return [
            Version(int(match[1]), match[2], match[3], match[0]) for match in matches
        ]

    def _is_committed(self, version: Version) -> bool:
        return (self.root / f"{version.name}/{_COMMIT_MARKER}").exists()
