"""Merge-on-read upserts whose cost scales with the changes rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, desc, lit, rank

from mailtrail.operators.joins import join_null_safe, bloom_prefilter, without_keys
from mailtrail.operators.rows import cached, union_all
from mailtrail.sinks.stored import MERGED, StoredTable, Version

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_withdrawn"

# Rewrite the table only once its deltas reach this fraction of the base snapshot's size in bytes.
_REWRITE_THRESHOLD = 0.25


class KeyedTable(StoredTable):
    """A stored table in which newer rows replace all older rows with the same `keys`.

    Once `max_changes` deltas accumulate, they are compacted into one to keep reads cheap. They are
    merged into the base snapshot only when they are large relative to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_changes: int = 48,
    ):
        super().__init__(spark, root, partition_by)
        self.keys = list(keys)
        self.max_changes = max_changes

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or replace rows by key. See `TOMBSTONE_COLUMN` for deleting a key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if not self.exists():
            self.replace(_drop_tombstones(df), label)
            return
        self.append(df, label)
        base, *deltas = self._current()
        if len(deltas) < self.max_changes:
            return
        if sum(map(self._bytes, deltas)) < _REWRITE_THRESHOLD * self._bytes(base):
            self._write(MERGED, self._latest(self._numbered(deltas)), "")
        else:
            self.replace(self.read().hint("rebalance", *self.partition_by))

    def merge(
        self, df: DataFrame, aggregates: Sequence[Column], label: str = ""
    ) -> None:
        """Aggregate the new and stored rows for each key in `df` and upsert the result."""
        if not self.exists():
            self.upsert(df.groupBy(*self.keys).agg(*aggregates), label)
            return
        with cached(df):
            stored_df = self.read_for(df).select(*df.columns)
            merged_df = (
                stored_df.withColumn("_new", lit(False))
                .unionByName(df.withColumn("_new", lit(True)))
                .groupBy(*self.keys)
                .agg(*aggregates, bool_or("_new").alias("_touched"))
            )
            self.upsert(merged_df.filter("_touched").drop("_touched"), label)

    def read(self) -> DataFrame:
        """Read the current snapshot, shuffling only deltas and rows that may have changed."""
        return self._combine(lambda df: df, without_keys)

    def read_for(
        self, keys_df: DataFrame, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the rows matching the keys in `keys_df`, possibly with a few false positives.

        Partitions are pruned with `partition_filter`, and a Bloom filter drops non-matching rows
        during the scan.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            pruned_df = df if partition_filter is None else df.filter(partition_filter)
            return bloom_prefilter(pruned_df, keys_df, self.keys)

        return self._combine(
            prefilter, lambda *args: join_null_safe(*args, "left_anti")
        )

    def _combine(
        self,
        prefilter: Callable[[DataFrame], DataFrame],
        anti_join: Callable[..., DataFrame],
    ) -> DataFrame:
        base, *deltas = self._current()
        base_df = prefilter(self._rows(base))
        if not deltas:
            return base_df
        changes_df = prefilter(self._numbered(deltas))
        unchanged_df = anti_join(base_df, changes_df.select(*self.keys), self.keys)
        return unchanged_df.unionByName(_drop_tombstones(self._latest(changes_df)))

    def _numbered(self, deltas: list[Version]) -> DataFrame:
        return union_all(
            self._rows(v).withColumn("_version", lit(v.number)) for v in deltas
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            versioned_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )

    def _bytes(self, version: Version) -> int:
        return (self.root / version.name).size()


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
