"""The stored event table, which supports running loads and maintenance jobs in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailtrail.functions.times import event_timestamp, utc_day
from mailtrail.sinks.stored import StoredTable


class EventTable(StoredTable):
    """An event log table that aligns appended rows with its current schema and partitioning.

    The table may have a `copies` column from deduplication or `day` partitions from compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, partition_by=["day"])

    def append(self, df: DataFrame, label: str = "") -> None:
        """Atomically append log rows, matching the table's current schema and partitioning."""
        if self.exists():
            columns = self._rows(self._current()[0]).columns
            if "copies" not in df.columns:
                df = df.withColumn("copies", lit(1).cast("long"))
            df = (rebalance_by_day(df) if "day" in columns else df).select(*columns)
        super().append(df, label)


def rebalance_by_day(log: DataFrame) -> DataFrame:
    """Add the event `day` column and rebalance on it to write few files per day.

    Rebalancing coalesces a small day into one task and splits a large day across several.
    """
    return log.withColumn("day", utc_day(event_timestamp())).hint("rebalance", "day")
