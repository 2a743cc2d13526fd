"""Summary tables that are updated incrementally with each load, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from mailtrail.functions.events import is_event_class, sum_per_column
from mailtrail.functions.times import event_timestamp, utc_day
from mailtrail.operators.messages import message_counts
from mailtrail.operators.recipients import suppression_events
from mailtrail.operators.rows import filter_not_null, day_partition_filter
from mailtrail.schema import STAGES
from mailtrail.sinks.keyed import KeyedTable


def compute_load_id(records: DataFrame) -> str:
    """Compute a deterministic load id from the records, including their content.

    Sums 120 bits of each record's SHA-256, so the id ignores order but is sensitive to duplicates.
    """
    digest = sha2(to_json(struct("record_id", "folder", "file_uri", "raw_event")), 256)
    hash_parts = (conv(substring("digest", start, 15), 16, 10) for start in (1, 16))
    sums = (zeroifnull(F.sum(part.cast("decimal(28, 0)"))) for part in hash_parts)
    high_sum, low_sum = records.select(digest.alias("digest")).agg(*sums).first()
    return f"load_{int(high_sum):x}_{int(low_sum):x}"


class StoredPivot:
    """Per-message event counts, latest event time, load count and last load id."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["message_id"])

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Merge one load of events into the pivot, unless `load_id` has already been applied.

        Reads only the load and the stored pivot, and writes only the changed messages.
        """
        if self.table.has_applied(load_id):
            return
        self.table.merge(
            message_counts(events).withColumn("loads", lit(1)),
            [
                F.max("completion_time").alias("completion_time"),
                *sum_per_column([*STAGES, "loads"]),
                lit(load_id).alias("last_load"),
            ],
            label=load_id,
        )

    def read(self, latest_load_id: str) -> DataFrame:
        """Return the pivot, marking rows as 'inserted', 'updated' or 'kept' by the latest load."""
        change_type = (
            when(col("last_load") != latest_load_id, "kept")
            .when(col("loads") == 1, "inserted")
            .otherwise("updated")
        )
        return (
            self.table.read()
            .withColumn("change", change_type)
            .drop("loads", "last_load")
        )


class SuppressionList:
    """Addresses suppressed for each account due to complaints or permanent bounces."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["account", "address"])

    def apply(self, events: DataFrame) -> None:
        """Merge events into the list. Min/max aggregates make this idempotent in any order."""
        entries = suppression_events(events).select(
            "account",
            "address",
            col("event_class").alias("reason"),
            col("completion_time").alias("first_time"),
            col("completion_time").alias("last_time"),
            is_event_class("complaint").alias("complained"),
        )
        first_complaint = F.min(when(col("reason") == "complaint", col("first_time")))
        reason = when(first_complaint == F.min("first_time"), "complaint").otherwise(
            "bounce"
        )
        self.table.merge(
            entries,
            [
                reason.alias("reason"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                bool_or("complained").alias("complained"),
            ],
        )

    def read(self) -> DataFrame:
        """Return one row per account and address, with its earliest suppression reason."""
        return self.table.read()


class DailyCounts:
    """Event and distinct message counts per event day and class, partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["day"], partition_by=["day"])

    def rebuild(self, log: DataFrame) -> None:
        """Recompute the counts for every day in `log` and overwrite the table."""
        self.table.replace(_count_by_day(_with_day(log), replaced=False))

    def backfill(self, log: DataFrame, new_events: DataFrame) -> None:
        """Recompute the days affected by `new_events` from `log`, which must include those events.

        Distinct counts aren't additive, so each affected day is recomputed in full. Other days
        are not rewritten. If `log` is compacted by day, only the affected partitions are read.
        """
        events = _with_day(log).filter(day_partition_filter(_with_day(new_events)))
        self.table.upsert(_count_by_day(events, replaced=True))

    def read(self) -> DataFrame:
        """Return the daily counts, with `replaced` set to true for backfilled days."""
        return self.table.read()


def _with_day(log: DataFrame) -> DataFrame:
    return (
        log
        if "day" in log.columns
        else log.withColumn("day", utc_day(event_timestamp()))
    )


def _count_by_day(events: DataFrame, replaced: bool) -> DataFrame:
    counts = events.groupBy("day", "event_class").agg(
        count("*").alias("events"), count_distinct("message_id").alias("messages")
    )
    return filter_not_null(counts, "day").withColumn("replaced", lit(replaced))
