"""Streaming event counts per message, hour and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from mailtrail.functions.events import stage_counts, sum_per_column
from mailtrail.functions.times import DAY, truncate_to_hour, micros_between
from mailtrail.operators.messages import (
    message_counts,
    requested_messages,
    with_event_time,
)
from mailtrail.operators.rows import filter_not_null
from mailtrail.schema import STAGES
from mailtrail.sinks.bucketed import get_or_create_bucketed_table
from mailtrail.streaming.base import LiveTable


class LivePivot(LiveTable):
    """Event counts and latest timestamp per message. Each batch writes only updated messages."""

    keys = ("message_id",)

    def changes(self, events: DataFrame) -> DataFrame:
        """Return running totals for each message updated by a batch."""
        return message_counts(events)


class LiveHourlyCounts(LiveTable):
    """Total and late (by over a day) event counts per event-time hour, account and event class."""

    keys = ("hour_start", "account", "event_class")

    def changes(self, events: DataFrame) -> DataFrame:
        """Return running totals for each hour, account and event class updated by a batch."""
        is_late = micros_between("moment", "etl_time") > DAY
        return (
            filter_not_null(with_event_time(events), "moment")
            .withColumn("hour_start", truncate_to_hour("moment"))
            .groupBy(*self.keys)
            .agg(count("*").alias("events"), count_if(is_late).alias("late_events"))
        )


class LiveRegionFunnel(LiveTable):
    """Event counts per class and message region. Events with no region are grouped under null.

    The requests are static: on first start they are reduced to a message-to-region lookup table in
    `<root>/regions`, bucketed by the join key. Each batch is pre-aggregated by message before the
    join, so a hot key becomes one row, and only the batch side is shuffled. The totals are the
    only state.
    """

    keys = ("region",)

    def __init__(self, spark: SparkSession, root: str, requests: DataFrame):
        super().__init__(spark, root)
        regions = filter_not_null(requested_messages(requests), "region").drop(
            "request_time"
        )
        self.regions = get_or_create_bucketed_table(
            regions, f"{root}/regions", "message_id"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        """Select the required event columns without aggregating."""
        return events.select("message_id", "event_class")

    def apply(self, batch: DataFrame, label: str) -> None:
        """Add the batch's counts per region to the stored totals."""
        counts = batch.groupBy("message_id").agg(*stage_counts())
        enriched = counts.hint("shuffle_hash").join(self.regions, "message_id", "left")
        self.table.merge(
            enriched.groupBy("region").agg(*sum_per_column(STAGES)),
            sum_per_column(STAGES),
            label,
        )
