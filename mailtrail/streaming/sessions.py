"""Sessionization of opens and clicks per recipient address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, explode, lit, when

from mailtrail.functions.addresses import addresses
from mailtrail.functions.events import is_event_class, is_engagement, sum_per_column
from mailtrail.functions.times import (
    MINUTE,
    micros_between,
    period_number,
    add_micros,
    utc_day,
)
from mailtrail.operators.rows import cached, filter_not_null, day_partition_filter
from mailtrail.streaming.base import LiveTable


class LiveReadingSessions(LiveTable):
    """Sessions of opens and clicks per address, split on inactivity longer than `gap_minutes`.

    Spark's session windows need a watermark, which would drop late events, and put all events of an
    address in one task. Instead, each batch is pre-aggregated to one span per address and tumbling
    window of the gap duration, since no session boundary can fall between events in such a window.

    Stored sessions are split at UTC midnight and partitioned by day, so a batch reads only the
    partitions of its own events, regardless of lateness or session length. The fragments are
    merged on read.
    """

    keys = ("address", "day")
    partition_by = ("day",)

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self.gap = gap_minutes * MINUTE

    def changes(self, events: DataFrame) -> DataFrame:
        """Explode opens and clicks into one row per recipient address."""
        return filter_not_null(
            events.filter(is_engagement()), "completion_time"
        ).select(
            explode(addresses("mail_to")).alias("address"),
            utc_day("completion_time").alias("day"),
            "event_class",
            "completion_time",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Recompute and upsert the sessions for each address and day in the batch."""
        spans = (
            batch.groupBy(
                *self.keys, period_number("completion_time", self.gap).alias("period")
            )
            .agg(
                F.min("completion_time").alias("session_start"),
                F.max("completion_time").alias("session_end"),
                count_if(is_event_class("open")).alias("open_rows"),
                count_if(is_event_class("click")).alias("click_rows"),
            )
            .drop("period")
        )
        with cached(spans):
            combined = spans
            if self.table.exists():
                existing = self.table.read_for(spans, day_partition_filter(spans))
                combined = spans.withColumn("new", lit(True)).unionByName(
                    existing, True
                )
                has_new_spans = bool_or("new").over(Window.partitionBy(*self.keys))
                combined = combined.withColumn("new", has_new_spans).filter("new")
            self.table.upsert(
                self._joined(combined, self.keys).hint("rebalance", "day"), label
            )

    def read(self) -> DataFrame:
        """Return all sessions. Only fragments within one session gap of midnight are shuffled."""
        fragments = self.table.read()
        padded_bounds = add_micros("session_start", -self.gap), add_micros(
            "session_end", self.gap
        )
        is_single_day = utc_day(padded_bounds[0]) == utc_day(padded_bounds[1])
        merged = self._joined(fragments.filter(~is_single_day), ["address"])
        return merged.unionByName(fragments.filter(is_single_day).drop("day"))

    def _joined(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge consecutive spans at most one session gap apart into a single session."""
        start = col("session_start")
        window = Window.partitionBy(*keys).orderBy("session_start")
        max_prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(
            micros_between(max_prev_end, start) > self.gap, lit(True)
        )
        return (
            spans.withColumn("begins", is_new_session)
            .withColumn("session_start", F.max(when(col("begins"), start)).over(window))
            .groupBy(*keys, "session_start")
            .agg(
                F.max("session_end").alias("session_end"),
                *sum_per_column(["open_rows", "click_rows"]),
            )
        )
