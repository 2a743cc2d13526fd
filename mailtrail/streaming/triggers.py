"""Streaming outcome, reminder and alert tables that retract rows invalidated by late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    sequence,
    when,
    window,
)

from mailtrail.folders import StoragePath
from mailtrail.functions.events import (
    first_stage_times,
    is_event_class,
    is_engagement,
    stage_counts,
)
from mailtrail.functions.times import HOUR, add_micros, utc_day
from mailtrail.operators.joins import lookup_join, bloom_prefilter
from mailtrail.operators.messages import aggregate_by_message, with_event_time
from mailtrail.operators.rows import cached, filter_not_null
from mailtrail.sinks.keyed import TOMBSTONE_COLUMN
from mailtrail.sinks.stored import StoredTable
from mailtrail.streaming.base import LiveTable

_OUTCOMES = ("delivered", "bounced")


class LiveSendOutcomes(LiveTable):
    """Each message's first delivery or bounce within `hours` of its first send, else 'timeout'.

    The state holds each message's first send, delivery and bounce times, which nearly always
    determine the outcome. If an outcome's timestamp precedes the send, however, a later one may be
    the correct result. All outcomes are therefore also stored in `<root>/outcomes`, partitioned by
    day, as a per-message list would make the state unbounded. Only these out-of-order messages
    query that history, and they read only the partitions that overlap their timeout windows.
    """

    keys = ("message_id",)

    def __init__(self, spark: SparkSession, root: str, hours: int = 1):
        super().__init__(spark, root)
        self.hours = hours

    def changes(self, events: DataFrame) -> DataFrame:
        """Union each updated message's earliest stage times with the batch's outcome events."""
        relevant = with_event_time(
            events.filter(is_event_class("send", "delivery", "bounce"))
        )
        valid = filter_not_null(relevant, *self.keys, "moment").select(
            *self.keys, "event_class", "moment"
        )
        first_times = aggregate_by_message(
            valid, *first_stage_times(["sent", *_OUTCOMES], "_at")
        )
        return first_times.unionByName(
            valid.filter(~is_event_class("send")), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Append the batch's outcome events to the history and reclassify its sent messages."""
        with cached(batch):
            # A replayed batch appends duplicate outcomes, which is harmless as only minima are used.
            outcomes = filter_not_null(batch, "moment").select(
                *self.keys, "event_class", "moment"
            )
            outcomes = outcomes.withColumn("day", utc_day("moment")).hint(
                "rebalance", "day"
            )
            outcomes.write.parquet(
                f"{self.root}/outcomes", mode="append", partitionBy="day"
            )

            sent = filter_not_null(batch, "sent_at").drop("event_class", "moment")
            first_outcome_at = least("delivered_at", "bounced_at")
            precedes_send = (first_outcome_at < col("sent_at")).eqNullSafe(True)
            resolved = sent.filter(~precedes_send).unionByName(
                self._looked_up(sent.filter(precedes_send))
            )
            outcome_at = when(
                first_outcome_at <= self._deadline(), first_outcome_at
            ).alias("outcome_at")
            outcome = (
                when(outcome_at.isNull(), "timeout")
                .when(first_outcome_at == col("bounced_at"), "bounce")
                .otherwise("delivery")
            )
            classified = resolved.select(
                *self.keys, "sent_at", outcome.alias("outcome"), outcome_at
            )
            self.table.upsert(classified, label)

    def _deadline(self) -> Column:
        return add_micros("sent_at", self.hours * HOUR)

    def _looked_up(self, messages: DataFrame) -> DataFrame:
        """Look up each message's first delivery and bounce at or after its send time."""
        sends = messages.select(*self.keys, "sent_at")
        window_days = explode(
            sequence(utc_day("sent_at"), utc_day(self._deadline()))
        ).alias("day")
        days = (
            sends.select(window_days)
            .agg(collect_set(col("day").cast("string")))
            .first()[0]
        )
        partition_paths = (
            StoragePath(self.spark, f"{self.root}/outcomes/day={day}") for day in days
        )
        reader = self.spark.read.schema(
            "message_id string, event_class string, moment timestamp"
        )
        outcomes = reader.parquet(
            *(path.uri for path in partition_paths if path.exists())
        )
        first_outcomes = (
            lookup_join(bloom_prefilter(outcomes, sends, self.keys), sends, self.keys)
            .filter("moment >= sent_at")
            .groupBy(*self.keys)
            .agg(*first_stage_times(_OUTCOMES, "_at"))
        )
        return sends.join(first_outcomes, list(self.keys), "left")


class LiveClickReminders(LiveTable):
    """Reminders for messages not clicked by `hours` after their first open.

    A reminder is stored as soon as the message is opened. An earlier open reschedules it, and a
    click by the deadline deletes it. It is due once the event-time clock (the latest open or click
    timestamp seen) reaches `due_at`.
    """

    keys = ("message_id",)

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        super().__init__(spark, root)
        self.hours = hours
        self.clock = StoredTable(spark, f"{root}/clock")

    def changes(self, events: DataFrame) -> DataFrame:
        """Return the first open, first click, latest engagement and due time per updated message."""
        messages = aggregate_by_message(
            filter_not_null(events.filter(is_engagement()), "completion_time"),
            _first_event_time("open", "completion_time").alias("opened_at"),
            _first_event_time("click", "completion_time").alias("clicked_at"),
            F.max("completion_time").alias("now"),
        )
        return messages.withColumn("due_at", add_micros("opened_at", self.hours * HOUR))

    def apply(self, batch: DataFrame, label: str) -> None:
        """Advance the event-time clock, then upsert or delete reminders for opened messages."""
        with cached(batch):
            event_times = batch.select("now")
            if self.clock.exists():
                event_times = event_times.union(self.clock.read())
            self.clock.replace(event_times.agg(F.max("now").alias("now")), label)
            self.clock.discard_own_history()

            clicked_in_time = (
                (col("clicked_at") <= col("due_at"))
                .eqNullSafe(True)
                .alias(TOMBSTONE_COLUMN)
            )
            opened = filter_not_null(batch, "opened_at")
            self.table.upsert(
                opened.select("message_id", "opened_at", "due_at", clicked_in_time),
                label,
            )

    def read(self) -> DataFrame:
        """Return the reminders that are due."""
        return self.table.read().filter(col("due_at") <= self.clock.read().scalar())


class LiveBounceAlerts(LiveTable):
    """Accounts that reach both bounce thresholds in a 24-hour window sliding every six hours."""

    keys = ("account", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_bounces: int = 3,
        min_rate: float = 0.2,
    ):
        super().__init__(spark, root)
        self.min_bounces = min_bounces
        self.min_rate = min_rate

    def changes(self, events: DataFrame) -> DataFrame:
        """Return running totals per updated window, tombstoning those below either threshold."""
        should_alert = (col("bounced") >= self.min_bounces) & (
            col("bounce_rate") >= self.min_rate
        )
        return (
            filter_not_null(
                events.filter(is_event_class("delivery", "bounce")),
                "account",
                "completion_time",
            )
            .groupBy("account", window("completion_time", "24 hours", "6 hours"))
            .agg(*stage_counts(["delivered", "bounced"]))
            .select(
                "account",
                col("window.start").alias("window_start"),
                "delivered",
                "bounced",
            )
            .withColumn(
                "bounce_rate", col("bounced") / (col("delivered") + col("bounced"))
            )
            .withColumn(TOMBSTONE_COLUMN, ~should_alert)
        )


def _first_event_time(event_class: str, time_col: str) -> Column:
    return F.min(when(is_event_class(event_class), col(time_col)))
