"""Streaming queries that incrementally process a table's new files and return the stored results.

To run one continuously, call `start` on its class in `mailtrail.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.folders import create_scratch_folder
from mailtrail.sources.tables import mail_requests, stream_table
from mailtrail.streaming.counts import LiveHourlyCounts, LivePivot, LiveRegionFunnel
from mailtrail.streaming.dedup import LiveDistinctEvents
from mailtrail.streaming.sessions import LiveReadingSessions
from mailtrail.streaming.triggers import (
    LiveBounceAlerts,
    LiveClickReminders,
    LiveSendOutcomes,
)


def stream_message_pivot(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Incrementally update the per-message pivot as events arrive."""
    job = LivePivot(spark, store or create_scratch_folder(spark, "pivot"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Incrementally count events by account, class and event-time hour."""
    job = LiveHourlyCounts(spark, store or create_scratch_folder(spark, "hourly"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_region_funnel(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Incrementally update the region funnel, counting each event once."""
    requests = mail_requests(spark, data_dir)
    job = LiveRegionFunnel(
        spark, store or create_scratch_folder(spark, "funnel"), requests
    )
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_dedup_events(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Conform and deduplicate the raw event stream."""
    job = LiveDistinctEvents(spark, store or create_scratch_folder(spark, "distinct"))
    return job.catch_up(stream_table(spark, data_dir, "mail_records"))


def stream_send_outcomes(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Match each send to its delivery or bounce within an hour, or emit a timeout."""
    job = LiveSendOutcomes(spark, store or create_scratch_folder(spark, "outcomes"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_click_reminders(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Find messages with no click within a day of their first open."""
    job = LiveClickReminders(spark, store or create_scratch_folder(spark, "reminders"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_bounce_alerts(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Flag accounts with a high bounce rate over a one-day sliding window."""
    job = LiveBounceAlerts(spark, store or create_scratch_folder(spark, "alerts"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))


def stream_reading_sessions(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Sessionize each recipient's opens and clicks."""
    job = LiveReadingSessions(spark, store or create_scratch_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "mail_log"))
