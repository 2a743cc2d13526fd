"""Queries for the lifecycle of individual messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.reports import journeys
from mailtrail.sources.tables import mail_log, mail_requests


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each address's messages in order, with the time each stage was first reached."""
    return journeys.customer_journey(
        mail_requests(spark, data_dir), mail_log(spark, data_dir)
    )


def message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each message."""
    return journeys.message_status(mail_log(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by event sequence."""
    return journeys.journey_paths(mail_log(spark, data_dir))


def journey_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with missing or conflicting events."""
    return journeys.journey_anomalies(mail_log(spark, data_dir))


def stage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles per region for each stage from request to first click."""
    requests = mail_requests(spark, data_dir)
    events = mail_log(spark, data_dir)
    return journeys.stage_latency_percentiles(requests, events)


def click_open_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the most recent preceding open."""
    return journeys.click_open_attribution(mail_log(spark, data_dir))
