"""Queries for content and recipient engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.reports import audience, content, estimates, timing
from mailtrail.sources.tables import mail_log


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five subjects by number of opened messages."""
    return content.top_subjects(mail_log(spark, data_dir))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five most clicked links."""
    return content.top_links(mail_log(spark, data_dir))


def send_hour_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open and click rates by send weekday and hour."""
    return content.send_hour_open_rate(mail_log(spark, data_dir))


def user_agent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down opens and clicks by user agent, including clients, proxies and scanners."""
    return content.user_agent_share(mail_log(spark, data_dir))


def recipient_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each recipient's messages and engagement."""
    return audience.recipient_engagement(mail_log(spark, data_dir))


def unengaged_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients with five or more deliveries since their last open or click."""
    return audience.unengaged_recipients(mail_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipients still engaged in each week after their first delivery."""
    return audience.cohort_retention(mail_log(spark, data_dir))


def reader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses that open or click from the same IPs, such as a household."""
    return audience.reader_clusters(mail_log(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct readers per account."""
    return estimates.approx_rolling_reach(mail_log(spark, data_dir))


def frequent_reader_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs that account for a large share of all opens and clicks."""
    return estimates.frequent_reader_ips(mail_log(spark, data_dir))


def time_to_open_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cumulative open rate by hours since delivery."""
    return timing.time_to_open_curve(mail_log(spark, data_dir))


def send_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, click and complaint rates by the recipient's prior-week message volume."""
    return timing.send_frequency_response(mail_log(spark, data_dir))
