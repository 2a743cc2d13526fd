"""Queries for the message pivot and the funnels built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.operators import messages
from mailtrail.reports import estimates, funnels
from mailtrail.sources.tables import mail_log, mail_records, mail_requests


def event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its best available timestamp and a 0/1 indicator per class."""
    return messages.event_indicators(mail_log(spark, data_dir))


def message_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message with its recipients, latest timestamp and counts by class."""
    return messages.message_pivot(mail_log(spark, data_dir))


def region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: event counts by class and request region."""
    return funnels.region_funnel(
        mail_requests(spark, data_dir), mail_log(spark, data_dir)
    )


def region_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region funnel and its conversion rates, counting each message once."""
    return funnels.region_funnel_rates(
        mail_requests(spark, data_dir), mail_log(spark, data_dir)
    )


def sampled_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the region funnel from a deterministic 10% sample of messages."""
    requests = mail_requests(spark, data_dir)
    events = mail_log(spark, data_dir)
    return estimates.sampled_region_funnel(requests, events)


def opened_not_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose message was opened but never clicked."""
    return funnels.opened_not_clicked(
        mail_requests(spark, data_dir), mail_log(spark, data_dir)
    )


def account_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per account and day, with subtotals and a grand total."""
    return funnels.account_day_rollup(mail_log(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery and engagement metrics per campaign tag."""
    return funnels.campaign_funnel(mail_records(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's messages sent, delivered, opened and clicked in order within a week."""
    return funnels.ordered_funnel(mail_log(spark, data_dir))
