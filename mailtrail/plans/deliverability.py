"""Queries for bounces, complaints and delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtrail.operators import recipients
from mailtrail.reports import deliverability, estimates
from mailtrail.sources.tables import log_with_history, mail_log


def feedback_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bounces and complaints into one row per affected recipient."""
    return recipients.feedback_recipients(mail_log(spark, data_dir))


def domain_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery, bounce and complaint metrics per recipient domain."""
    return deliverability.domain_deliverability(mail_log(spark, data_dir))


def feedback_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by account and bounce or complaint type."""
    return deliverability.feedback_breakdown(mail_log(spark, data_dir))


def sender_reputation_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day bounce and complaint rates per account."""
    return deliverability.sender_reputation_rolling(mail_log(spark, data_dir))


def sends_after_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages sent to an address after a hard bounce or complaint."""
    return deliverability.sends_after_suppression(mail_log(spark, data_dir))


def soft_bounce_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with three or more consecutive soft bounces."""
    return deliverability.soft_bounce_streaks(mail_log(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per account."""
    return estimates.approx_delivery_quantiles(mail_log(spark, data_dir))


def domain_bounce_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a recipient domain's bounces were well above its baseline."""
    return deliverability.domain_bounce_spikes(log_with_history(spark, data_dir))


def resend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find soft-bounced messages whose address has a later delivery and is not suppressed."""
    return deliverability.resend_candidates(mail_log(spark, data_dir))
