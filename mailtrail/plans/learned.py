"""Machine learning queries on the event table. A model in `store` is reused without retraining."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mailtrail.folders import create_scratch_folder
from mailtrail.models import bounce_reasons, scanners, segments
from mailtrail.models.propensity import BOUNCE_TARGET, OPEN_TARGET, train_and_score
from mailtrail.sources.tables import mail_log

# Default cutoff: messages sent at or after this time are scored; earlier ones are training data.
SCORED_FROM = datetime(2024, 12, 30, tzinfo=timezone.utc)


def open_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    since: datetime = SCORED_FROM,
) -> DataFrame:
    """Predict the open probability of each newly delivered message."""
    model_dir = store or create_scratch_folder(spark, "model")
    return train_and_score(mail_log(spark, data_dir), OPEN_TARGET, since, model_dir)


def bounce_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    since: datetime = SCORED_FROM,
) -> DataFrame:
    """Predict the bounce probability of each newly sent message."""
    model_dir = store or create_scratch_folder(spark, "model")
    return train_and_score(mail_log(spark, data_dir), BOUNCE_TARGET, since, model_dir)


def recipient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recipients into four segments by open and click rate."""
    return segments.recipient_segments(mail_log(spark, data_dir))


def machine_open_detection(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Score each open and click with the probability that it came from a link scanner."""
    model_dir = store or create_scratch_folder(spark, "model")
    return scanners.detect_scanners(mail_log(spark, data_dir), model_dir)


def human_engagement(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Report each account's opens and clicks, including and excluding link scanner traffic."""
    scored_events = machine_open_detection(spark, data_dir, store=store)
    return scanners.human_engagement(mail_log(spark, data_dir), scored_events)


def bounce_reason_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring reason templates from bounce diagnostics and flag new ones."""
    return bounce_reasons.bounce_reason_templates(mail_log(spark, data_dir))
