"""Open and bounce propensity models based on features available at send time."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit, lower, regexp_replace

from mailtrail.folders import materialize
from mailtrail.functions.addresses import addresses, extract_domain
from mailtrail.functions.events import stage_flags
from mailtrail.functions.times import utc_hour
from mailtrail.models.rates import RateModel
from mailtrail.operators.messages import send_time
from mailtrail.operators.rows import aggregate_by_sorting, filter_not_null


class PredictionTarget(NamedTuple):
    """The stage to predict (`label`) from `features`, for messages that reached stage `among`."""

    label: str
    among: str
    features: tuple[str, ...]


OPEN_TARGET = PredictionTarget(
    "opened", "delivered", ("address", "domain", "source", "wording", "hour")
)
BOUNCE_TARGET = PredictionTarget("bounced", "sent", ("address", "domain", "account"))


def build_message_features(log: DataFrame, target: PredictionTarget) -> DataFrame:
    """Return `send_time`, `label` and features per message. Features don't use event outcomes."""
    messages = aggregate_by_sorting(
        filter_not_null(log, "message_id"),
        ["message_id"],
        send_time(),
        F.min(array_min(addresses("mail_to"))).alias("address"),
        *(F.min(name).alias(name) for name in ("account", "source", "subject")),
        *stage_flags([target.label, target.among]),
    )
    derived_columns = {
        "label": col(target.label).cast("int"),
        "domain": extract_domain(col("address")),
        "wording": regexp_replace(lower("subject"), r"\d+", "0"),
        "hour": utc_hour("send_time"),
    }
    return (
        filter_not_null(messages.filter(target.among), "send_time")
        .withColumns(derived_columns)
        .select("message_id", "send_time", "label", *target.features)
    )


def train_and_score(
    log: DataFrame, target: PredictionTarget, cutoff: datetime, root: str
) -> DataFrame:
    """Score the messages sent at or after `cutoff` with the model at `root`.

    If no model exists, one is first trained on the earlier messages and saved to `root`.
    """
    messages = materialize(build_message_features(log, target), "messages")
    is_before_cutoff = col("send_time") < lit(cutoff)
    if not RateModel.is_saved(log.sparkSession, root):
        RateModel.train(messages.filter(is_before_cutoff), target.features, root)
    return _scores(messages.filter(~is_before_cutoff), target, root)


def score_messages(log: DataFrame, target: PredictionTarget, root: str) -> DataFrame:
    """Score the messages of a later load with the model saved at `root`."""
    return _scores(build_message_features(log, target), target, root)


def _scores(messages: DataFrame, target: PredictionTarget, root: str) -> DataFrame:
    scored = RateModel.load(messages.sparkSession, root).score(messages)
    return scored.select("message_id", col("label").alias(target.label), "score")
