"""Classify opens and clicks as link scanner or human activity.

There are no ground-truth labels, but many scanners fetch an email within seconds of delivery.
These fast reads, and clearly slower ones, provide weak labels for a model based on IP, network and
user agent. Timing is not a feature, so the model also detects scanners that arrive late or have no
delivery event, and doesn't flag a person just for being fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from mailtrail.folders import materialize
from mailtrail.functions.events import (
    any_row,
    count_true_per_column,
    is_event_class,
    is_engagement,
    is_stage,
    safe_divide,
    stage_flags,
)
from mailtrail.functions.times import seconds_between
from mailtrail.models.rates import RateModel
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.messages import aggregate_by_message
from mailtrail.operators.readings import get_read_events
from mailtrail.operators.rows import filter_not_null

_FEATURES = ("ip", "network", "agent")


def detect_scanners(
    log: DataFrame, root: str, machine_seconds: float = 5, human_seconds: float = 60
) -> DataFrame:
    """Return each open and click in `log` with a `machine_score` from the model at `root`.

    If no model exists, one is first trained on `log` and saved to `root`. Reads within
    `machine_seconds` of delivery are labeled as scanners, and those after `human_seconds` as human.
    """
    if RateModel.is_saved(log.sparkSession, root):
        return _classify_reads(
            _reads_with_delivery_lag(log), RateModel.load(log.sparkSession, root)
        )
    reads = materialize(_reads_with_delivery_lag(log), "readings")
    delay = col("seconds_since_delivery")
    label = when(F.abs(delay) <= machine_seconds, 1).when(delay >= human_seconds, 0)
    model = RateModel.train(
        filter_not_null(reads.withColumn("label", label), "label"), _FEATURES, root
    )
    return _classify_reads(reads, model)


def human_engagement(log: DataFrame, classified_reads: DataFrame) -> DataFrame:
    """Count opened and clicked messages per account, with and without scanner activity."""
    columns = ["account", "message_id", "event_class"]
    events = classified_reads.select(*columns, "is_machine").unionByName(
        log.filter(is_event_class("delivery")).select(*columns),
        allowMissingColumns=True,
    )
    human_flags = (
        any_row(is_stage(stage) & ~col("is_machine")).alias(f"human_{stage}")
        for stage in ("opened", "clicked")
    )
    return (
        filter_not_null(events, "message_id")
        .groupBy("account", "message_id")
        .agg(*stage_flags(["delivered", "opened", "clicked"]), *human_flags)
        .groupBy("account")
        .agg(
            *count_true_per_column(
                ["delivered", "opened", "clicked", "human_opened", "human_clicked"]
            )
        )
        .withColumn("human_open_rate", safe_divide("human_opened", "delivered"))
        .withColumn("human_click_rate", safe_divide("human_clicked", "delivered"))
    )


def _reads_with_delivery_lag(log: DataFrame) -> DataFrame:
    ip = col("ip")
    network = when(ip.contains(":"), substring_index(ip, ":", 4)).otherwise(
        substring_index(ip, ".", 3)
    )
    reads = get_read_events(log, "ip", "agent").select(
        "message_id", "account", "event_class", "completion_time", "ip", "agent"
    )
    deliveries = aggregate_by_message(
        log.filter(is_event_class("delivery")),
        F.min("completion_time").alias("delivered_at"),
    )
    return (
        lookup_join(
            reads,
            deliveries,
            ["message_id"],
            "left",
            weigh_by=log.filter(is_engagement()),
        )
        .withColumn("network", network)
        .withColumn(
            "seconds_since_delivery", seconds_between("delivered_at", "completion_time")
        )
        .drop("delivered_at")
    )


def _classify_reads(reads: DataFrame, model: RateModel) -> DataFrame:
    scored = (
        model.score(reads).withColumnRenamed("score", "machine_score").drop("network")
    )
    return scored.withColumn("is_machine", col("machine_score") > 0.5)
