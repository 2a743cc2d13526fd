"""Per-message views of the event and request tables, used as inputs to the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mailtrail.functions.addresses import max_array
from mailtrail.functions.events import (
    first_stage_times,
    is_stage,
    stage_counts,
    stage_flags,
    sum_per_column,
)
from mailtrail.functions.times import event_timestamp, parse_iso_timestamp
from mailtrail.operators.rows import aggregate_by_sorting, filter_not_null
from mailtrail.schema import STAGES

_INDICATORS = (
    "rejected",
    "sent",
    "delivered",
    "bounced",
    "opened",
    "complained",
    "clicked",
)


def event_indicators(events: DataFrame) -> DataFrame:
    """Return each event's recipients, best available timestamp and a 0/1 indicator per class."""
    return events.select(
        "message_id",
        col("mail_to").alias("recipient"),
        event_timestamp().alias("completion_time"),
        *(when(is_stage(stage), 1).otherwise(0).alias(stage) for stage in _INDICATORS),
    )


def message_pivot(events: DataFrame) -> DataFrame:
    """Return one row per message with its recipients, latest timestamp and event counts by class.

    Events with a null message id are grouped into one row. If a message's events have different
    recipient lists, the maximum list is used. That requires a sort-based aggregation, so events
    are pre-aggregated with a hash aggregation first.
    """
    pre_aggregated = events.groupBy("message_id", "mail_to").agg(
        F.max(event_timestamp()).alias("latest"), *stage_counts()
    )
    return aggregate_by_sorting(
        pre_aggregated,
        ["message_id"],
        max_array("mail_to").alias("recipient"),
        F.max("latest").alias("completion_time"),
        *sum_per_column(STAGES),
    )


def message_counts(events: DataFrame) -> DataFrame:
    """Return a cheaper, streaming-compatible `message_pivot` without recipients or null ids."""
    return aggregate_by_message(
        events, F.max(event_timestamp()).alias("completion_time"), *stage_counts()
    )


def message_stages(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Flag which stages each message reached."""
    return aggregate_by_message(events, *stage_flags(stages))


def message_stage_times(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return when each message first reached each stage, in columns such as `opened_at`."""
    return aggregate_by_message(
        with_event_time(events), *first_stage_times(stages, "_at")
    )


def requested_messages(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by message id, taking the minimum region and earliest request time."""
    return aggregate_by_message(
        requests,
        F.min("region").alias("region"),
        F.min("request_time").alias("request_time"),
    )


def aggregate_by_message(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by message id, excluding rows where it is null."""
    return filter_not_null(df, "message_id").groupBy("message_id").agg(*aggregates)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add a `moment` column with each event's best available timestamp."""
    return events.withColumn("moment", event_timestamp())


def send_time() -> Column:
    """Return an aggregate expression for the earliest parseable `mail_time` of a message."""
    return F.min(parse_iso_timestamp(col("mail_time"))).alias("send_time")
