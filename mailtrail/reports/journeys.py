"""Message journey reports: event order, status, anomalies and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from mailtrail.functions.events import (
    any_row,
    is_event_class,
    is_engagement,
    stage_flags,
)
from mailtrail.functions.times import seconds_between
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.messages import (
    message_stage_times,
    aggregate_by_message,
    requested_messages,
    with_event_time,
)
from mailtrail.operators.percentiles import exact_percentiles
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import aggregate_by_sorting, filter_not_null, with_share
from mailtrail.operators.running import MAX, SUM, with_running_aggregate
from mailtrail.schema import JOURNEY_ORDER, STAGES

# Start and end timestamp columns for each journey step.
_STEPS = {
    "request_to_send": ("request_time", "sent_at"),
    "send_to_delivery": ("sent_at", "delivered_at"),
    "delivery_to_open": ("delivered_at", "opened_at"),
    "open_to_click": ("opened_at", "clicked_at"),
}

# SQL predicate for each anomaly, evaluated on a message's stage flags.
_ANOMALIES = {
    "no_send": "(delivered OR bounced OR opened OR clicked OR complained) AND NOT sent",
    "no_outcome": "sent AND NOT (delivered OR bounced OR rejected)",
    "read_undelivered": "(opened OR clicked) AND NOT delivered",
    "click_without_open": "clicked AND NOT opened",
    "delivered_and_bounced": "delivered AND bounced",
}


def customer_journey(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return each address's requested messages with a step number and stage timestamps.

    Steps are ordered by request time, nulls last. Messages without events are retained, and all
    addresses of a message share its stage timestamps.
    """
    recipient_requests = explode_addresses(
        filter_not_null(requests, "message_id"), "recipient"
    )
    messages = aggregate_by_sorting(
        recipient_requests,
        ["address", "message_id"],
        F.min("request_time").alias("request_time"),
        F.min("region").alias("region"),
    )
    order_by = [isnull("request_time"), "request_time", "message_id"]
    steps = with_running_aggregate(messages, "step", SUM, lit(1), ["address"], order_by)
    journeys = lookup_join(
        steps,
        message_stage_times(log),
        ["message_id"],
        "left",
        weigh_by=recipient_requests,
    )
    time_columns = (f"{stage}_at" for stage in STAGES)
    return journeys.select(
        "address", "message_id", "step", "request_time", "region", *time_columns
    )


def message_status(log: DataFrame) -> DataFrame:
    """Return the latest event per message, breaking ties in favor of the later journey stage."""
    event_classes = lit(list(JOURNEY_ORDER))
    status = struct(
        "moment",
        array_position(event_classes, col("event_class")).cast("int").alias("stage"),
        "event_type",
        "event_subclass",
    )
    events = with_event_time(
        filter_not_null(log, "message_id").filter(is_event_class(*JOURNEY_ORDER))
    )
    return aggregate_by_sorting(
        events, ["message_id"], F.max(status).alias("last")
    ).select(
        "message_id",
        element_at(event_classes, col("last.stage")).alias("status"),
        col("last.moment").alias("status_time"),
        "last.event_type",
        "last.event_subclass",
    )


def journey_paths(log: DataFrame) -> DataFrame:
    """Count messages per sequence of event classes, such as 'send>delivery>open'.

    Each class appears once, at its first occurrence, so the aggregation holds seven timestamps
    per message instead of collecting its events.
    """
    first_event_times = aggregate_by_message(
        with_event_time(log.filter(is_event_class(*JOURNEY_ORDER))),
        *(
            F.min(when(is_event_class(name), col("moment"))).alias(name)
            for name in JOURNEY_ORDER
        ),
    )
    stage_structs = (
        struct(
            col(name).alias("moment"),
            lit(stage).alias("stage"),
            when(col(name).isNotNull(), name).alias("name"),
        )
        for stage, name in enumerate(JOURNEY_ORDER)
    )
    path = concat_ws(">", sort_array(array(*stage_structs))["name"])
    path_counts = (
        first_event_times.filter(coalesce(*JOURNEY_ORDER).isNotNull())
        .groupBy(path.alias("path"))
        .agg(count("*").alias("messages"))
    )
    return with_share(path_counts, "messages")


def journey_anomalies(log: DataFrame) -> DataFrame:
    """Return one row per message and anomaly, covering missing and contradictory events."""
    messages = aggregate_by_message(
        log, F.max("etl_time").alias("last_loaded"), *stage_flags()
    )
    anomalies = array(
        *(when(expr(predicate), name) for name, predicate in _ANOMALIES.items())
    )
    return filter_not_null(
        messages.select(
            "message_id", explode(anomalies).alias("anomaly"), "last_loaded"
        ),
        "anomaly",
    )


def stage_latency_percentiles(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 latency in seconds per region and journey step.

    Latency is measured between the first events of two stages. Negative durations, caused by
    missing events or clock skew, are excluded.
    """
    stage_times = message_stage_times(log, ["sent", "delivered", "opened", "clicked"])
    steps = (
        struct(lit(name).alias("stage"), seconds_between(start, end).alias("seconds"))
        for name, (start, end) in _STEPS.items()
    )
    durations = (
        requested_messages(requests)
        .join(stage_times, "message_id")
        .select("region", inline(array(*steps)))
        .filter("seconds >= 0")
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = exact_percentiles(durations, ["region", "stage"], "seconds", levels)
    return percentiles.withColumnRenamed("count", "messages")


def click_open_attribution(log: DataFrame) -> DataFrame:
    """Match each distinct click time of a message to the latest open at or before it.

    The as-of join uses a running maximum over the message's timeline to avoid generating
    click-open pairs.
    """
    timeline = (
        filter_not_null(log.filter(is_engagement()), "message_id", "completion_time")
        .groupBy("message_id", "completion_time")
        .agg(
            count_if(is_event_class("click")).alias("click_rows"),
            any_row(is_event_class("open")).alias("opened"),
        )
    )
    opened_at = when(col("opened"), col("completion_time"))
    return (
        with_running_aggregate(
            timeline, "open_time", MAX, opened_at, ["message_id"], ["completion_time"]
        )
        .filter("click_rows > 0")
        .select(
            "message_id",
            col("completion_time").alias("click_time"),
            "click_rows",
            "open_time",
            seconds_between("open_time", "completion_time").alias("seconds_since_open"),
        )
    )
