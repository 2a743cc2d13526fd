"""Content reports: engagement by subject, link, send hour and user agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, substring_index

from mailtrail.functions.events import (
    count_true_per_column,
    is_event_class,
    safe_divide,
    stage_flags,
)
from mailtrail.functions.json_text import extract_string_fields
from mailtrail.functions.times import utc_hour, utc_weekday
from mailtrail.operators.messages import aggregate_by_message, send_time
from mailtrail.operators.readings import get_read_events
from mailtrail.operators.rows import (
    filter_not_null,
    top_per_group,
    with_column_evaluated_once,
    with_share,
)

_ENGAGEMENT_STAGES = ("delivered", "opened", "clicked")


def top_subjects(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's top subjects by opened messages, breaking ties by fewest deliveries."""
    subject_counts = (
        filter_not_null(log, "account", "subject", "message_id")
        .filter(is_event_class("delivery", "open", "click"))
        .groupBy("account", "subject", "message_id")
        .agg(*stage_flags(_ENGAGEMENT_STAGES))
        .groupBy("account", "subject")
        .agg(*count_true_per_column(_ENGAGEMENT_STAGES))
        .filter("delivered > 0")
    )
    ranked = top_per_group(
        subject_counts, ["account"], [desc("opened"), "delivered", "subject"], top_n
    )
    open_rate = safe_divide("opened", "delivered").alias("open_rate")
    return ranked.select("account", "place", "subject", *_ENGAGEMENT_STAGES, open_rate)


def top_links(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's top links by clicked messages, ignoring query strings and fragments."""
    clicks = with_column_evaluated_once(
        filter_not_null(log.filter(is_event_class("click")), "account", "message_id"),
        "url",
        extract_string_fields(col("event_data"), "link")["link"],
    )
    link_counts = (
        clicks.withColumn(
            "link", substring_index(substring_index("url", "?", 1), "#", 1)
        )
        .filter(col("link") != "")
        .groupBy("account", "link")
        .agg(
            count_distinct("message_id").alias("messages"),
            count("*").alias("click_rows"),
        )
    )
    order_by = [desc("messages"), desc("click_rows"), "link"]
    ranked = top_per_group(link_counts, ["account"], order_by, top_n)
    return ranked.select("account", "place", "link", "messages", "click_rows")


def send_hour_open_rate(log: DataFrame) -> DataFrame:
    """Compute open and click rates of delivered messages by UTC send weekday and hour."""
    messages = aggregate_by_message(log, send_time(), *stage_flags(_ENGAGEMENT_STAGES))
    return (
        filter_not_null(messages.filter("delivered"), "send_time")
        .groupBy(
            utc_weekday("send_time").alias("weekday"),
            utc_hour("send_time").alias("hour"),
        )
        .agg(*count_true_per_column(_ENGAGEMENT_STAGES))
        .withColumns(
            {
                "open_rate": safe_divide("opened", "delivered"),
                "click_rate": safe_divide("clicked", "delivered"),
            }
        )
    )


def user_agent_share(log: DataFrame) -> DataFrame:
    """Compute the share of opens and of clicks per user agent (mail client, proxy or scanner)."""
    counts_by_message = (
        get_read_events(log, "agent")
        .groupBy("event_class", "agent", "message_id")
        .count()
    )
    agent_counts = counts_by_message.groupBy("event_class", "agent").agg(
        F.sum("count").alias("events"), count("message_id").alias("messages")
    )
    return with_share(agent_counts, "events", ["event_class"])
