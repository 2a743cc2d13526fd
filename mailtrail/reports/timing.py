"""Reports on time to open and on engagement by send frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    floor,
    greatest,
    lit,
    product,
    when,
)

from mailtrail.functions.events import (
    count_true_per_column,
    first_stage_times,
    is_event_class,
    safe_divide,
    stage_flags,
    sum_per_column,
)
from mailtrail.functions.times import (
    HOUR,
    micros_between,
    trailing_days_window,
    utc_day,
)
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import filter_not_null


def time_to_open_curve(log: DataFrame) -> DataFrame:
    """Estimate each account's cumulative open rate at the end of each hour after delivery.

    A simple ratio underestimates the rate because recent messages have had less time to be
    opened. This uses the Kaplan-Meier estimator: unopened messages are right-censored at the
    latest load time and count as at risk (`waiting`) only in hours that have started by then.
    Hours are zero-based, and an open timestamped before its delivery falls in hour 0. Only hours
    with an open are returned. The windows run over hourly aggregates, not individual messages.
    """
    events = filter_not_null(
        log.filter(is_event_class("delivery", "open")), "account", "message_id"
    )
    messages = (
        events.withColumn("moment", col("completion_time"))
        .groupBy("account", "message_id")
        .agg(*first_stage_times(["delivered", "opened"], "_at"))
    )
    observation_end = coalesce("opened_at", log.agg(F.max("etl_time")).scalar())
    hour = floor(
        greatest(micros_between("delivered_at", observation_end), lit(0)) / HOUR
    )
    hourly_counts = (
        filter_not_null(messages, "delivered_at")
        .withColumn("hour", hour)
        .groupBy("account", "hour")
        .agg(count("*").alias("leaving"), count("opened_at").alias("opened"))
    )
    account_window = Window.partitionBy("account")
    survival = product(1 - safe_divide("opened", "waiting")).over(
        account_window.orderBy("hour")
    )
    return (
        hourly_counts.withColumn(
            "waiting", F.sum("leaving").over(account_window.orderBy(desc("hour")))
        )
        .filter("opened > 0")
        .select(
            "account", "hour", "waiting", "opened", (1 - survival).alias("opened_share")
        )
    )


def send_frequency_response(log: DataFrame, days: int = 7) -> DataFrame:
    """Compute open, click and complaint rates by the recipient's deliveries in the prior `days`.

    A delivery is one message to one address, dated by the UTC day of its first delivery event.
    `recent_deliveries` counts deliveries across all accounts, excluding the current day. For the
    first `days` days from the log's earliest load, the count may be incomplete and `full_history`
    is false. The window runs over one row per address and day, so high-volume addresses such as
    mailing lists don't cause skew.
    """
    response_stages = ("opened", "clicked", "complained")
    events = filter_not_null(
        log.filter(is_event_class("delivery", "open", "click", "complaint")),
        "message_id",
    )
    delivered_at = F.min(when(is_event_class("delivery"), col("completion_time")))
    deliveries = (
        explode_addresses(events)
        .groupBy("address", "message_id")
        .agg(utc_day(delivered_at).alias("day"), *stage_flags(response_stages))
    )
    daily_counts = (
        filter_not_null(deliveries, "day")
        .groupBy("address", "day")
        .agg(count("*").alias("delivered"), *count_true_per_column(response_stages))
    )
    recent_count = F.sum("delivered").over(
        trailing_days_window("address", "day", days + 1)
    ) - col("delivered")
    full_history_start = log.agg(date_add(utc_day(F.min("etl_time")), days)).scalar()
    return (
        daily_counts.withColumns(
            {
                "recent_deliveries": recent_count,
                "full_history": col("day") >= full_history_start,
            }
        )
        .groupBy("recent_deliveries", "full_history")
        .agg(*sum_per_column(["delivered", *response_stages]))
        .withColumns(
            {
                "open_rate": safe_divide("opened", "delivered"),
                "click_rate": safe_divide("clicked", "delivered"),
                "complaint_rate": safe_divide("complained", "delivered"),
            }
        )
    )
