"""Fast metrics based on sketches, sampling and frequency counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    xxhash64,
)

from mailtrail.functions.events import is_event_class, is_engagement
from mailtrail.functions.json_text import parse_json_value
from mailtrail.functions.times import trailing_days_window, utc_day
from mailtrail.operators.messages import message_stages, requested_messages
from mailtrail.operators.readings import get_read_events
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import (
    filter_not_null,
    with_column_evaluated_once,
    with_share,
)

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile sketch of this size has a rank error below 0.1% and uses about 100 kB.
_KLL_SIZE = 4096


def approx_rolling_reach(log: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct engaged addresses per account, daily and over the trailing `days` days.

    One HyperLogLog sketch per account and day is merged over the window, so the events are scanned
    once and no addresses are shuffled.
    """
    daily_sketches = (
        explode_addresses(
            filter_not_null(log.filter(is_engagement()), "account", "completion_time")
        )
        .groupBy("account", utc_day("completion_time").alias("day"))
        .agg(hll_sketch_agg("address", _HLL_PRECISION).alias("readers"))
    )
    rolling_sketch = hll_union_agg("readers").over(
        trailing_days_window("account", "day", days)
    )
    return daily_sketches.select(
        "account",
        "day",
        hll_sketch_estimate("readers").alias("readers_day"),
        hll_sketch_estimate(rolling_sketch).alias("readers_week"),
    )


def approx_delivery_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 delivery latency in milliseconds per account.

    A KLL sketch retains the original 64-bit values, so each estimate is an observed latency.
    """
    payload = parse_json_value(
        col("event_data"), "struct<processingTimeMillis: bigint>"
    )
    latencies = with_column_evaluated_once(
        log.filter(is_event_class("delivery")),
        "millis",
        payload["processingTimeMillis"],
    )
    sketches = (
        latencies.filter("millis >= 0")
        .groupBy("account")
        .agg(
            count("*").alias("deliveries"),
            kll_sketch_agg_bigint("millis", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}_ms"
        )
        for percentile in (50, 95, 99)
    )
    return sketches.select("account", "deliveries", *quantiles)


def frequent_reader_ips(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for IPs that account for at least `min_share` of all opens and clicks."""
    counts = (
        filter_not_null(get_read_events(log, "ip"), "ip")
        .groupBy("ip")
        .agg(count("*").alias("events"))
    )
    return with_share(counts, "events").filter(col("share") >= min_share).drop("share")


def sampled_region_funnel(
    requests: DataFrame, log: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the message funnel per region by sampling one in every `one_in` messages.

    Sampling by message ID hash selects the same messages from both tables without a join, keeps
    all events of each sampled message, and filters out the rest before the shuffle.
    """
    stages = ("delivered", "bounced", "opened", "clicked")
    is_sampled = pmod(xxhash64(lit(seed), "message_id"), lit(one_in)) == 0
    return (
        requested_messages(requests)
        .withColumn("requested", is_sampled)
        .join(message_stages(log.filter(is_sampled), stages), "message_id", "left")
        .groupBy("region")
        .agg(
            *((count_if(flag) * one_in).alias(flag) for flag in ("requested", *stages))
        )
    )
