"""Funnel reports: counts per stage by region, account and campaign."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    when,
)

from mailtrail.folders import materialize
from mailtrail.functions.events import (
    count_true_per_column,
    first_stage_times,
    is_event_class,
    is_stage,
    safe_divide,
    stage_counts,
    sum_per_column,
)
from mailtrail.functions.times import HOUR, event_timestamp, add_micros, utc_day
from mailtrail.operators.conform import declared_class
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.messages import (
    message_counts,
    message_pivot,
    message_stages,
    requested_messages,
)
from mailtrail.operators.rows import filter_not_null
from mailtrail.schema import STAGE_CLASSES, STAGES

_REGION_STAGES = (
    "rejected",
    "sent",
    "bounced",
    "delivered",
    "complained",
    "opened",
    "clicked",
)


def region_funnel(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count events of each class per region, once for every matching request row.

    Regions with no matching events have null counts. Both sides are pre-aggregated and the counts
    multiplied, which avoids a many-to-many join between requests and events.
    """
    request_counts = requests.groupBy("message_id", "region").agg(
        count("*").alias("requests")
    )
    return (
        request_counts.join(message_counts(log), "message_id", "left")
        .groupBy("region")
        .agg(
            *(
                F.sum(col(stage) * col("requests")).alias(stage)
                for stage in _REGION_STAGES
            )
        )
    )


def region_funnel_rates(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Compute funnel counts and rates per region, counting each requested message once.

    A message requested in several regions is assigned to the one that sorts first. Stages are
    counted independently, so a rate can exceed 1 when earlier events are missing.
    """
    return (
        requested_messages(requests)
        .join(message_stages(log), "message_id", "left")
        .groupBy("region")
        .agg(count("*").alias("requested"), *count_true_per_column(STAGES))
        .withColumns(
            {
                "delivery_rate": safe_divide("delivered", "sent"),
                "bounce_rate": safe_divide("bounced", "sent"),
                "open_rate": safe_divide("opened", "delivered"),
                "click_rate": safe_divide("clicked", "delivered"),
            }
        )
    )


def opened_not_clicked(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the follow-up segment: requests whose message was opened but never clicked."""
    opened_only = filter_not_null(message_pivot(log), "message_id").filter(
        "opened > 0 AND clicked = 0"
    )
    request_details = requests.select(
        "message_id",
        col("recipient").alias("request_recipient"),
        "request_time",
        "region",
    )
    return lookup_join(request_details, opened_only, ["message_id"])


def account_day_rollup(log: DataFrame) -> DataFrame:
    """Roll up event counts by account and day, with account subtotals and a grand total.

    `level` distinguishes subtotals from rows whose account or day is null in the data. A message
    can span days, so `messages`, unlike the event counts, is not additive across levels.
    """
    level = (
        when(grouping("account") == 1, "total")
        .when(grouping("day") == 1, "account")
        .otherwise("day")
    )
    return (
        log.groupBy("account", utc_day(event_timestamp()).alias("day"), "message_id")
        .agg(*stage_counts())
        .rollup("account", "day")
        .agg(
            level.alias("level"),
            count_distinct("message_id").alias("messages"),
            *sum_per_column(STAGES),
        )
        .select("level", "account", "day", "messages", *STAGES)
    )


def campaign_funnel(records: DataFrame) -> DataFrame:
    """Count messages reaching each stage per campaign tag; untagged messages get a null campaign.

    This reads typed records because the flat schema has no tags. A message counts toward every
    campaign tagged on any of its records.
    """
    events = records.select(
        col("raw_event.mail.messageId").alias("message_id"),
        declared_class().alias("event_class"),
        col("raw_event.mail.tags")["campaign"].alias("campaigns"),
    )
    campaign_tags = events.select("message_id", explode("campaigns").alias("campaign"))
    return (
        message_stages(events)
        .join(
            filter_not_null(campaign_tags, "campaign").distinct(), "message_id", "left"
        )
        .groupBy("campaign")
        .agg(count("*").alias("messages"), *count_true_per_column(STAGES))
        .withColumns(
            {
                "open_rate": safe_divide("opened", "delivered"),
                "click_rate": safe_divide("clicked", "delivered"),
            }
        )
    )


def ordered_funnel(
    log: DataFrame,
    stages: Sequence[str] = ("sent", "delivered", "opened", "clicked"),
    within_hours: int = 168,
) -> DataFrame:
    """Count messages per account that reach `stages` in order, within `within_hours` of the first.

    A message reaches a stage at its earliest matching event at or after the previous stage. This
    is almost always its first event of that class, which a single aggregation finds. Only messages
    whose first events are out of order are recomputed stage by stage.
    """
    keys = ["account", "message_id"]
    relevant_events = filter_not_null(log, *keys).filter(
        is_event_class(*(STAGE_CLASSES[stage] for stage in stages))
    )
    events = relevant_events.select(
        *keys, "event_class", event_timestamp().alias("moment")
    )
    first_times = materialize(
        events.groupBy(*keys).agg(*first_stage_times(stages)), "firsts"
    )

    order_violations = (
        col(stage) < col(prev_stage) for prev_stage, stage in pairwise(stages)
    )
    is_out_of_order = reduce(or_, order_violations, lit(False)).eqNullSafe(True)
    out_of_order_messages = materialize(
        first_times.filter(is_out_of_order).select(*keys, stages[0]), "disordered"
    )
    recomputed_times = _with_ordered_stage_times(
        events, out_of_order_messages, keys, stages
    )

    deadline = add_micros(stages[0], within_hours * HOUR)
    return (
        filter_not_null(
            first_times.filter(~is_out_of_order).unionByName(recomputed_times),
            stages[0],
        )
        .groupBy("account")
        .agg(
            *(
                _count_conversions(stages[:n], deadline).alias(stage)
                for n, stage in enumerate(stages, 1)
            )
        )
    )


def _with_ordered_stage_times(
    events: DataFrame, messages: DataFrame, keys: list[str], stages: Sequence[str]
) -> DataFrame:
    """Add a timestamp for each later stage to `messages`, which already has the first stage's."""
    message_events = materialize(
        lookup_join(events, messages, keys, "left_semi"), "events"
    )
    for prev_stage, stage in pairwise(stages):
        # Include first-stage events so the join keeps messages with no event for this stage.
        candidates = message_events.filter(is_stage(stages[0]) | is_stage(stage))
        is_in_order = is_stage(stage) & (col("moment") >= col(prev_stage))
        messages = (
            lookup_join(candidates, messages, keys)
            .groupBy(*messages.columns)
            .agg(F.min(when(is_in_order, col("moment"))).alias(stage))
        )
    return messages


def _count_conversions(stages: Sequence[str], deadline: Column) -> Column:
    """Return an aggregate that counts messages reaching all `stages` by their deadline."""
    return count_if(reduce(and_, (col(stage) <= deadline for stage in stages)))
