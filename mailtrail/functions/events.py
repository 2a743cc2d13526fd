"""Predicates and aggregate expressions over the `event_class` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    octet_length,
    sha2,
    try_divide,
    unhex,
    when,
)

from mailtrail.schema import STAGE_CLASSES, STAGES


def is_event_class(*classes: str) -> Column:
    """Match events whose class is in `classes`; case- and whitespace-sensitive."""
    return col("event_class").isin(*classes)


def is_stage(stage: str) -> Column:
    """Match events that count toward a report column such as 'opened'."""
    return is_event_class(STAGE_CLASSES[stage])


def is_engagement() -> Column:
    """Match open and click events."""
    return is_event_class("open", "click")


def is_hard_bounce() -> Column:
    """Match permanent bounces."""
    return is_event_class("bounce") & (col("event_type") == "permanent")


def is_soft_bounce() -> Column:
    """Match transient bounces, such as those caused by a full mailbox."""
    return is_event_class("bounce") & (col("event_type") == "transient")


def any_row(condition: Column) -> Column:
    """Return an aggregate that is true if any row meets `condition`. It is never null."""
    return coalesce(bool_or(condition), lit(False))


def stage_counts(stages: Sequence[str] = STAGES) -> list[Column]:
    """Return aggregates that count the events in each stage."""
    return [count_if(is_stage(stage)).alias(stage) for stage in stages]


def stage_flags(stages: Sequence[str] = STAGES) -> list[Column]:
    """Return aggregates that flag whether each stage was reached."""
    return [any_row(is_stage(stage)).alias(stage) for stage in stages]


def first_stage_times(stages: Sequence[str] = STAGES, suffix: str = "") -> list[Column]:
    """Return aggregates for each stage's earliest `moment`, aliased as its name plus `suffix`."""
    event_time = col("moment")
    return [
        F.min(when(is_stage(stage), event_time)).alias(stage + suffix)
        for stage in stages
    ]


def count_true_per_column(flags: Sequence[str]) -> list[Column]:
    """Return aggregates that count the true values in each column, keeping its name."""
    return [count_if(flag).alias(flag) for flag in flags]


def sum_per_column(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that sum each column, keeping its name."""
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is 0."""
    return try_divide(numerator, denominator)


def event_fingerprint() -> Column:
    """Return the 32-byte SHA-256 of message id, class and payload that identifies an event.

    Length prefixes make field boundaries unambiguous and distinguish null from empty classes.
    """
    event_key = concat_ws(
        ":",
        octet_length("message_id"),
        coalesce(octet_length("event_class"), lit(-1)),
        "message_id",
        "event_class",
        "event_data",
    )
    return unhex(sha2(event_key, 256))
