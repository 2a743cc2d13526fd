"""Operators that explode events into one row per recipient address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    posexplode,
    transform,
    trim,
    try_variant_get,
    when,
)

from mailtrail.functions.addresses import extract_domain, normalized
from mailtrail.functions.events import is_event_class, is_hard_bounce
from mailtrail.functions.json_text import parse_json_value, string_or_null
from mailtrail.operators.rows import filter_not_null, with_column_evaluated_once

_FEEDBACK_ENTRIES_SCHEMA = "array<struct<emailAddress: string, action: string, status: string, diagnosticCode: string>>"


def explode_addresses(
    df: DataFrame, recipients_col: Column | str = "mail_to"
) -> DataFrame:
    """Explode a recipient list into one row per non-empty, normalized `address`.

    Duplicate addresses are kept. This keeps the step in whole-stage codegen and suits reports that
    use distinct counts; to count rows, explode `functions.addresses.addresses` instead.
    """
    exploded = df.withColumn("address", explode(recipients_col))
    return exploded.filter(trim("address") != "").withColumn(
        "address", normalized(col("address"))
    )


def explode_domains(df: DataFrame) -> DataFrame:
    """Apply `explode_addresses` and add each address's `domain`, dropping addresses without one."""
    return (
        explode_addresses(df)
        .withColumn("domain", extract_domain(col("address")))
        .filter("domain != ''")
    )


def feedback_recipients(events: DataFrame) -> DataFrame:
    """One row per recipient named by a bounce or complaint, with status and diagnostic text."""
    parsed = with_column_evaluated_once(
        events.filter(is_event_class("bounce", "complaint")),
        "entries",
        parse_json_value(col("event_recipients"), _FEEDBACK_ENTRIES_SCHEMA),
    )
    event_cols = [
        "message_id",
        "event_class",
        "event_type",
        "event_subclass",
        "completion_time",
    ]
    return (
        parsed.filter(forall("entries", lambda entry: entry.isNotNull()))
        .select(*event_cols, posexplode("entries").alias("position", "entry"))
        .select(
            *event_cols,
            (col("position") + 1).alias("entry_no"),
            normalized(col("entry.emailAddress")).alias("address"),
            "entry.action",
            "entry.status",
            col("entry.diagnosticCode").alias("diagnostic"),
        )
    )


def suppression_events(events: DataFrame) -> DataFrame:
    """Return one row per complaint or hard bounce address, with account, event class and time."""
    suppressions = filter_not_null(events, "account", "completion_time").filter(
        is_event_class("complaint") | is_hard_bounce()
    )
    return explode_addresses(suppressions, feedback_entries()).select(
        "account", "address", "event_class", "completion_time"
    )


def outcomes_by_address(events: DataFrame) -> DataFrame:
    """Explode deliveries and bounces into one row per `address` listed in the event itself.

    A message can be delivered to one of its recipients and bounce for another.
    """
    recipients = when(is_event_class("bounce"), feedback_entries()).otherwise(
        delivered_entries()
    )
    return explode_addresses(
        events.filter(is_event_class("delivery", "bounce")), recipients
    )


def feedback_entries() -> Column:
    """Extract the addresses from `event_recipients`; entries without an address become null."""
    return transform(
        parse_json_value(col("event_recipients"), "array<variant>"),
        lambda entry: string_or_null(
            try_variant_get(entry, "$.emailAddress", "variant")
        ),
    )


def delivered_entries() -> Column:
    """Extract the `recipients` array from the event payload; non-string entries become null."""
    payload = parse_json_value(col("event_data"), "struct<recipients: array<variant>>")
    return transform(payload["recipients"], string_or_null)
