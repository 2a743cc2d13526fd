"""Shared transformation that conforms typed records of any event class to one flat schema.

Input records have the columns `folder`, `file_uri` and `raw_event`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    lower,
    map_contains_key,
    when,
)

from mailtrail.functions.json_text import (
    is_json_object,
    parse_json_value,
    unescape_surrogate_pairs,
)
from mailtrail.functions.lineage import file_origin
from mailtrail.functions.times import parse_iso_timestamp
from mailtrail.operators.rows import with_column_evaluated_once
from mailtrail.schema import (
    EVENT_CLASSES,
    FLAT_COLUMNS,
    LOG_COLUMN_RENAMES,
    input_schema,
)
from mailtrail.session import built_once

# The subset of the input schema that `conform` reads.
CONFORM_INPUT_SCHEMA = input_schema(
    ["timestamp", "source", "sendingAccountId", "messageId", "commonHeaders"]
)


class _FeedbackKeys(NamedTuple):
    type: str
    subtype: str
    recipients: str


# Payload keys for bounce and complaint feedback, as named by the email service.
_BOUNCE = _FeedbackKeys("bounceType", "bounceSubType", "bouncedRecipients")
_COMPLAINT = _FeedbackKeys(
    "complaintSubType", "complaintFeedbackType", "complainedRecipients"
)


def class_payload(event: Column, event_class: Column) -> Column:
    """Return the field of `event` named by `event_class`, or null for an unknown class."""
    return coalesce(*(when(event_class == name, event[name]) for name in EVENT_CLASSES))


def declared_class() -> Column:
    """Return the event class declared in the record, which may differ from its folder."""
    return lower("raw_event.eventType")


@built_once
def is_usable() -> Column:
    """Check that the payload for the record's folder is a JSON object, as `conform` requires."""
    return is_json_object(class_payload(col("raw_event"), col("folder")))


def conform(
    records: DataFrame, keep: Sequence[str] = (), load_time: Column | None = None
) -> DataFrame:
    """Return the `keep` input columns followed by the 18 flat columns for each usable record.

    The folder determines which payload is read; the declared type only populates `event_class`.
    `etl_time` is set to `load_time`, which defaults to the start of the query or micro-batch.
    """
    return flatten(records, keep, load_time).filter("usable").drop("usable")


def flatten(
    records: DataFrame, keep: Sequence[str] = (), load_time: Column | None = None
) -> DataFrame:
    """Flatten records like `conform`, but append a `usable` flag instead of filtering."""
    projected = records.select(*dict.fromkeys([*keep, "file_uri"]), *_record_columns())
    etl_time = current_timestamp() if load_time is None else load_time
    return (
        with_column_evaluated_once(projected, "_members", _payload_map())
        .withColumns({"etl_time": etl_time, **_derived_columns()})
        .select(*keep, *FLAT_COLUMNS, "usable")
    )


def to_log_schema(flat_records: DataFrame) -> DataFrame:
    """Rename the flat columns to match the event table schema used by the reports."""
    return flat_records.withColumnsRenamed(LOG_COLUMN_RENAMES)


@built_once
def _record_columns() -> tuple[Column, ...]:
    """Return the flat columns that are read directly from record fields."""
    mail = col("raw_event.mail")
    return (
        declared_class().alias("event_class"),
        mail["timestamp"].alias("timestamp"),
        mail["source"].alias("source"),
        mail["sendingAccountId"].alias("account"),
        mail["messageId"].alias("message_id"),
        col("raw_event.mail.commonHeaders.*"),
        class_payload(col("raw_event"), col("folder")).alias("event_data"),
    )


@built_once
def _payload_map() -> Column:
    """Parse the payload as a map, which unlike a struct distinguishes nulls from missing keys."""
    return parse_json_value(col("event_data"), "map<string, string>")


@built_once
def _derived_columns() -> dict[str, Column]:
    """Return the flat columns derived from the payload map and the source file URI."""
    payload = col("_members")
    return {
        "usable": payload.isNotNull(),
        "event_time": coalesce(payload["timestamp"], lit("")),
        "completion_time": parse_iso_timestamp(payload["timestamp"]),
        **_feedback_columns(payload),
        **file_origin(col("file_uri")),
    }


def _feedback_columns(payload: Column) -> dict[str, Column]:
    """Extract the feedback type, subtype and recipients, based on which type key is present.

    Complaints take precedence over bounces. A null type or subtype becomes 'none', and a missing
    one becomes ''.
    """

    def extract_label(key: str) -> Column:
        label = coalesce(lower(payload[key]), lit("none"))
        return when(map_contains_key(payload, key), label)

    def get_feedback_field(
        extract: Callable[[_FeedbackKeys], Column], default: str
    ) -> Column:
        value = when(
            map_contains_key(payload, _COMPLAINT.type), extract(_COMPLAINT)
        ).when(map_contains_key(payload, _BOUNCE.type), extract(_BOUNCE))
        return coalesce(value, lit(default))

    recipients = get_feedback_field(lambda keys: payload[keys.recipients], "[]")
    return {
        "event_type": get_feedback_field(lambda keys: extract_label(keys.type), ""),
        "event_subclass": get_feedback_field(
            lambda keys: extract_label(keys.subtype), ""
        ),
        "event_recipients": unescape_surrogate_pairs(recipients),
    }
