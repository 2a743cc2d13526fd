"""Open and click events with reader attributes parsed from their payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from mailtrail.functions.addresses import empty_to_null, normalized
from mailtrail.functions.events import is_engagement
from mailtrail.functions.json_text import extract_string_fields
from mailtrail.operators.rows import with_column_evaluated_once

# Maps each reader attribute to its JSON payload field.
_TRAIT_FIELDS = {"ip": "ipAddress", "agent": "userAgent"}


def get_read_events(events: DataFrame, *traits: str) -> DataFrame:
    """Return opens and clicks with a column for each reader attribute in `traits`: 'ip' or 'agent'.

    An attribute is null unless its payload field is a non-empty string. `agent` is the lowercased
    user agent name without its version.
    """
    fields = extract_string_fields(
        col("event_data"), *(_TRAIT_FIELDS[trait] for trait in traits)
    )
    parsed = with_column_evaluated_once(
        events.filter(is_engagement()), "_reader", fields
    )
    return parsed.withColumns({trait: _extract_trait(trait) for trait in traits}).drop(
        "_reader"
    )


def _extract_trait(trait: str) -> Column:
    text = col("_reader")[_TRAIT_FIELDS[trait]]
    return empty_to_null(
        normalized(substring_index(text, "/", 1)) if trait == "agent" else text
    )
