"""Email address normalization. Reports compare addresses trimmed and lowercased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    substring_index,
    transform,
    trim,
    when,
)


def normalized(text: Column) -> Column:
    """Lowercase `text` and trim leading and trailing spaces. Other whitespace is preserved."""
    return lower(trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def addresses(recipients: Column | str) -> Column:
    """Normalize and deduplicate a recipient array, dropping null and empty entries."""
    return array_distinct(
        F.filter(transform(recipients, normalized), lambda x: x != "")
    )


def extract_domain(address: Column) -> Column:
    """Return the text after the last '@', or null if there is no '@'."""
    return when(address.contains("@"), substring_index(address, "@", -1))


def max_array(array_col: Column | str) -> Column:
    """Aggregate to the maximum array in code point order, sorting null elements after any string.

    Spark sorts null elements first, so they are encoded as the byte 0xFF, which UTF-8 never uses.
    """
    sentinel = lit(b"\xff")
    encoded = transform(array_col, lambda x: coalesce(x.cast("binary"), sentinel))
    return transform(F.max(encoded), lambda x: when(x != sentinel, x.cast("string")))
