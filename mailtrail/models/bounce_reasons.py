"""Mine recurring bounce reasons from free-text diagnostics.

Mail servers generate diagnostics from templates, which are recovered in two steps without pairwise
comparison. First, obvious variables such as addresses and numbers are masked, leaving few distinct
texts. Then, positions where many distinct tokens occur between the same two neighbors are also
treated as variables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from mailtrail.folders import materialize
from mailtrail.functions.addresses import empty_to_null, extract_domain
from mailtrail.functions.events import is_event_class
from mailtrail.functions.times import DAY, add_micros
from mailtrail.operators.joins import lookup_join
from mailtrail.operators.recipients import feedback_recipients
from mailtrail.operators.rows import with_share

# Matches the diagnostic prefix: its type, the reply code and the enhanced status code.
_SMTP_CODE_PATTERN = (
    r"(?i)\A\s*(?:[a-z-]+;\s*)?(?:([245]\d\d)\b[ -]*)?([245]\.\d{1,3}\.\d{1,3}\b)?"
)

# A token that contains a pattern is replaced by its placeholder. Patterns are applied in order.
_MASK_PATTERNS = {
    "<url>": r"://",
    "<address>": r"@",
    "<ip>": r"\d\.\d{1,3}\.\d{1,3}\.\d",
    "<host>": r"[a-z\d]\.[a-z]{2}",
    "<n>": r"\d",
}
_WILDCARD = "<*>"

# Matches a masked line that only records a relay hop.
_RELAY_TRACE_PATTERN = r"\A(?:received: .*|(?:(?:hop|relay|via|from|by|<n>):? )+(?:<host>|<ip>)(?: <host>| <ip>)*)\z"


def bounce_reason_templates(
    log: DataFrame, min_variants: int = 8, new_within_days: int = 21
) -> DataFrame:
    """Return counts, time range and the shortest example for each reply `code` and `template`.

    A position becomes a wildcard once it has at least `min_variants` distinct tokens. `is_new`
    marks templates first seen within `new_within_days` of the latest bounce.
    """
    diagnostics = materialize(_mask_diagnostics(log), "diagnostics")
    templates = _mine_templates(
        diagnostics.select("code", "wording").distinct(), min_variants
    )
    shortest_diagnostic = F.min(struct(length("diagnostic"), "diagnostic"))[
        "diagnostic"
    ]
    reasons = (
        lookup_join(
            diagnostics, materialize(templates, "templates"), ["code", "wording"]
        )
        .groupBy(empty_to_null(col("code")).alias("code"), "template")
        .agg(
            count("*").alias("bounces"),
            count_distinct("message_id").alias("messages"),
            count_distinct("domain").alias("domains"),
            F.min("completion_time").alias("first_seen"),
            F.max("completion_time").alias("last_seen"),
            shortest_diagnostic.alias("example"),
        )
    )
    reasons = materialize(reasons, "reasons")
    recency_cutoff = reasons.agg(
        add_micros(F.max("last_seen"), -new_within_days * DAY)
    ).scalar()
    is_new = (col("first_seen") >= recency_cutoff).eqNullSafe(True)
    return with_share(reasons, "bounces").withColumn("is_new", is_new)


def _mask_diagnostics(log: DataFrame) -> DataFrame:
    text = col("diagnostic")
    codes = (regexp_extract(text, _SMTP_CODE_PATTERN, group) for group in (1, 2))
    masked = lower(regexp_replace(text, _SMTP_CODE_PATTERN, ""))
    for placeholder, pattern in _MASK_PATTERNS.items():
        masked = regexp_replace(masked, rf"(?<!\S)\S*{pattern}\S*", placeholder)
    lines = regexp_extract_all(
        regexp_replace(masked, r"\h+", " "), lit(r"\S(?:.*\S)?"), 0
    )

    def is_reason_line(line: Column, index: Column) -> Column:
        return (index == 0) | ~line.rlike(_RELAY_TRACE_PATTERN)

    return (
        feedback_recipients(log.filter(is_event_class("bounce")))
        .filter(text.rlike(r"\S"))
        .select(
            "message_id",
            "completion_time",
            "diagnostic",
            extract_domain(col("address")).alias("domain"),
            trim(concat_ws(" ", *codes)).alias("code"),
            array_join(F.filter(array_distinct(lines), is_reason_line), " ").alias(
                "wording"
            ),
        )
    )


def _mine_templates(masked_texts: DataFrame, min_variants: int) -> DataFrame:
    """Derive a `template` per `code` and `wording`. Each collected group covers only one text."""
    position = col("place")
    prev_token, next_token = (
        coalesce(get("words", position + offset), lit("")) for offset in (-1, 1)
    )
    tokens = (
        masked_texts.select(
            "code",
            sha2("wording", 256).alias("text_id"),
            split("wording", " ").alias("words"),
        )
        .select("*", posexplode("words").alias("place", "word"))
        .select(
            "code",
            "text_id",
            "place",
            "word",
            xxhash64("code", prev_token, next_token).alias("slot"),
        )
    )
    slots = tokens.groupBy("slot").agg(count_distinct("word").alias("variants"))
    wildcard_positions = (
        lookup_join(
            tokens, slots.filter(col("variants") >= min_variants), ["slot"], "left_semi"
        )
        .groupBy("code", "text_id")
        .agg(collect_list("place").alias("open"))
    )
    template = transform(
        split("wording", " "),
        lambda token, index: when(array_contains("open", index), _WILDCARD).otherwise(
            token
        ),
    )
    return (
        masked_texts.withColumn("text_id", sha2("wording", 256))
        .join(wildcard_positions, ["code", "text_id"], "left")
        .select("code", "wording", array_join(template, " ").alias("template"))
    )
