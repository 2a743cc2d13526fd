"""Data retention: archive old messages and permanently erase personal data."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from mailtrail.folders import release_materialized, materialize, materialize_with_count
from mailtrail.functions.addresses import addresses, normalized
from mailtrail.functions.times import event_timestamp, utc_day
from mailtrail.operators.joins import (
    lookup_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from mailtrail.operators.messages import aggregate_by_message
from mailtrail.operators.recipients import delivered_entries, feedback_entries
from mailtrail.operators.rows import union_all
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.stored import StoredTable

logger = logging.getLogger(__name__)

_MOVE_PREFIX = "move-"

# Replacement values for the personal data columns of a redacted row.
_REDACTED_VALUES = {
    "mail_to": None,
    "recipient": None,
    "subject": None,
    "event_recipients": "[]",
    "event_data": "{}",
}


class ErasureResult(NamedTuple):
    """Redacted row counts per table, and directories from earlier runs that still need expiring."""

    log_rows: int
    request_rows: int
    to_expire: list[str]


def archive_messages(live: EventTable, archive: EventTable, cutoff: datetime) -> None:
    """Move each message whose rows are all older than `cutoff` from `live` to `archive`.

    Rows without a message id are archived based on their own timestamp. Rows are appended to the
    archive before being deleted from the live table, and both writes share a label. If a run fails
    between the two writes, the next run first deletes exactly the archived rows from the live
    table, regardless of what has been loaded since.
    """
    if (last_move := archive.last_write(_MOVE_PREFIX)) and not live.has_applied(
        last_move[0]
    ):
        live.replace(_subtract_rows(live.read(), last_move[1]), last_move[0])

    events = live.read()
    is_old = _row_time() < lit(cutoff)
    # Most messages fall entirely on one side of the cutoff, so only join the few that span it.
    age_flags = aggregate_by_message(
        events, bool_or(is_old).alias("old"), bool_or(~is_old).alias("recent")
    )
    spanning_ids = materialize(
        age_flags.filter("old AND recent").select("message_id"), "spanning"
    )
    maybe_spanning, expired = split_by_bloom_filter(
        events.filter(is_old), spanning_ids, ["message_id"]
    )
    expired = expired.unionByName(
        lookup_join(maybe_spanning, spanning_ids, ["message_id"], "left_anti")
    )

    if not expired.isEmpty():
        label = f"{_MOVE_PREFIX}{uuid.uuid4().hex}"
        archive.append(expired, label)
        retained = lookup_join(
            maybe_spanning, spanning_ids, ["message_id"], "left_semi"
        )
        live.replace(events.filter(~is_old).unionByName(retained), label)
    elif not archive.exists():
        archive.append(expired)
    release_materialized(spanning_ids)


def retention_summary(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Count events and messages by `place` (live or archive), day and event class."""
    day = utc_day(_row_time()).alias("day")
    combined = union_all(
        df.select(lit(tier).alias("place"), day, "event_class", "message_id")
        for tier, df in (("live", live), ("archive", archive))
    )
    return combined.groupBy("place", "day", "event_class").agg(
        count("*").alias("events"), count_distinct("message_id").alias("messages")
    )


def erase_recipients(
    log: EventTable, requests: StoredTable, recipients: DataFrame
) -> ErasureResult:
    """Redact personal data from every message that references an `address` in `recipients`.

    A row without a message id is redacted if it references such an address itself. No rows are
    deleted, so counts don't change. Matching keys are checkpointed before either table is
    rewritten because redacted rows can no longer be matched by address. This lets a rerun complete
    a failed run.

    Versions written by these two table instances are deleted once superseded. Directories from
    earlier runs are never deleted by a job; they are returned for their owner to expire.
    """
    target_addresses = recipients.select(
        normalized(col("address")).alias("address")
    ).filter("address != ''")
    target_addresses = materialize(target_addresses.distinct(), "addresses")
    log_address_columns = [col("mail_to"), feedback_entries(), delivered_entries()]
    matched_keys = _find_erasure_keys(log.read(), log_address_columns, target_addresses)
    matched_keys = matched_keys.union(
        _find_erasure_keys(requests.read(), [col("recipient")], target_addresses)
    )

    checkpoint = StoredTable(log.spark, f"{log.root.uri}/_erasing")
    erasure_keys = (
        matched_keys.union(checkpoint.read()) if checkpoint.exists() else matched_keys
    )
    erasure_keys, key_count = materialize_with_count(erasure_keys.distinct(), "doomed")
    redacted_counts = [0, 0]
    if key_count:
        checkpoint.replace(erasure_keys)
        redacted_counts = [
            _redact_table(table, erasure_keys) for table in (log, requests)
        ]
        checkpoint.replace(erasure_keys.limit(0))
        checkpoint.discard_own_history(spare_last=False)
    release_materialized(target_addresses, erasure_keys)

    for table in (log, requests):
        table.discard_own_history(spare_last=False)
    result = ErasureResult(*redacted_counts, log.outdated() + requests.outdated())
    logger.info("erased %d events and %d requests", *redacted_counts)
    if result.to_expire:
        logger.warning("to finish the erasure, expire %s", ", ".join(result.to_expire))
    return result


def _row_time() -> Column:
    return coalesce(event_timestamp(), col("etl_time"))


def _subtract_rows(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Return `df` EXCEPT ALL `to_remove` on common columns, as the schema may have changed."""
    common_columns = [name for name in df.columns if name in to_remove.columns]
    return df.select(*common_columns).exceptAll(to_remove.select(*common_columns))


def _with_erasure_key(df: DataFrame) -> DataFrame:
    """Add the erasure key `_unit`, from the message id or else a hash of the personal data."""
    personal_data = struct(*(name for name in _REDACTED_VALUES if name in df.columns))
    erasure_key = coalesce(
        concat(lit("message "), "message_id"), sha2(to_json(personal_data), 256)
    )
    return df.withColumn("_unit", erasure_key)


def _find_erasure_keys(
    df: DataFrame, address_columns: list[Column], target_addresses: DataFrame
) -> DataFrame:
    """Return the erasure keys of rows with a target address in any of `address_columns`."""
    row_addresses = addresses(flatten(array_compact(array(*address_columns))))
    exploded = _with_erasure_key(df).select(
        "_unit", explode(row_addresses).alias("address")
    )
    candidates = bloom_prefilter(exploded, target_addresses, ["address"])
    return lookup_join(candidates, target_addresses, ["address"], "left_semi").select(
        "_unit"
    )


def _redact_table(table: StoredTable, erasure_keys: DataFrame) -> int:
    """Rewrite the table with rows matching `erasure_keys` redacted, and return their count."""
    df = table.read()
    candidates, unmatched = split_by_bloom_filter(
        _with_erasure_key(df), erasure_keys, ["_unit"]
    )
    joined = lookup_join(
        candidates, erasure_keys.withColumn("_erase", lit(True)), ["_unit"], "left"
    )
    flagged = joined.unionByName(unmatched, allowMissingColumns=True)
    redacted_columns = {
        name: when(col("_erase"), replacement).otherwise(col(name))
        for name, replacement in _REDACTED_VALUES.items()
        if name in df.columns
    }
    observation = Observation()
    observed = flagged.observe(observation, count("_erase").alias("rows"))
    table.replace(observed.withColumns(redacted_columns).select(*df.columns))
    return observation.get.get("rows", 0)
