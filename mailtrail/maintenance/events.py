"""Event table maintenance: deduplication, merging, compaction and misclassified record recovery."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from mailtrail.folders import release_materialized, materialize
from mailtrail.functions.events import any_row, event_fingerprint, is_event_class
from mailtrail.operators.conform import (
    to_log_schema,
    declared_class,
    conform,
    is_usable,
)
from mailtrail.operators.joins import lookup_join, bloom_prefilter
from mailtrail.operators.parse import typed_records
from mailtrail.operators.rows import aggregate_by_sorting, filter_not_null
from mailtrail.schema import EVENT_CLASSES, FLAT_COLUMNS, LOG_COLUMNS
from mailtrail.session import run_concurrently
from mailtrail.sinks.event_table import EventTable, rebalance_by_day
from mailtrail.sinks.files import FileSink
from mailtrail.sinks.quarantine import Quarantine

_DEDUP_KEYS = ["message_id", "event_class", "event_data"]
_LOAD_ORDER_COLUMNS = ["etl_time", "bucket", "filename"]


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each event, with its occurrence count in `copies`.

    Uses an aggregate rather than a window so that heavily duplicated events are reduced before the
    shuffle. Rows without a message id can't be matched and are all kept. To avoid a second scan,
    they go through the same aggregate, which only groups identical rows from the same input
    partition, and are exploded back into individual rows afterwards.
    """
    value_struct = struct(
        *_LOAD_ORDER_COLUMNS,
        *(c for c in LOG_COLUMNS if c not in _DEDUP_KEYS + _LOAD_ORDER_COLUMNS),
    )
    is_missing_id = col("message_id").isNull()
    grouped = aggregate_by_sorting(
        log.withColumn(
            "_apart", when(is_missing_id, struct(spark_partition_id(), value_struct))
        ),
        [*_DEDUP_KEYS, "_apart"],
        min_by(value_struct, struct(*_LOAD_ORDER_COLUMNS)).alias("first"),
        count("*").alias("rows"),
    )
    unit_counts = array_repeat(lit(1).cast("long"), col("rows").cast("int"))
    copies = explode(when(is_missing_id, unit_counts).otherwise(array("rows")))
    deduplicated = grouped.select(*_DEDUP_KEYS, "first.*", copies.alias("copies"))
    return deduplicated.select(*LOG_COLUMNS, "copies")


def write_deduplicated(log: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at `root` with the deduplicated events (all columns) and return it."""
    table = EventTable(log.sparkSession, root)
    table.replace(deduplicate_events(log))
    return table.read()


def merge_records(log: EventTable, records: DataFrame) -> DataFrame:
    """Insert new events from `records` into `log` and return the `action` taken for each record.

    The action is 'rejected' (unusable or missing a message id), 'known' (already in the table),
    'repeat' (duplicate of a record with a smaller id) or 'inserted'. Events are matched by
    fingerprint to avoid shuffling stored payloads, and existing rows are not rewritten.
    """
    conformed = filter_not_null(
        to_log_schema(conform(records, keep=["record_id"])), "message_id"
    )
    incoming = materialize(
        conformed.withColumn("fingerprint", event_fingerprint()), "load"
    )
    incoming_keys = incoming.select("fingerprint", "record_id")
    existing = bloom_prefilter(
        filter_not_null(log.read(), "message_id"), incoming, ["message_id"]
    )
    events = (
        incoming_keys.unionByName(
            existing.select(event_fingerprint().alias("fingerprint")),
            allowMissingColumns=True,
        )
        .groupBy("fingerprint")
        .agg(
            F.min("record_id").alias("first_id"),
            any_row(isnull("record_id")).alias("known"),
        )
    )
    action = (
        when(col("known"), "known")
        .when(col("record_id") > col("first_id"), "repeat")
        .otherwise("inserted")
    )
    joined = lookup_join(
        incoming_keys, filter_not_null(events, "first_id"), ["fingerprint"]
    )
    actions = materialize(joined.select("record_id", action.alias("action")), "actions")

    new_events = incoming.join(
        actions.filter("action = 'inserted'"), "record_id", "left_semi"
    )
    log.append(new_events.select(*LOG_COLUMNS))
    release_materialized(incoming)
    return (
        records.select("record_id", col("raw_event.mail.messageId").alias("message_id"))
        .join(actions, "record_id", "left")
        .fillna({"action": "rejected"})
    )


def compact_by_day(
    log: DataFrame, root: str, max_rows_per_file: int = 2_000_000
) -> DataFrame:
    """Overwrite the Parquet table at `root` with `log`, partitioned by event day, and return it.

    The new version is committed only if its row count matches the input.
    """
    expected_count = log.count()

    def validate_row_count(written: DataFrame) -> None:
        if (actual_count := written.count()) != expected_count:
            raise RuntimeError(
                f"compaction read {expected_count} rows but wrote {actual_count}"
            )

    table = EventTable(log.sparkSession, root)
    table.replace(
        rebalance_by_day(log),
        check=validate_row_count,
        maxRecordsPerFile=max_rows_per_file,
    )
    return table.read()


def summarize_by_day(compacted: DataFrame) -> DataFrame:
    """Return event, message and source file counts and the load time range for each day."""
    return compacted.groupBy("day").agg(
        count("*").alias("events"),
        count_distinct("message_id").alias("messages"),
        count_distinct("bucket", "filename").alias("source_files"),
        F.min("etl_time").alias("first_loaded"),
        F.max("etl_time").alias("last_loaded"),
    )


def recover_misclassified(records: DataFrame, sink: FileSink) -> DataFrame:
    """Reclassify records that are usable only as their declared class and write them to `sink`.

    Returns `record_id` and the original `folder`, followed by the flat columns.
    """
    misclassified = records.filter((declared_class() != col("folder")) & ~is_usable())
    reclassified = misclassified.withColumns(
        {"found_in": col("folder"), "folder": declared_class()}
    )
    now = datetime.now(timezone.utc)
    recovered = materialize(
        conform(reclassified, ["record_id", "found_in"], lit(now)), "rescued"
    )

    def write_class(event_class: str) -> None:
        class_records = recovered.filter(is_event_class(event_class)).select(
            *FLAT_COLUMNS
        )
        if not class_records.isEmpty():
            sink.write(class_records, event_class, now)

    run_concurrently(records.sparkSession, write_class, EVENT_CLASSES)
    return recovered.withColumnRenamed("found_in", "folder")


def replay_quarantine(quarantine: Quarantine, sink: FileSink) -> DataFrame:
    """Run `recover_misclassified` on quarantined lines, without modifying the quarantine."""
    lines = quarantine.read().filter(col("reason") != "malformed")
    return recover_misclassified(
        typed_records(lines).withColumnRenamed("line_id", "record_id"), sink
    )
