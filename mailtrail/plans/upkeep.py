"""Maintenance jobs. Each returns the resulting table or report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from mailtrail.folders import create_scratch_folder
from mailtrail.functions.events import is_event_class
from mailtrail.maintenance import events, retention
from mailtrail.maintenance.requests import create_requests_table
from mailtrail.maintenance.summaries import (
    DailyCounts,
    StoredPivot,
    SuppressionList,
    compute_load_id,
)
from mailtrail.operators.conform import to_log_schema, conform
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.files import FileSink
from mailtrail.sinks.stored import StoredTable
from mailtrail.sources.tables import mail_log, mail_records, mail_requests, stored_path

# Default incremental cutoff: rows loaded at or after this time are new, earlier ones are history.
NEW_LOADS_FROM = datetime(2025, 1, 6, tzinfo=timezone.utc)
# Default retention cutoff: messages with no event at or after this time are archived.
RETAIN_FROM = datetime(2024, 12, 16, tzinfo=timezone.utc)


def requests_table_create(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Create a placeholder requests table from the event table if none exists."""
    path = store or create_scratch_folder(spark, "requests")
    return create_requests_table(mail_log(spark, data_dir), path)


def dedup_events(spark: SparkSession, data_dir: str, *, store: str = "") -> DataFrame:
    """Deduplicate the event table, keeping the first occurrence of each event."""
    root = store or create_scratch_folder(spark, "log")
    return events.write_deduplicated(mail_log(spark, data_dir), root).select(
        "message_id",
        "event_class",
        "event_data",
        "etl_time",
        "bucket",
        "filename",
        "copies",
    )


def merge_new_events(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Merge pending records into a copy of the event table and return each record's outcome."""
    event_table = _get_or_create_event_table(
        spark, data_dir, store or create_scratch_folder(spark, "log")
    )
    return events.merge_records(event_table, mail_records(spark, data_dir))


def compact_by_event_day(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Compact the event table by event day and return a per-day summary."""
    root = store or create_scratch_folder(spark, "days")
    return events.summarize_by_day(
        events.compact_by_day(mail_log(spark, data_dir), root)
    )


def recover_misfiled_records(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Recover events that landed in the wrong folder and write them under the correct class."""
    sink = FileSink(spark, store or create_scratch_folder(spark, "output"))
    return events.recover_misclassified(mail_records(spark, data_dir), sink).select(
        "record_id",
        "folder",
        "event_class",
        "message_id",
        "event_data",
        "completion_time",
    )


def archive_old_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    since: datetime = RETAIN_FROM,
) -> DataFrame:
    """Archive messages with no recent events and summarize the live and archive tables."""
    folder = store or create_scratch_folder(spark, "retention")
    live_table = _get_or_create_event_table(
        spark, data_dir, stored_path(folder, "mail_log")
    )
    archive_table = EventTable(spark, stored_path(f"{folder}/archive", "mail_log"))
    retention.archive_messages(live_table, archive_table, since)
    return retention.retention_summary(live_table.read(), archive_table.read())


def erase_recipients(
    spark: SparkSession, data_dir: str, *, store: str = "", addresses: str = ""
) -> DataFrame:
    """Erase recipients (by default, complainants) and return the updated events and requests."""
    folder = store or create_scratch_folder(spark, "erasure")
    event_table = _get_or_create_event_table(
        spark, data_dir, stored_path(folder, "mail_log")
    )
    requests_table = StoredTable(spark, stored_path(folder, "mail_requests"))
    if not requests_table.exists():
        requests_table.replace(mail_requests(spark, data_dir))

    complainants = (
        event_table.read()
        .filter(is_event_class("complaint"))
        .select(explode("mail_to"))
    )
    recipients = spark.read.text(addresses) if addresses else complainants
    retention.erase_recipients(event_table, requests_table, recipients.toDF("address"))

    log = event_table.read().withColumns(
        {"origin": lit("log"), "recipient": col("mail_to")}
    )
    requests = requests_table.read().withColumn("origin", lit("request"))
    return log.unionByName(requests, allowMissingColumns=True).select(
        *(
            "origin",
            "message_id",
            "recipient",
            "region",
            "event_class",
            "completion_time",
        ),
        *("subject", "event_recipients", "event_data"),
    )


def message_pivot_upsert(
    spark: SparkSession, data_dir: str, *, store: str = "", load_id: str = ""
) -> DataFrame:
    """Upsert pending records into the stored message pivot and return the result."""
    pivot = StoredPivot(spark, store or create_scratch_folder(spark, "pivot"))
    if not pivot.table.exists():
        pivot.apply(mail_log(spark, data_dir), "history")
    records = mail_records(spark, data_dir)
    load_id = load_id or compute_load_id(records)
    pivot.apply(to_log_schema(conform(records)), load_id)
    return pivot.read(load_id)


def suppression_list_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    since: datetime = NEW_LOADS_FROM,
) -> DataFrame:
    """Upsert new loads into the per-account suppression list, initialized from earlier loads."""
    log = mail_log(spark, data_dir)
    is_new = col("etl_time") >= lit(since)
    suppression_list = SuppressionList(
        spark, store or create_scratch_folder(spark, "suppression")
    )
    if not suppression_list.table.exists():
        suppression_list.apply(log.filter(~is_new))
    suppression_list.apply(log.filter(is_new))
    return suppression_list.read()


def daily_counts_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    since: datetime = NEW_LOADS_FROM,
) -> DataFrame:
    """Initialize daily counts from earlier loads, then backfill the days affected by new loads."""
    log = mail_log(spark, data_dir)
    is_new = col("etl_time") >= lit(since)
    counts = DailyCounts(spark, store or create_scratch_folder(spark, "daily"))
    if not counts.table.exists():
        counts.rebuild(log.filter(~is_new))
    counts.backfill(log, log.filter(is_new))
    return counts.read()


def _get_or_create_event_table(
    spark: SparkSession, data_dir: str, root: str
) -> EventTable:
    """Return the event table at `root`, copying it from `data_dir` if it doesn't exist."""
    event_table = EventTable(spark, root)
    if not event_table.exists():
        event_table.replace(mail_log(spark, data_dir))
    return event_table
