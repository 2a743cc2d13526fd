"""Scheduled incremental load that appends unprocessed files to the stored event table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mailtrail.etl.batch import ClassCounts
from mailtrail.folders import StoragePath
from mailtrail.operators.conform import to_log_schema
from mailtrail.operators.parse import bad_lines, judged_records
from mailtrail.operators.rows import cached, union_all
from mailtrail.schema import EVENT_CLASSES, TABLE_SCHEMAS
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.quarantine import Quarantine
from mailtrail.sources.landing import stream_lines
from mailtrail.sources.tables import DEFAULT_BATCH_BYTES
from mailtrail.streaming.base import start_query


def load_into_log(
    spark: SparkSession,
    input_root: str,
    table: EventTable,
    quarantine: Quarantine | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> ClassCounts:
    """Append new files of all event classes to `table`; return this run's written/rejected counts.

    Spark's file source tracks processed files in a checkpoint under the table's `_loads` folder.
    A backlog is processed in micro-batches of `batch_bytes` per class. Each batch is parsed once
    and appended atomically under an idempotency key, so retrying it after a failure writes no
    duplicates. Invalid lines go to `quarantine`, by default the table's `_quarantine` folder.

    The table is created if it doesn't exist. If it replaces a plain Parquet table, it is
    initialized with a copy of that table's data.
    """
    if not table.exists():
        parquet_path = StoragePath(
            spark, f"{table.root.uri.removesuffix('.stored')}.parquet"
        )
        paths = [parquet_path.uri] if parquet_path.exists() else []
        table.replace(spark.read.schema(TABLE_SCHEMAS["mail_log"]).parquet(*paths))
    quarantine = quarantine or Quarantine(spark, f"{table.root.uri}/_quarantine")
    checkpoint = _checkpoint_name(table.root / "_loads", StoragePath(spark, input_root))
    counts_by_validity = {True: 0, False: 0}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = f"{checkpoint}.{batch_id}"
        if table.has_applied(idempotency_key):
            return
        with cached(batch_df):
            batch_counts = dict(batch_df.groupBy("usable").count().collect())
            if False in batch_counts:
                quarantine.write_once(
                    bad_lines(batch_df.filter("NOT usable")), idempotency_key
                )
            table.append(
                to_log_schema(batch_df.filter("usable").drop("usable")), idempotency_key
            )
        for is_valid, count in batch_counts.items():
            counts_by_validity[is_valid] += count

    lines = union_all(
        stream_lines(spark, input_root, name, batch_bytes) for name in EVENT_CLASSES
    )
    writer = judged_records(lines).writeStream.foreachBatch(write_batch)
    start_query(
        writer, f"{table.root.uri}/_loads/{checkpoint}", interval=None
    ).awaitTermination()
    return ClassCounts(counts_by_validity[True], counts_by_validity[False])


def _checkpoint_name(checkpoint_root: StoragePath, landing_path: StoragePath) -> str:
    """Return the name of a landing area's checkpoint folder, creating the folder if needed.

    New checkpoints get unique names, so they never reuse an old checkpoint's idempotency keys.
    """
    prefix = hashlib.sha256(landing_path.full_uri.encode()).hexdigest()[:16]
    existing = [name for name in checkpoint_root.names() if name.startswith(prefix)]
    return existing[0] if existing else checkpoint_root.new_folder(prefix).name
