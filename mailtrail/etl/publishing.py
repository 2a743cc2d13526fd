"""Publish loaded records to the reporting tables."""

from __future__ import annotations

from mailtrail.folders import StoragePath
from mailtrail.maintenance.requests import create_requests_table
from mailtrail.operators.conform import to_log_schema
from mailtrail.sinks.database import DatabaseSink
from mailtrail.sinks.files import FileSink
from mailtrail.sinks.logged import require_own_checkpoint
from mailtrail.sources.tables import mail_log, table_path
from mailtrail.streaming.base import start_query


def publish(
    sink: FileSink | DatabaseSink,
    data_dir: str,
    checkpoint: str | None = None,
    synthesize_requests: bool = False,
) -> None:
    """Write the records of `sink` to the `mail_log` table in `data_dir`.

    Without a `checkpoint` this is a full load, and the table must not exist yet. With one, each run
    appends the files loaded since the last run, exactly once. With `synthesize_requests`, a
    synthetic `mail_requests` table is created if none exists.
    """
    table = StoragePath(sink.spark, table_path(data_dir, "mail_log"))
    if checkpoint is None:
        to_log_schema(sink.read()).write.parquet(table.uri)
    elif isinstance(sink, FileSink):
        require_own_checkpoint(table, checkpoint)
        writer = (
            to_log_schema(sink.stream())
            .writeStream.format("parquet")
            .option("path", table.uri)
        )
        start_query(writer, checkpoint, interval=None).awaitTermination()
    else:
        raise ValueError("a database can only be published whole, without a checkpoint")
    if synthesize_requests:
        create_requests_table(
            mail_log(sink.spark, data_dir), table_path(data_dir, "mail_requests")
        )
