"""Readers for the mail tables in a data folder.

Each table is a Parquet file or folder named `<table>.parquet`. A stored table named
`<table>.stored`, written by the maintenance jobs, takes precedence in batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailtrail.folders import StoragePath
from mailtrail.schema import LOG_COLUMNS, TABLE_SCHEMAS
from mailtrail.sinks.stored import StoredTable

DEFAULT_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def stored_path(data_dir: str, name: str) -> str:
    """Return the path of the stored table that overrides the Parquet table `name`."""
    return f"{data_dir}/{name}.stored"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as plain Parquet or as a stored table."""
    parquet_path = StoragePath(spark, table_path(data_dir, name))
    return (
        parquet_path.exists()
        or StoredTable(spark, stored_path(data_dir, name)).exists()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    stored_table = StoredTable(spark, stored_path(data_dir, name))
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing files, followed by new files as they arrive."""
    path = table_path(data_dir, name)
    # Spark uses the metadata log of a stream writing to the table only if the path isn't a glob.
    if not StoragePath(spark, path).is_folder():
        path = stream_glob_path(data_dir, f"{name}.parquet")
    return file_stream(spark, batch_bytes).schema(TABLE_SCHEMAS[name]).parquet(path)


def file_stream(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Return a recursive file stream reader that splits a backlog into batches of `batch_bytes`."""
    # By default, Spark silently skips files over a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    )


def stream_glob_path(parent: str, name: str) -> str:
    """Build a glob for `name`, which a stream accepts even if it is a file or doesn't exist yet."""
    return f"{str(parent).rstrip('/')}/{{{name}}}"


def mail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landed files."""
    return read_table(spark, data_dir, "mail_lines")


def mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records parsed with the input schema."""
    return read_table(spark, data_dir, "mail_records")


def mail_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, which holds loaded events in the flat schema."""
    return read_table(spark, data_dir, "mail_log")


def log_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, unioned with historical deliveries and bounces if available."""
    log = mail_log(spark, data_dir).select(*LOG_COLUMNS)
    if not has_table(spark, data_dir, "mail_history"):
        return log
    return log.union(read_table(spark, data_dir, "mail_history").select(*LOG_COLUMNS))


def mail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the send requests submitted by applications."""
    return read_table(spark, data_dir, "mail_requests")


def mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the landing area."""
    return read_table(spark, data_dir, "mail_files")
