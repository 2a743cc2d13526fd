"""File sink for flat records, partitioned by load time: `<root>/<class>/year=/month=/day=/hour=`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailtrail.folders import StoragePath
from mailtrail.functions.times import hour_partitions
from mailtrail.operators.rows import union_all
from mailtrail.schema import EVENT_CLASSES, FLAT_COLUMNS, FLAT_EVENT_SCHEMA
from mailtrail.session import built_once
from mailtrail.sinks.logged import STREAM_LOG, BatchWriter, logged_writer
from mailtrail.sources.tables import file_stream

# Spark falls back to sorting once this many files are open in a task.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MIN_OPEN_FILES = 3

# By default the JSON writer omits nulls, truncates timestamps to milliseconds and uses the
# session time zone.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class FileSink:
    """An append-only sink that writes hourly partitions of JSON Lines or another `file_format`."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "json"):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.file_format = file_format

    def prepare(self) -> None:
        """Enable concurrent writers so tasks can split valid and invalid rows without sorting."""
        if int(self.spark.conf.get(_OPEN_FILES)) < _MIN_OPEN_FILES:
            self.spark.conf.set(_OPEN_FILES, _MIN_OPEN_FILES)

    def write(self, flat_df: DataFrame, event_class: str, load_time: datetime) -> None:
        """Append the records of one event class folder to the partition for `load_time`.

        All records share one load hour, so writing directly to its folder avoids the sort that a
        partitioned write requires.
        """
        folder = self._hour_folder(event_class, load_time)
        flat_df.write.save(folder.uri, self.file_format, "append", **_WRITE_OPTIONS)

    @contextmanager
    def write_usable(
        self, flagged_df: DataFrame, event_class: str, load_time: datetime
    ) -> Iterator[DataFrame]:
        """Append the records flagged `usable`, as `write` does, and yield the invalid ones.

        A single pass writes all records, partitioned by `usable`, to a staging folder that readers
        ignore. The files of valid records are then moved into place. The invalid records are
        readable only inside the `with` block.
        """
        folder = self._hour_folder(event_class, load_time)
        staging = (self.root / event_class).new_folder("_loading")
        try:
            flagged_df.write.save(
                staging.uri, self.file_format, "append", "usable", **_WRITE_OPTIONS
            )
            staging.hand_over("usable=true", folder)
            invalid_paths = [
                f"{staging.uri}/{name}"
                for name in staging.names()
                if name == "usable=false"
            ]
            yield self.spark.read.load(
                invalid_paths, self.file_format, FLAT_EVENT_SCHEMA
            )
        finally:
            staging.remove()

    def stream_writer(self, event_class: str) -> BatchWriter:
        """Return a writer that atomically appends each micro-batch of flat records exactly once."""
        partition_columns = _load_hour_partitions()
        write_batch = logged_writer(
            self.root / event_class,
            self.file_format,
            partition_columns,
            **_WRITE_OPTIONS,
        )
        return lambda flat_df, batch_id: write_batch(
            flat_df.withColumns(partition_columns), batch_id
        )

    def read(self) -> DataFrame:
        """Read all records using the flat schema."""
        return self.read_with_folder().drop("folder")

    def read_with_folder(self) -> DataFrame:
        """Read all records, adding a `folder` column with their event class folder."""
        reader = self.spark.read.format(self.file_format).schema(FLAT_EVENT_SCHEMA)
        columns = [col(name) for name in FLAT_COLUMNS]

        def read_class(name: str, paths: list[str]) -> DataFrame:
            return reader.load(paths).select(lit(name).alias("folder"), *columns)

        # Read each folder separately: Spark uses a stream's metadata log only for single-path reads.
        existing_classes = [name for name in self.root.names() if name in EVENT_CLASSES]
        if not existing_classes:
            return read_class("", [])
        return union_all(
            read_class(name, [f"{self.root.uri}/{name}"]) for name in existing_classes
        )

    def stream(self) -> DataFrame:
        """Stream the existing records, followed by those appended by later loads."""
        reader = (
            file_stream(self.spark).format(self.file_format).schema(FLAT_EVENT_SCHEMA)
        )
        folders = [self.root / name for name in EVENT_CLASSES]
        for folder in folders:
            folder.make_folder()
        return union_all(reader.load(folder.uri) for folder in folders)

    def _hour_folder(self, event_class: str, load_time: datetime) -> StoragePath:
        folder = self.root / event_class
        if (folder / STREAM_LOG).exists():
            raise ValueError(
                f"{folder.uri} belongs to a stream; its readers would miss a batch"
            )
        load_time_utc = load_time.astimezone(timezone.utc)
        return folder / load_time_utc.strftime("year=%Y/month=%m/day=%d/hour=%H")


@built_once
def _load_hour_partitions() -> dict[str, Column]:
    return hour_partitions("etl_time")
