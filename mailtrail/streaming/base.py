"""Streaming query helpers and the base class for streams that maintain a table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailtrail.sinks.keyed import KeyedTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. '1 minute'), or `availableNow` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless configured otherwise.

    Without a watermark, state outgrows the JVM heap, where Spark keeps it by default.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable(ABC):
    """A table at `<root>/table` that is updated incrementally from a stream of log rows.

    The checkpoint is stored at `<root>/checkpoint`. Each write is labelled with its batch ID, so
    replaying a batch after a crash is idempotent.
    """

    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = KeyedTable(spark, f"{root}/table", self.keys, self.partition_by)

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. The final write must go to `table` and use `label`."""
        self.table.upsert(batch_df, label)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered every `interval`. If unset, process available events and stop."""
        writer = (
            self.changes(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with state_on_disk(events.sparkSession):
            return start_query(writer, f"{self.root}/checkpoint", interval)

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all events that have arrived since the last run and return the table."""
        self.start(events).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.has_applied(label):
            # A replayed batch must still execute so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(batch_df, label)
        self.table.discard_own_history()
