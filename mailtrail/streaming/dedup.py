"""Streaming deduplication of raw events, regardless of how often or how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from mailtrail.functions.events import event_fingerprint
from mailtrail.operators.conform import conform
from mailtrail.operators.rows import filter_not_null
from mailtrail.streaming.base import start_query, state_on_disk

_SCHEMA = "message_id string, event_class string, event_data string, completion_time timestamp"

_STATE_BUCKETS = 1024


def distinct_events(records: DataFrame) -> DataFrame:
    """Deduplicate valid records that have a message id, keeping the first occurrence.

    The state holds a fingerprint per event and never expires. Streaming `dropDuplicates` has no
    map-side combine, so events are first deduplicated within salt buckets. This limits skew: a
    heavily duplicated event reaches its final task at most once per bucket.
    """
    events = filter_not_null(conform(records, keep=["record_id"]), "message_id").select(
        "message_id",
        "event_class",
        "event_data",
        "completion_time",
        event_fingerprint().alias("fingerprint"),
        pmod(F.hash("record_id"), lit(_STATE_BUCKETS)).alias("lane"),
    )
    partially_deduped = events.dropDuplicates(["fingerprint", "lane"])
    return partially_deduped.dropDuplicates(["fingerprint"]).drop("fingerprint", "lane")


class LiveDistinctEvents:
    """An append-only Parquet sink of deduplicated events at `<root>/events`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` until stopped or, if None, process available records and stop."""
        writer = distinct_events(records).writeStream.format("parquet")
        with state_on_disk(records.sparkSession):
            return start_query(
                writer.option("path", f"{self.root}/events"),
                f"{self.root}/checkpoint",
                interval,
            )

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Process the backlog since the last run and return all deduplicated events."""
        self.start(records).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return all events written by committed batches."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.root}/events")
