"""Audits of the feed and event table for missing, misrouted or duplicate data and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    from_json,
    inline,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from mailtrail.functions.json_text import (
    is_json_object,
    parse_json_object,
    json_type,
    parse_json_value,
    may_contain_quoted_object,
)
from mailtrail.functions.lineage import file_origin
from mailtrail.functions.times import (
    event_timestamp,
    hour_path,
    truncate_to_hour,
    parse_iso_timestamp,
    seconds_between,
)
from mailtrail.operators.conform import declared_class, is_usable
from mailtrail.operators.joins import join_null_safe
from mailtrail.operators.messages import aggregate_by_message
from mailtrail.operators.rows import filter_not_null, with_column_evaluated_once
from mailtrail.schema import RAW_EVENT_SCHEMA

_FILE_KEYS = ["bucket", "filename"]


def request_reconciliation(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Find messages that joining requests to events would drop or duplicate, with the reason.

    Only the most severe problem is reported per message. Messages with exactly one request and at
    least one event are omitted.
    """
    request_counts = aggregate_by_message(
        requests,
        count("*").alias("requests"),
        count_distinct("region").alias("regions"),
    )
    problem = (
        when(col("requests") == 0, "no_request")
        .when(col("events") == 0, "no_events")
        .when(col("regions") > 1, "region_conflict")
        .when(col("requests") > 1, "repeated_request")
    )
    messages = (
        request_counts.join(
            aggregate_by_message(log, count("*").alias("events")), "message_id", "full"
        )
        .fillna(0)
        .select("message_id", problem.alias("problem"), "requests", "events", "regions")
    )
    return filter_not_null(messages, "problem")


def file_lineage(records: DataFrame) -> DataFrame:
    """Return each source file's bucket, name, record and message counts, and mail time range."""
    mail_time = parse_iso_timestamp(col("raw_event.mail.timestamp"))
    return (
        records.withColumn("mail_time", mail_time)
        .groupBy("file_uri")
        .agg(
            *(
                column.alias(name)
                for name, column in file_origin(col("file_uri")).items()
            ),
            count("*").alias("records"),
            count_distinct("raw_event.mail.messageId").alias("messages"),
            F.min("mail_time").alias("first_mail_time"),
            F.max("mail_time").alias("last_mail_time"),
        )
    )


def file_load_audit(files: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile the landing zone with the event table and report each file's load status.

    A load is a distinct `etl_time`. Files that were loaded but are no longer listed have no URI.
    """
    listed_files = files.select("file_uri", "size_bytes").withColumns(
        file_origin(col("file_uri"))
    )
    loaded_files = log.groupBy(*_FILE_KEYS).agg(
        count("*").alias("records"), count_distinct("etl_time").alias("loads")
    )
    status = (
        when(col("file_uri").isNull(), "unlisted")
        .when(col("loads") > 1, "reloaded")
        .when(col("loads") == 1, "loaded")
        .when(col("size_bytes") == 0, "empty")
        .otherwise("pending")
    )
    return (
        listed_files.join(loaded_files, _FILE_KEYS, "full")
        .fillna(0, ["records", "loads"])
        .select(
            "file_uri",
            *_FILE_KEYS,
            "size_bytes",
            "records",
            "loads",
            status.alias("status"),
        )
    )


def folder_class_audit(records: DataFrame) -> DataFrame:
    """Count total and usable records per folder and declared event class.

    Rows where `agrees` is false indicate events that the service routed to the wrong folder.
    """
    return (
        records.groupBy("folder", declared_class().alias("event_class"))
        .agg(
            count("*").alias("records"), F.sum(is_usable().cast("int")).alias("usable")
        )
        .withColumn("agrees", col("event_class").eqNullSafe(col("folder")))
    )


def log_quality_report(log: DataFrame) -> DataFrame:
    """Count rows with missing keys, invalid timestamps or malformed payloads per event class.

    A row is counted once for each check it fails.
    """
    mail_time = parse_iso_timestamp(col("mail_time"))
    has_recipient = exists("mail_to", lambda address: trim(address) != "")
    violations = {
        "no_message_id": col("message_id").isNull(),
        "no_recipient": ~has_recipient.eqNullSafe(True),
        "bad_mail_time": mail_time.isNull(),
        "bad_event_time": (col("event_time") != "") & col("completion_time").isNull(),
        "before_handover": col("completion_time") < mail_time,
        "bad_payload": ~is_json_object(col("event_data")),
    }
    return (
        with_column_evaluated_once(
            log,
            "faults",
            struct(*(condition.alias(name) for name, condition in violations.items())),
        )
        .groupBy("event_class")
        .agg(
            count("*").alias("events"),
            *(count_if(f"faults.{name}").alias(name) for name in violations),
        )
    )


def load_run_report(log: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Report record counts, file counts and load lag per event class and hourly output folder.

    Lag is the load time minus the event time, and can be negative because of clock skew.
    """
    return (
        log.withColumn("lag", seconds_between(event_timestamp(), "etl_time"))
        .groupBy("event_class", truncate_to_hour("etl_time").alias("hour"))
        .agg(
            count("*").alias("records"),
            count_distinct(*_FILE_KEYS).alias("files"),
            count_if(col("lag") > late_after_seconds).alias("late_records"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .withColumn("hour", hour_path("hour"))
        .withColumnRenamed("hour", "hour_path")
    )


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Find top-level, `mail` and `mail.commonHeaders` keys that the input schema drops.

    The schema is fixed, so a field that the service adds would otherwise go unnoticed. Each key
    is reported with the ID of the first line containing it, as an example to inspect.
    """
    text = col("line_text")
    map_type = "map<string, string>"
    event_schema = StructType.fromDDL(RAW_EVENT_SCHEMA)
    mail_schema = event_schema["mail"].dataType
    parsed_event = parse_json_object(text, f"struct<mail: {map_type}>")
    headers = col("event.mail")["commonHeaders"]
    typed_headers = from_json(text, f"struct<mail: struct<commonHeaders: {map_type}>>")
    # Re-parse only lines where a JSON string could be mistaken for the headers object.
    header_keys = when(
        may_contain_quoted_object(text),
        map_keys(typed_headers["mail"]["commonHeaders"]),
    ).when(headers.startswith("{"), json_object_keys(headers))

    def find_unknown_paths(prefix: str, keys: Column, schema: StructType) -> Column:
        unknown_keys = array_except(coalesce(keys, array()), lit(schema.names))
        return transform(unknown_keys, lambda key: concat(lit(prefix), key))

    paths = concat(
        find_unknown_paths("", json_object_keys(text), event_schema),
        find_unknown_paths("mail.", map_keys("event.mail"), mail_schema),
        find_unknown_paths(
            "mail.commonHeaders.", header_keys, mail_schema["commonHeaders"].dataType
        ),
    )
    return (
        filter_not_null(
            with_column_evaluated_once(lines, "event", parsed_event), "event"
        )
        .select("folder", "line_id", explode(array_distinct(paths)).alias("path"))
        .groupBy("folder", "path")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def payload_key_profile(log: DataFrame) -> DataFrame:
    """Profile payload keys per event class, with their JSON types and frequencies.

    There are few distinct payload schemas, so rows are counted by schema before exploding the keys.
    """
    payload_schema = transform(
        map_entries(parse_json_value(col("event_data"), "map<string, variant>")),
        lambda entry: struct(
            entry["key"].alias("payload_key"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    schema_counts = (
        filter_not_null(
            with_column_evaluated_once(log, "shape", payload_schema), "shape"
        )
        .groupBy("event_class", "shape")
        .count()
    )
    key_counts = (
        schema_counts.select("event_class", "count", inline(array_distinct("shape")))
        .groupBy("event_class", "payload_key", "json_type")
        .agg(F.sum("count").alias("events"))
    )
    class_totals = schema_counts.groupBy("event_class").agg(
        F.sum("count").alias("payloads")
    )
    return (
        join_null_safe(key_counts, class_totals, ["event_class"])
        .withColumn("share", col("events") / col("payloads"))
        .drop("payloads")
    )
