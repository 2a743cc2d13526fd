"""Tests for the shared `conform` transformation. The malformed payloads are synthetic."""

from pyspark.sql.functions import col

from mailtrail.operators.conform import conform
from mailtrail.schema import EVENT_CLASSES, FLAT_TYPES
from tests.support import at, collect_dicts, make_df, record, collect_tuples

# Maps each payload to its expected (event_type, event_subclass, event_recipients).
FEEDBACK_CASES = {
    "{}": ("", "", "[]"),
    '{"recipients":["a"]}': ("", "", "[]"),
    '{"bounceSubType":"X","bouncedRecipients":[1]}': ("", "", "[]"),
    '{"complaintFeedbackType":"Abuse"}': ("", "", "[]"),
    '{"bounceType":"Permanent"}': ("permanent", "", "[]"),
    '{"bounceType":null,"bounceSubType":"ÜBER","bouncedRecipients":null}': (
        "none",
        "über",
        "[]",
    ),
    '{"bounceType":true,"bounceSubType":["A"]}': ("true", '["a"]', "[]"),
    '{"bounceType":"","bouncedRecipients":[ {"z": "\U0001f381", "a": "b  c"} ]}': (
        "",
        "",
        '[{"z":"\U0001f381","a":"b  c"}]',
    ),
    '{"complaintSubType":null,"bounceType":"A","bounceSubType":"B"}': (
        "none",
        "",
        "[]",
    ),
}

# Maps each file URI to its expected (bucket, filename).
FILE_URI_CASES = {
    "s3a://landing/open/a%20b.json": ("landing", "open/a%20b.json"),
    "s3n:///a": ("", "a"),
    "s3a://landing/": ("landing", ""),
    "s3a://landing": ("not-supported", "s3a://landing"),
    "s3://landing/a": ("not-supported", "s3://landing/a"),
    "file:///srv/a": ("not-supported", "file:///srv/a"),
}


def conform_records(spark, records):
    return conform(make_df(spark, "mail_records", records), keep=["record_id"])


def test_all_event_classes_share_flat_schema(spark):
    flat_df = conform_records(
        spark, [record(n, name) for n, name in enumerate(EVENT_CLASSES)]
    )
    assert flat_df.drop("record_id").dtypes == list(FLAT_TYPES.items())
    assert collect_tuples(
        flat_df.filter("etl_time IS NOT NULL"), "event_class"
    ) == sorted(zip(EVENT_CLASSES))


def test_feedback_columns_depend_on_payload_keys(spark):
    flat_df = conform_records(
        spark, [record(n, "bounce", text) for n, text in enumerate(FEEDBACK_CASES)]
    )
    actual = collect_tuples(
        flat_df, "event_data", "event_type", "event_subclass", "event_recipients"
    )
    assert {row[0]: row[1:] for row in actual} == FEEDBACK_CASES


def test_unparseable_event_time_is_preserved_as_string(spark):
    timestamps = ['"2025-01-06T05:30:00+05:30"', '"soon"', "1736121600", "null"]
    records = [
        record(n, "open", f'{{"timestamp":{text}}}')
        for n, text in enumerate(timestamps)
    ]
    rows = collect_dicts(conform_records(spark, records).orderBy("record_id"))
    assert [(row["event_time"], row["completion_time"]) for row in rows] == [
        ("2025-01-06T05:30:00+05:30", at()),
        ("soon", None),
        ("1736121600", None),
        ("", None),
    ]


def test_folder_selects_payload_and_record_sets_event_class(spark):
    records = [
        record(1, "open", '{"n":1}', claims="click", open='{"n":2}'),
        record(2, "open", claims="click"),
        record(3, "open", "[]"),
        record(4, "delay", claims="open"),
        {**record(5, "open"), "raw_event": None},
    ]
    flat_df = conform_records(spark, records)
    assert collect_tuples(flat_df, "record_id", "event_class", "event_data") == [
        (1, "click", '{"n":2}')
    ]


def test_bucket_is_parsed_only_from_supported_s3_uris(spark):
    records = [
        {**record(n, "open", "{}", uri), "file_uri": uri}
        for n, uri in enumerate(FILE_URI_CASES)
    ]
    actual = collect_tuples(
        conform_records(spark, records), "message_id", "bucket", "filename"
    )
    assert {row[0]: row[1:] for row in actual} == FILE_URI_CASES


def test_tags_column_can_be_passed_through(spark):
    records_df = make_df(
        spark, "mail_records", [record(1, "open", mail={"tags": {"campaign": ["x"]}})]
    )
    flat_df = conform(
        records_df.withColumn("tags", col("raw_event.mail.tags")), keep=["tags"]
    )
    assert collect_tuples(flat_df, "tags") == [({"campaign": ["x"]},)]
