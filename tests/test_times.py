"""Tests that timestamps and date parts use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql.functions import col, explode, lit, timestamp_micros

from mailtrail.functions.times import (
    hour_path,
    instant_text,
    parse_iso_timestamp,
    utc_day,
    utc_hour,
    utc_monday,
    utc_weekday,
)
from tests.support import at, collect_dicts

TIMESTAMP_CASES = {
    "2025-01-06T00:00:00Z": at(),
    "2025-01-06T00:00:00": at(),
    "2025-01-05T20:30:00-03:30": at(),
    "2025-01-06T00:00:00.000001999Z": at(microseconds=1),
    "2025-02-30T00:00:00Z": None,
    "2025-01-06T25:00:00Z": None,
    "06/01/2025 00:00": None,
    "2025": None,
    "now": None,
    "": None,
}


def test_parses_only_valid_iso_8601_timestamps(spark):
    input_df = spark.range(1).select(explode(lit(list(TIMESTAMP_CASES))).alias("text"))
    rows = collect_dicts(
        input_df.withColumn("instant", parse_iso_timestamp(col("text")))
    )
    assert {row["text"]: row["instant"] for row in rows} == TIMESTAMP_CASES


def test_date_parts_just_after_utc_midnight(spark):
    timestamp = lit(at(microseconds=1))
    time_funcs = (utc_day, utc_monday, utc_weekday, utc_hour, hour_path, instant_text)
    assert tuple(
        spark.range(1).select(*(func(timestamp) for func in time_funcs)).first()
    ) == (
        date(2025, 1, 6),
        date(2025, 1, 6),
        1,
        0,
        "year=2025/month=01/day=06/hour=00",
        "2025-01-06T00:00:00.000001Z",
    )


def test_pre_epoch_timestamps_round_down(spark):
    path = hour_path(timestamp_micros(lit(-1)))
    assert spark.range(1).select(path).first()[0] == "year=1969/month=12/day=31/hour=23"
