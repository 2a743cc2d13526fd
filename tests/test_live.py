"""Tests that streaming tables produce the same results regardless of batching, restarts and crashes."""

import random

import pytest

from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.sql import load_statements
from mailtrail.sinks.keyed import KeyedTable
from mailtrail.sources.tables import stream_table
from mailtrail.streaming.counts import LivePivot
from mailtrail.streaming.triggers import LiveClickReminders
from tests.support import (
    add_file,
    assert_df_equal,
    at,
    configured,
    corrupt_files,
    collect_dicts,
    make_event,
    measured,
    run_sql,
    table_rows,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that appends events, restarts the named stream and collects its rows."""

    def run_stream(name, *events):
        add_file(tmp_path, "mail_log", events)
        rows = collect_dicts(
            QUERIES[name](spark, str(tmp_path), store=str(tmp_path / "store"))
        )
        return sorted(tuple(row.values()) for row in rows)

    return run_stream


@pytest.mark.parametrize(
    "name, kind",
    [
        ("stream_message_pivot", LivePivot),
        ("stream_click_reminders", LiveClickReminders),
    ],
)
def test_multi_batch_backlog_is_compacted(spark, odd_dir, tmp_path, name, kind):
    rows = table_rows(odd_dir, "mail_log")
    num_batches = 7
    for batch in range(num_batches):
        add_file(tmp_path, "mail_log", rows[batch::num_batches])
    live_table = kind(spark, str(tmp_path / "store"))
    live_table.table.max_changes = 2

    actual_df = live_table.catch_up(
        stream_table(spark, str(tmp_path), "mail_log", batch_bytes=1)
    )
    assert_df_equal(actual_df, run_sql(load_statements()[name], odd_dir))
    assert live_table.table.has_applied(f"batch{num_batches - 1}")
    assert len(live_table.table.root.names()) < num_batches


def test_late_send_shifts_outcome_window(after):
    name = "stream_send_outcomes"
    assert after(
        name,
        make_event("bounce", time=at(hours=1)),
        make_event("send", time=at(hours=2)),
    ) == [("m1", at(hours=2), "timeout", None)]
    assert after(name, make_event("send", time=at())) == [
        ("m1", at(), "bounce", at(hours=1))
    ]


def test_partially_failed_batch_completes_on_restart(after, monkeypatch):
    name = "stream_send_outcomes"
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            after(
                name, make_event("send", time=at()), make_event("delivery", time=at())
            )
    assert after(name) == [("m1", at(), "delivery", at())]


def test_reminder_is_emitted_rescheduled_and_retracted(after):
    name = "stream_click_reminders"
    assert after(name, make_event("open", time=at(hours=1))) == []
    assert after(name, make_event("click", "m2", at(hours=25))) == [
        ("m1", at(hours=1), at(hours=25))
    ]
    assert after(name, make_event("open", time=at())) == [("m1", at(), at(hours=24))]
    assert after(name, make_event("click", time=at(hours=24))) == []


def test_late_delivery_retracts_bounce_alerts(after):
    name = "stream_bounce_alerts"
    bounce = make_event("bounce", time=at())
    delivery = make_event("delivery", time=at())
    alerts = after(name, *[bounce] * 3, *[delivery] * 12)
    assert alerts == [
        ("shop", at(hours=hours), 12, 3, 0.2) for hours in (-18, -12, -6, 0)
    ]
    assert after(name, delivery) == []


def test_late_event_merges_two_sessions(after):
    name = "stream_reading_sessions"
    assert (
        len(
            after(
                name,
                make_event("open", time=at()),
                make_event("open", time=at(hours=1)),
            )
        )
        == 2
    )
    assert after(name, make_event("click", time=at(minutes=30))) == [
        ("ann@example.test", at(), at(hours=1), 2, 1)
    ]


def test_session_can_span_multiple_days(after):
    name = "stream_reading_sessions"
    opens = [make_event("open", time=at(minutes=30 * step)) for step in range(-10, 110)]
    assert len(after(name, *opens[::2])) == 60
    assert after(name, *opens[1::2]) == [
        ("ann@example.test", at(hours=-5), at(hours=54.5), 120, 0)
    ]


@pytest.mark.parametrize(
    "name, first, second",
    [
        ("stream_send_outcomes", "delivery", "send"),
        ("stream_reading_sessions", "open", "click"),
    ],
)
def test_batch_reads_only_affected_day_partitions(
    spark, after, tmp_path, name, first, second
):
    times = [
        at(days=days, hours=12, minutes=minutes)
        for days in (0, 5)
        for minutes in (0, 40)
    ]
    after(name, *(make_event(first, f"m{time.day}", time) for time in times))

    restore_files = corrupt_files(tmp_path / "store", "day=2025-01-11/*.parquet")
    add_file(tmp_path, "mail_log", [make_event(second, "m6", at(hours=12, minutes=20))])
    QUERIES[name](spark, str(tmp_path), store=str(tmp_path / "store"))
    restore_files()
    assert after(name)[0][1:] in [
        (at(hours=12, minutes=20), "delivery", times[1]),
        (times[0], times[1], 2, 1),
    ]


def test_streaming_funnel_reads_and_shuffles_requests_once(
    spark, after, tmp_path, no_broadcast
):
    name, num_requests = "stream_region_funnel", 5000
    requests = ({"message_id": f"m{n}", "region": "EU"} for n in range(num_requests))
    add_file(tmp_path, "mail_requests", requests)
    after(name, make_event("send"))

    corrupt_files(tmp_path / "mail_requests.parquet", "*.parquet")
    with measured(spark) as metrics:
        assert after(name, make_event("send", "m2"), make_event("open")) == [
            ("EU", 0, 2, 0, 0, 1, 0, 0)
        ]
    assert 0 < metrics["shuffled"] < 50
