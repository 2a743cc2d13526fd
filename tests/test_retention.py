"""Tests for archiving and PII erasure, including partial failures. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest

from mailtrail.maintenance.events import compact_by_day
from mailtrail.maintenance.retention import archive_messages, erase_recipients
from mailtrail.plans.catalog import QUERIES
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.stored import StoredTable
from tests.support import (
    at,
    make_event,
    make_df,
    write_landing_file,
    make_outcome,
    collect_tuples,
    write_tables,
)

ERASED_ADDRESS = "eve@example.test"

JOURNEYS = [
    *[make_event("send", "old", at(days=-9))] * 2,
    make_event("send", "spanning", at(days=-9)),
    make_event("open", "spanning", at(days=1)),
    make_event("open", None, at(days=-9)),
    make_event("open", None, at(days=3)),
]
EVENTS = [
    make_outcome(
        "bounce", "named by a bounce", at(), " EVE@example.test", mail_to=None
    ),
    make_event("open", "named by a request", subject="For Eve"),
    make_event("open", None, mail_to=[ERASED_ADDRESS]),
    make_event("open", None),
    make_event("open", "other", subject="For all"),
]
REQUESTS = [
    {"message_id": "named by a bounce", "recipient": ["eve's alias"]},
    {"message_id": "named by a request", "recipient": [ERASED_ADDRESS]},
    {"message_id": "other", "recipient": ["ann@example.test"]},
]


@pytest.fixture
def log(spark, tmp_path):
    return EventTable(spark, tmp_path / "mail_log.stored")


@pytest.fixture
def archive(spark, tmp_path):
    return EventTable(spark, tmp_path / "archive/mail_log.stored")


@pytest.fixture
def requests(spark, tmp_path, log):
    log.replace(make_df(spark, "mail_log", EVENTS))
    table = StoredTable(spark, tmp_path / "mail_requests.stored")
    table.replace(make_df(spark, "mail_requests", REQUESTS))
    return table


@pytest.fixture
def eve(spark):
    return spark.sql("SELECT explode(array('Eve@example.test ', '', NULL)) AS address")


def count_pii_matches(root):
    contents = (
        str(pq.ParquetFile(path).read().to_pylist()) for path in root.rglob("*.parquet")
    )
    return sum(
        term in text.lower()
        for text in contents
        for term in ("eve@", "for eve", "eve's")
    )


def test_archives_whole_messages_and_appends_on_later_cutoff(
    spark, tmp_path, log, archive
):
    compact_by_day(make_df(spark, "mail_log", JOURNEYS), log.root.uri)
    for _ in range(2):
        archive_messages(log, archive, at())
        assert collect_tuples(archive.read(), "message_id") == [
            ("old",),
            ("old",),
            (None,),
        ]
        assert collect_tuples(log.read(), "message_id") == [
            ("spanning",),
            ("spanning",),
            (None,),
        ]

    archive_messages(log, archive, at(days=2))
    assert log.read().count() == 1
    pivot_df = QUERIES["message_pivot"](spark, str(tmp_path / "archive"))
    assert collect_tuples(pivot_df, "message_id", "sent") == [
        ("old", 2),
        ("spanning", 1),
        (None, 0),
    ]


def test_archiving_recovers_from_partial_failure_after_new_load(
    spark, log, archive, monkeypatch
):
    log.replace(make_df(spark, "mail_log", JOURNEYS))
    with monkeypatch.context() as patch:
        patch.setattr(log, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive_messages(log, archive, at())
    assert (log.read().count(), archive.read().count()) == (6, 3)

    late_events = [
        make_event("click", "old", at(days=-8)),
        make_event("send", "new", at(days=1)),
    ]
    log.append(make_df(spark, "mail_log", late_events))
    archive_messages(log, archive, at())
    all_events_df = make_df(spark, "mail_log", JOURNEYS + late_events)
    assert collect_tuples(log.read().union(archive.read())) == collect_tuples(
        all_events_df
    )
    assert archive.read().count() == 4


def test_erasure_removes_pii_from_all_files_and_is_idempotent(
    tmp_path, log, requests, eve
):
    assert count_pii_matches(tmp_path)
    assert erase_recipients(log, requests, eve) == (3, 2, [])
    assert not count_pii_matches(tmp_path)
    assert (
        log.read().filter("mail_to IS NOT NULL").count() == 2
        and log.read().count() == 5
    )

    paths_before = set(tmp_path.rglob("*"))
    assert erase_recipients(log, requests, eve) == (0, 0, [])
    assert set(tmp_path.rglob("*")) == paths_before


def test_erasure_recovers_from_partial_failure(
    tmp_path, log, requests, eve, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(requests, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_recipients(log, requests, eve)
    assert (log.read().count(), requests.read().count()) == (5, 3)
    assert erase_recipients(log, requests, eve).request_rows == 2
    assert not count_pii_matches(tmp_path)


def test_versions_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, log, requests, eve
):
    previous_version_dirs = sorted(map(str, tmp_path.glob("*.stored/0*")))
    reopened_tables = EventTable(spark, log.root.uri), StoredTable(
        spark, requests.root.uri
    )
    report = erase_recipients(*reopened_tables, eve)
    assert report.to_expire == previous_version_dirs and count_pii_matches(tmp_path)


def test_erasure_reads_addresses_from_text_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, mail_log=EVENTS, mail_requests=REQUESTS)
    addresses_path = str(write_landing_file(tmp_path, "addresses.txt", ERASED_ADDRESS))
    result_df = QUERIES["erase_recipients"](spark, data_dir, addresses=addresses_path)
    assert collect_tuples(
        result_df.dropna(subset="recipient"), "origin", "message_id"
    ) == [
        ("log", "other"),
        ("log", None),
        ("request", "other"),
    ]
