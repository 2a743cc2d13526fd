"""Tests for the output and idempotency of the maintenance jobs."""

import math
import uuid
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import array, day, isnull, lit

from mailtrail.maintenance.events import (
    compact_by_day,
    merge_records,
    recover_misclassified,
    write_deduplicated,
)
from mailtrail.maintenance.requests import create_requests_table, stand_in_requests
from mailtrail.maintenance.summaries import DailyCounts
from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.sql import load_statements
from mailtrail.plans.views import register_views
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.files import FileSink
from tests.support import (
    assert_df_equal,
    at,
    collect_dicts,
    make_event,
    make_df,
    record,
    run_sql,
    collect_tuples,
    write_tables,
)


def parquet_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


@pytest.mark.parametrize(
    "name",
    [
        "dedup_events",
        "compact_by_event_day",
        "message_pivot_upsert",
        "suppression_list_upsert",
        "daily_counts_backfill",
    ],
)
def test_rerun_is_idempotent_and_rewrites_no_files(spark, odd_dir, tmp_path, name):
    QUERIES[name](spark, odd_dir, store=str(tmp_path))
    mtimes_before = parquet_file_mtimes(tmp_path)
    rerun_df = QUERIES[name](spark, odd_dir, store=str(tmp_path))
    assert_df_equal(rerun_df, run_sql(load_statements()[name], odd_dir))
    assert mtimes_before.items() <= parquet_file_mtimes(tmp_path).items()


def test_reports_read_deduplicated_and_compacted_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, mail_log=[make_event("open", time=at())] * 3 + [make_event("click")]
    )
    for name in ("dedup_events", "compact_by_event_day"):
        QUERIES[name](spark, data_dir, store=f"{data_dir}/mail_log.stored")
        assert collect_tuples(
            QUERIES["message_pivot"](spark, data_dir), "opened", "clicked"
        ) == [(1, 1)]


@pytest.mark.parametrize(
    "names",
    list(permutations(["dedup_events", "compact_by_event_day", "merge_new_events"])),
    ids=" ".join,
)
def test_maintenance_jobs_run_on_same_table_in_any_order(spark, tmp_path, names):
    data_dir = write_tables(
        tmp_path,
        mail_log=[make_event("open", time=at())] * 3,
        mail_records=[
            record(1, "click", '{"timestamp":"2025-01-07T00:00:00"}'),
            record(2, "open"),
        ],
        mail_requests=[{"message_id": "m1", "region": "EU"}],
    )
    for name in names:
        QUERIES[name](spark, data_dir, store=f"{data_dir}/mail_log.stored")

    assert collect_tuples(
        QUERIES["region_funnel"](spark, data_dir), "opened", "clicked"
    ) == [(1, 1)]
    counts_df = QUERIES["daily_counts_backfill"](spark, data_dir)
    assert collect_tuples(counts_df, day("day"), "event_class", "events") == [
        (6, "open", 1),
        (7, "click", 1),
    ]
    register_views(spark, data_dir)
    assert collect_tuples(spark.sql("SELECT opened, clicked FROM message_pivot")) == [
        (1, 1)
    ]


def test_synthetic_requests_match_expected_distribution(spark):
    num_samples = 40_000
    log_df = spark.range(num_samples).select(
        lit("m1").alias("message_id"),
        array(lit("ann@example.test")).alias("mail_to"),
        lit(at()).alias("completion_time"),
    )
    requests = collect_dicts(stand_in_requests(log_df))
    observed = Counter(
        (row["region"], (at() - row["request_time"]).total_seconds())
        for row in requests
    )
    for region, region_prob in {
        "NA": 0.85,
        "LATAM": 0.05,
        "APAC": 0.05,
        "EU": 0.05,
    }.items():
        for lead_seconds, lead_prob in enumerate([1 / 8, 1 / 4, 1 / 4, 1 / 4, 1 / 8]):
            expected = num_samples * region_prob * lead_prob
            assert abs(
                observed.pop((region, lead_seconds)) - expected
            ) <= 5 * math.sqrt(expected)
    assert not observed


def test_requests_table_is_created_only_once(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    log_df = make_df(
        spark,
        "mail_log",
        [make_event("open", time=at()), *[make_event("send", None)] * 2],
    )
    requests_df = create_requests_table(log_df, str(tmp_path))
    assert collect_tuples(requests_df, "message_id", isnull("request_time")) == [
        ("m1", False),
        (None, True),
        (None, True),
    ]
    assert_df_equal(
        create_requests_table(log_df.limit(1), str(tmp_path), seed=9),
        requests_df.toArrow(),
    )


def test_deduplication_keeps_all_columns_of_first_occurrence(spark, tmp_path):
    first = make_event("open", filename="b", subject="first")
    duplicates = [
        make_event("open", filename="c"),
        first,
        make_event("open", filename="a", etl_time=at(hours=1)),
    ]
    deduplicated_df = write_deduplicated(
        make_df(spark, "mail_log", duplicates), str(tmp_path)
    )
    assert collect_dicts(deduplicated_df) == [{**first, "copies": 3}]


def test_merge_inserts_each_new_event_once(spark, tmp_path):
    log = EventTable(spark, tmp_path)
    log.replace(make_df(spark, "mail_log", [make_event("open", "old")] * 2))
    incoming = enumerate(["old", "new", "new", None])
    records_df = make_df(
        spark,
        "mail_records",
        [record(n, "open", "{}", message_id) for n, message_id in incoming],
    )

    for actions in (["known", "inserted", "repeat"], ["known", "known", "known"]):
        report_df = merge_records(log, records_df)
        assert collect_tuples(report_df, "record_id", "action") == list(
            enumerate([*actions, "rejected"])
        )
        assert collect_tuples(log.read(), "message_id", "bucket") == [
            ("new", "landing"),
            ("old", "bucket"),
            ("old", "bucket"),
        ]


def test_pivot_upsert_applies_new_loads_and_skips_replays(spark, tmp_path):
    store = str(tmp_path / "pivot")
    history = [make_event("send", "m1"), make_event("send", "m2")]
    first_dir = write_tables(
        tmp_path / "a", mail_log=history, mail_records=[record(1, "open")]
    )
    new_records = [record(2, "open"), record(3, "open", message_id="m3")]
    second_dir = write_tables(tmp_path / "b", mail_records=new_records)
    for data_dir in (first_dir, first_dir, second_dir):
        pivot_df = QUERIES["message_pivot_upsert"](spark, data_dir, store=store)
    assert collect_tuples(pivot_df, "message_id", "sent", "opened", "change") == [
        ("m1", 1, 2, "updated"),
        ("m2", 1, 0, "kept"),
        ("m3", 0, 1, "inserted"),
    ]


def test_load_is_identified_by_content_or_explicit_load_id(spark, tmp_path):
    def upsert_and_count_opens(message_id, copies=1, **options):
        records = [record(1, "open", message_id=message_id)] * copies
        data_dir = write_tables(tmp_path / uuid.uuid4().hex, mail_records=records)
        pivot_df = QUERIES["message_pivot_upsert"](
            spark, data_dir, store=f"{tmp_path}/p", **options
        )
        return dict(collect_tuples(pivot_df, "message_id", "opened"))

    assert upsert_and_count_opens("m1", 2) == {"m1": 2}
    assert (
        upsert_and_count_opens("m7", 2)
        == upsert_and_count_opens("m7", 2)
        == {"m1": 2, "m7": 2}
    )
    assert upsert_and_count_opens("m7", 2, load_id="second") == {"m1": 2, "m7": 4}


def test_compaction_respects_max_rows_per_file(spark, tmp_path):
    events = [make_event("open", time=at())] * 25 + [
        make_event("open", time=at(days=1)),
        make_event("send"),
    ]
    compact_by_day(
        make_df(spark, "mail_log", events), str(tmp_path), max_rows_per_file=10
    )
    assert Counter(path.parent.name for path in parquet_file_mtimes(tmp_path)) == {
        "day=2025-01-06": 3,
        "day=2025-01-07": 1,
        "day=__HIVE_DEFAULT_PARTITION__": 1,
    }


def test_backfill_reads_and_writes_only_affected_partitions(spark, tmp_path):
    existing_events = [
        make_event("open", time=at()),
        make_event("open", time=at(days=1)),
    ]
    late_events = [make_event("open", time=at(days=1))]
    log_df = compact_by_day(
        make_df(spark, "mail_log", existing_events + late_events), str(tmp_path / "log")
    )
    counts = DailyCounts(spark, str(tmp_path / "counts"))
    counts.rebuild(make_df(spark, "mail_log", existing_events))
    mtimes_before = parquet_file_mtimes(tmp_path / "counts")

    # Deliberately corrupt the unaffected partition so the backfill fails if it reads it.
    [unaffected_file] = (tmp_path / "log").rglob("day=2025-01-06/*.parquet")
    unaffected_file.write_text("unreadable")
    counts.backfill(log_df, make_df(spark, "mail_log", late_events))

    assert collect_tuples(counts.read(), "events", "messages", "replaced") == [
        (1, 1, False),
        (2, 1, True),
    ]
    new_files = parquet_file_mtimes(tmp_path / "counts").keys() - mtimes_before.keys()
    assert {path.parent.name for path in new_files} == {"day=2025-01-07"}


def test_recovered_records_are_written_under_correct_event_class(spark, tmp_path):
    records = [
        record(1, "open", claims="click"),
        record(2, "open"),
        record(3, "open", "[]", claims="send"),
    ]
    sink = FileSink(spark, str(tmp_path))
    recover_misclassified(make_df(spark, "mail_records", records), sink)
    assert collect_tuples(sink.read_with_folder(), "folder", "filename") == [
        ("click", "open/file.json")
    ]
