"""End-to-end CLI tests, from landing files to reports."""

import pytest

from mailtrail import cli
from mailtrail.maintenance.summaries import DailyCounts
from mailtrail.plans.catalog import QUERIES
from tests.support import (
    at,
    make_event,
    write_landing_file,
    line,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_load_publish_and_query(run, spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    data_dir = tmp_path / "tables"
    result_dir = tmp_path / "result"
    write_landing_file(
        landing_dir,
        "open/a.json",
        line("open", "m1"),
        line("open", "m2"),
        line("send", "misfiled"),
    )
    write_landing_file(landing_dir, "click/a.json", line("click", "m2"))

    load_output = run(
        "load", landing_dir, output_dir, "--class", "open", "--class", "click"
    )
    assert (
        load_output == "open: 2 written, 1 set aside\nclick: 1 written, 0 set aside\n"
    )
    run("publish", output_dir, data_dir, "--stand-in-requests")

    run("query", "opened_not_clicked", data_dir, "--output", result_dir)
    assert collect_tuples(spark.read.parquet(str(result_dir)), "message_id") == [
        ("m1",)
    ]
    sql_output = run(
        "sql", "SELECT message_id FROM message_pivot WHERE clicked > 0", data_dir
    )
    assert "m2" in sql_output and "m1" not in sql_output


def test_append_creates_table_queryable_with_sql(run, tmp_path):
    landing_dir = tmp_path / "landing"
    data_dir = tmp_path / "tables"
    write_landing_file(landing_dir, "open/a.json", line("open", "appended"), "{cut off")
    for expected_output in ("1 written, 1 set aside\n", "0 written, 0 set aside\n"):
        assert (
            run("append", landing_dir, data_dir / "mail_log.stored") == expected_output
        )
    assert "appended" in run(
        "sql", "SELECT message_id FROM message_pivot WHERE opened = 1", data_dir
    )


def test_append_preserves_rows_of_plain_or_compacted_table(run, spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", mail_log=[make_event("send", time=at())]
    )
    for batch in (1, 2):
        write_landing_file(
            tmp_path,
            f"open/{batch}.json",
            line("open", "m1", timestamp="2025-01-07T00:00:00Z"),
        )
        run("append", tmp_path, f"{data_dir}/mail_log.stored")
        assert collect_tuples(
            QUERIES["message_pivot"](spark, data_dir), "sent", "opened"
        ) == [(1, batch)]
        run(
            "query",
            "compact_by_event_day",
            data_dir,
            "--store",
            f"{data_dir}/mail_log.stored",
        )


def test_store_and_since_options_are_passed_to_query(run, spark, tmp_path):
    events = [
        make_event("open", time=at(days=days), etl_time=at(days=days))
        for days in (0, 1)
    ]
    data_dir = write_tables(tmp_path / "tables", mail_log=events)
    store = str(tmp_path / "counts")
    run(
        "query",
        "daily_counts_backfill",
        data_dir,
        "--store",
        store,
        "--since",
        "2025-01-07",
    )
    assert [
        row.replaced for row in DailyCounts(spark, store).read().sort("day").collect()
    ] == [
        False,
        True,
    ]
    with pytest.raises(SystemExit, match="takes no --store"):
        run("query", "region_funnel", data_dir, "--store", store)


def test_list_shows_every_query_with_description(run):
    descriptions = dict(row.split(": ", 1) for row in run("list").splitlines())
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()
