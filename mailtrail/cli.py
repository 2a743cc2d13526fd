"""Command-line interface: `python -m mailtrail load | append | publish | query | sql | list`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from mailtrail.etl import load, load_into_log, open_sink, publish
from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.views import register_views
from mailtrail.schema import EVENT_CLASSES
from mailtrail.session import get_session
from mailtrail.sinks.event_table import EventTable
from mailtrail.sinks.quarantine import Quarantine

_INPUT_HELP = "folder with one subfolder per event class"
_QUARANTINE_HELP = "folder for the lines that can't be loaded"
_OUTPUT_HELP = "output folder of the load, or a JDBC address"
_DATA_HELP = "folder with the tables, such as mail_log.parquet"
_RESULT_HELP = "new folder for the whole result as Parquet; default: show some rows"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; `argv` defaults to the process's command-line arguments."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mailtrail.maintenance").setLevel(logging.INFO)
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "mailtrail", description="Load and analyse mail events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    sink_parser = argparse.ArgumentParser(add_help=False)
    add = sink_parser.add_argument
    add(
        "--format",
        default="json",
        choices=["json", "parquet", "orc"],
        help="of output files",
    )
    add("--table", default="mail_events", help="database table")
    add(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )

    add = add_command("load", _run_load, sink_parser)
    add("input_root", help=_INPUT_HELP)
    add("output", help=_OUTPUT_HELP)
    add("--checkpoint", help="folder for the progress of a stream; selects the stream")
    add(
        "--interval",
        help="keep the stream running and look for files this often: '1 minute'",
    )
    add(
        "--class",
        dest="classes",
        action="append",
        choices=EVENT_CLASSES,
        help="default: all",
    )
    add("--quarantine", help=_QUARANTINE_HELP)

    add = add_command("append", _run_append)
    add("input_root", help=_INPUT_HELP)
    add("event_table", help="the stored event table, such as tables/mail_log.stored")
    add("--quarantine", help=_QUARANTINE_HELP)

    add = add_command("publish", _run_publish, sink_parser)
    add("output", help=_OUTPUT_HELP)
    add("data_dir", help=_DATA_HELP)
    add(
        "--checkpoint",
        help="folder for the progress; each run then adds only what is new",
    )
    add(
        "--stand-in-requests",
        action="store_true",
        help="make up requests if there are none",
    )

    add = add_command("query", _run_query)
    add("name", choices=QUERIES, metavar="name", help="see the list command")
    add("data_dir", help=_DATA_HELP)
    add("--output", help=_RESULT_HELP)
    add(
        "--store", help="folder in which the query keeps its table, checkpoint or model"
    )
    add(
        "--since",
        type=_parse_timestamp,
        help="start of the new rows: an ISO date or time, UTC by default",
    )
    add(
        "--load-id",
        help="name by which an upsert knows a load; default: a digest of its content",
    )
    add("--addresses", help="text files with one address to erase per line")

    add = add_command("sql", _run_sql)
    add(
        "statement",
        help="Spark SQL over the tables, event_indicators and message_pivot",
    )
    add("data_dir", help=_DATA_HELP)
    add("--output", help=_RESULT_HELP)

    add_command("list", _list_queries)
    return parser


def _run_load(options: argparse.Namespace) -> None:
    """Load a landing area into files or a database."""
    counts = load(
        get_session(),
        options.input_root,
        options.output,
        options.checkpoint,
        classes=options.classes or EVENT_CLASSES,
        quarantine_root=options.quarantine,
        interval=options.interval,
        **_sink_options(options),
    )
    for event_class, (written, rejected) in (counts or {}).items():
        print(f"{event_class}: {written} written, {rejected} set aside")


def _run_append(options: argparse.Namespace) -> None:
    """Append the files not loaded yet to the event table that queries read."""
    spark = get_session()
    quarantine = options.quarantine and Quarantine(spark, options.quarantine)
    table = EventTable(spark, options.event_table)
    written, rejected = load_into_log(spark, options.input_root, table, quarantine)
    print(f"{written} written, {rejected} set aside")


def _run_publish(options: argparse.Namespace) -> None:
    """Turn the output of loads into the event table that queries read."""
    sink = open_sink(get_session(), options.output, **_sink_options(options))
    publish(sink, options.data_dir, options.checkpoint, options.stand_in_requests)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = QUERIES[options.name]
    option_names = ("store", "since", "load_id", "addresses")
    query_kwargs = {
        name: value for name in option_names if (value := getattr(options, name))
    }
    for name in query_kwargs:
        if name not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no --{name.replace('_', '-')}")
    _write_or_show(
        query(get_session(), options.data_dir, **query_kwargs), options.output
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement."""
    spark = get_session()
    register_views(spark, options.data_dir)
    _write_or_show(spark.sql(options.statement), options.output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _sink_options(options: argparse.Namespace) -> dict:
    jdbc_options = options.jdbc_options and json.loads(options.jdbc_options.read_text())
    return {
        "file_format": options.format,
        "table": options.table,
        "jdbc_options": jdbc_options,
    }


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
