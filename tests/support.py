"""Test data builders and result comparison helpers. All mail data is synthetic."""

import json
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailtrail.schema import LOG_COLUMNS, TABLE_SCHEMAS

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def at(**offset):
    return START + timedelta(**offset)


def make_event(event_class, message_id="m1", time=None, **overrides):
    """Build an event table row, with optional column overrides."""
    row = dict.fromkeys(LOG_COLUMNS)
    row.update(
        event_class=event_class,
        message_id=message_id,
        completion_time=time,
        etl_time=START,
        account="shop",
        mail_to=["ann@example.test"],
        event_time="",
        event_type="",
        event_subclass="",
        event_recipients="[]",
        event_data="{}",
        bucket="bucket",
        filename="file",
    )
    return {**row, **overrides}


def make_outcome(event_class, message_id, time, *recipients, **overrides):
    """Build a delivery or soft bounce event for `recipients`."""
    if event_class == "delivery":
        details = {"event_data": json.dumps({"recipients": recipients})}
    else:
        entries = [{"emailAddress": address} for address in recipients]
        details = {"event_type": "transient", "event_recipients": json.dumps(entries)}
    return make_event(
        event_class,
        message_id,
        time,
        **{"mail_to": list(recipients), **details, **overrides},
    )


def record(record_id, folder, payload="{}", message_id="m1", claims=None, **overrides):
    """Build a typed record with its payload under the declared class, `claims` (default: `folder`)."""
    claims = claims or folder
    fields = {
        "eventType": claims.title(),
        claims: payload,
        "mail": {"messageId": message_id},
    }
    return {
        "record_id": record_id,
        "folder": folder,
        "file_uri": f"s3a://landing/{folder}/file.json",
        "raw_event": {**fields, **overrides},
    }


def line(event_class, message_id, **payload):
    """Build a valid JSON line for a landing file."""
    fields = {"eventType": event_class.title(), "mail": {"messageId": message_id}}
    return json.dumps({**fields, event_class: payload})


def write_landing_file(root, name, *lines):
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{text}\n" for text in lines), encoding="utf-8", newline=""
    )
    return path


def as_arrow(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(
        as_arrow(table, rows), StructType.fromDDL(TABLE_SCHEMAS[table])
    )


def add_file(data_dir, table, rows):
    """Write `rows` to a new Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_df_equal(actual_df, expected, json_columns=()):
    """Assert that a DataFrame and an Arrow table match in columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    actual_rows = _sorted_rows(actual, json_columns)
    expected_rows = _sorted_rows(expected, json_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch committed."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def corrupt_files(root, pattern):
    """Corrupt matching files so any job that reads them fails. Return a function that restores them."""
    contents = {path: path.read_bytes() for path in Path(root).rglob(pattern)}
    assert contents
    for path in contents:
        path.write_text("unreadable")
    return lambda: [path.write_bytes(content) for path, content in contents.items()]


@contextmanager
def measured(spark):
    """Yield a dict that is filled on exit with the row counts read and shuffled by the block's jobs."""
    sc = spark.sparkContext
    metrics = {"read": 0, "shuffled": 0}
    jvm_sc = sc._jsc.sc()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    jobs = map(sc.statusTracker().getJobInfo, job_ids)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _type_name(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "clock time"
    return "list" if pa.types.is_list(arrow_type) else str(arrow_type)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sorted_rows(table, json_columns):
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).isoformat()
        if name in json_columns and value is not None:
            try:
                return json.dumps(json.loads(value))
            except ValueError:
                return value
        return value

    rows = [
        {name: normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )
