"""Tests for atomic writes, versioning and upserts in stored tables."""

import random

import pytest
from pyspark.sql.functions import assert_true, col, lit

from mailtrail.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from mailtrail.sinks.stored import StoredTable
from tests.support import measured, collect_tuples


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    failing_df = spark.range(5).filter(
        assert_true(col("id") < 4, "out of luck").isNull()
    )
    with pytest.raises(Exception, match="out of luck"):
        table.replace(failing_df)
    assert not table.exists()

    table.replace(spark.range(2))
    with pytest.raises(Exception, match="out of luck"):
        table.append(failing_df, "second")
    assert collect_tuples(table.read()) == [(0,), (1,)]
    assert not table.has_applied("second")

    table.append(spark.range(7, 8), "second")
    assert collect_tuples(StoredTable(spark, tmp_path).read()) == [(0,), (1,), (7,)]
    assert table.has_applied("second")


def test_self_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(0,), (1,)],
        [(1,)],
    )


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredTable(spark, tmp_path).replace(spark.range(1), "../outside")


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_changes=3)
    rng, expected = random.Random(0), {}
    for step in range(7):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([*"abcde", None], 3)
        ]
        table.upsert(
            spark.createDataFrame(
                changes, f"key string, step int, {TOMBSTONE_COLUMN} boolean"
            )
        )
        for key, _, is_deleted in changes:
            expected[key] = step
            if is_deleted:
                del expected[key]
        assert collect_tuples(table.read()) == sorted(expected.items(), key=repr)


def test_discards_only_versions_from_current_run(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(1), "earlier")
    table = StoredTable(spark, tmp_path)
    for label in ("first", "second", "third"):
        table.replace(spark.range(1), label)
        table.discard_own_history()
    labels = ["earlier", "first", "second", "third"]
    assert list(filter(table.has_applied, labels)) == ["earlier", "second", "third"]


def test_reads_versions_with_different_partitioning(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS odd")
    StoredTable(spark, tmp_path, ["odd"]).replace(df)
    StoredTable(spark, tmp_path).append(df)
    StoredTable(spark, tmp_path, ["id"]).append(df)
    assert collect_tuples(StoredTable(spark, tmp_path).read()) == sorted(
        collect_tuples(df) * 3
    )


def test_small_upserts_do_not_shuffle_or_rewrite_large_table(
    spark, tmp_path, no_broadcast
):
    num_rows = 200_000
    table = KeyedTable(spark, tmp_path, ["id"], max_changes=3)
    table.upsert(spark.range(num_rows).selectExpr("id", "hash(id) AS value"))
    for step in range(7):
        changes_df = spark.range(step, step + 2, numPartitions=1).withColumn(
            "value", lit(step)
        )
        table.upsert(changes_df.withColumn(TOMBSTONE_COLUMN, col("id") == 0))
        table.discard_own_history()
    assert sum(".full." in name for name in table.root.names()) == 1
    assert len(table.root.names()) <= 5

    with measured(spark) as row_counts:
        assert table.read().count() == num_rows - 1
    assert 0 < row_counts["shuffled"] < 200
    expected = [(key, min(key, 6)) for key in range(1, 8)]
    assert (
        collect_tuples(KeyedTable(spark, tmp_path, ["id"]).read().filter("id < 8"))
        == expected
    )
