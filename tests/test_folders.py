"""Tests that scratch data is written under the session's checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from mailtrail.folders import create_scratch_folder, materialize
from tests.support import collect_tuples


def test_materialized_rows_are_stable_and_stored_in_checkpoint_dir(spark):
    df = materialize(
        spark.range(9).select(expr("reflect('java.lang.Math', 'random') AS x")), "test"
    )
    assert collect_tuples(df) == collect_tuples(df.select("x"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "test")
