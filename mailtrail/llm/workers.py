"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from mailtrail.folders import StoragePath, create_scratch_folder
from mailtrail.llm.arrays import bounded_slices

_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to executors once per SparkContext, so they need no installation.

    Does nothing if the library was loaded from an archive, since `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS or not _PACKAGE_ROOT.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_ROOT.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_ROOT.parent).as_posix(), source.read_bytes()
            )
    target = (
        StoragePath(spark, create_scratch_folder(spark, "code"))
        / f"{_PACKAGE_ROOT.name}.zip"
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
    _SHIPPED_CONTEXTS.add(sc)


def with_computed_column(
    df: DataFrame,
    name: str,
    data_type: str,
    source: Column,
    func: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add or replace the column `name` by applying an Arrow UDF to `source`, without a shuffle.

    `func` receives the strings or lists of `source` in batches of a few megabytes. A value larger
    than that is passed in its own batch.
    """
    ship_library(df.sparkSession)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, bounded_slices(batch))

    return df.withColumn(name, arrow_udf(compute, data_type)(source))
