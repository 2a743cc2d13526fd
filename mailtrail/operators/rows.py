"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    row_number,
    unix_date,
    xxhash64,
)

from mailtrail.operators.joins import join_null_safe


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression, such as JSON parsing, must be evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but
    never inlines the output of a generator.
    """
    return rows.withColumn(name, explode(array(expr)))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def day_partition_filter(rows: DataFrame) -> Column:
    """Build a literal IN predicate on the `day` values in `rows`, enabling partition pruning.

    Collects one integer per calendar day, regardless of the row count.
    """
    epoch_day = unix_date("day")
    return epoch_day.isin(rows.agg(collect_set(epoch_day)).first()[0])


def aggregate_by_sorting(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimized for the min or max of strings, arrays or structs.

    Spark uses sort-based aggregation for these, which is fast only when keys differ in their first
    eight bytes. Message ids share a prefix, so a hash of the key is used as the leading column.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_share(rows: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add `share`: `value_col` as a fraction of its group total, or the grand total without `keys`.

    Totals are joined back because a window would shuffle each entire group to a single task.
    """
    total = F.sum(value_col).alias("_total")
    if not keys:
        return rows.withColumn("share", col(value_col) / rows.agg(total).scalar())
    joined = join_null_safe(rows, rows.groupBy(*keys).agg(total), keys)
    return joined.withColumn("share", col(value_col) / col("_total")).drop("_total")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so large groups shuffle few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= limit)
