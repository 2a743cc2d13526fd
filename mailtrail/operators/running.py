"""Skew-resistant running sums and maxima per key.

A plain window shuffles all rows of a key to one task. This module range-partitions large keys into
slices, computes a running aggregate within each slice, and combines it with that slice's prefix:
the aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from mailtrail.operators.joins import join_null_safe, get_split_count
from mailtrail.operators.rows import with_column_evaluated_once

# Slice sizes vary, so each task needs this many slices to balance the load.
_BOUNDARIES_PER_PARTITION = 30
# Maximum number of boundary candidates that a single task should have to merge.
_MAX_CANDIDATES = 2**18


class RunningAggregate(NamedTuple):
    """An associative aggregate and a function that combines two nullable partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
MAX = RunningAggregate(F.max, greatest)


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg: RunningAggregate,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    final: str | None = None,
) -> DataFrame:
    """Add column `name` with the running aggregate of `value` per key, including the current row.

    `order` is ascending, nulls first, and must be unique within a key. `final` optionally names a
    column for the aggregate over all rows of the key. `df` is read several times, so it should be
    materialized or come from an aggregation, whose shuffle Spark reuses.
    """
    sliced = _with_slice_id(df, keys, order)
    # Lead with a hash so the sort avoids comparing long keys with a common prefix.
    slice_window = Window.partitionBy("_hash", *keys, "_slice")
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partials = sliced.withColumn("_hash", xxhash64(*keys, "_slice")).withColumns(
        {
            "_so_far": agg.aggregate(value).over(running_window),
            "_in_slice": agg.aggregate(value).over(slice_window),
        }
    )
    result_cols = [agg.combine(col("_before"), col("_so_far")).alias(name)]
    if final:
        result_cols.append(coalesce("_whole", "_in_slice").alias(final))
    prefixes = broadcast(_slice_prefix_aggregates(sliced, agg, value, keys))
    joined = join_null_safe(partials, prefixes, [*keys, "_slice"], "left")
    return joined.select(*df.columns, *result_cols)


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `_slice`: the number of the key's boundaries at or before each row, by binary search.

    Boundaries are a fixed number of rows sampled by hash, so they are deterministic across retries.
    Each key gets boundaries in proportion to its row count, regardless of how its `order` values
    are distributed, and nearly all small keys get none.
    """
    num_boundaries = get_split_count(df, _BOUNDARIES_PER_PARTITION)
    row_hash = xxhash64(*df.columns)
    # The hash never affects the ordering. It stops Spark from pruning different columns in each
    # read of `df`, which would prevent shuffle reuse.
    sort_key = struct(*order, row_hash)
    boundaries = (
        _boundary_candidates(df, row_hash, num_boundaries)
        .orderBy(row_hash, *keys, *order)
        .limit(num_boundaries)
        .groupBy(*keys)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    search_state = join_null_safe(df, broadcast(boundaries), keys, "left").withColumns(
        {"_place": sort_key, "_passed": lit(0), "_is_cut": col("_cuts").isNotNull()}
    )
    for bit in reversed(range(num_boundaries.bit_length())):
        step_expr = f"if(get(_cuts, _passed + {2**bit - 1}) <= _place, _passed + {2**bit}, _passed)"
        search_state = search_state.withColumn("_passed", expr(step_expr))
    # Evaluate the slice id once. It is a join key, so Catalyst would otherwise inline it through
    # every search step, tripling the expression size each time.
    search_result = search_state.select(*df.columns, "_is_cut", "_passed")
    return with_column_evaluated_once(search_result, "_slice", col("_passed"))


def _boundary_candidates(
    df: DataFrame, row_hash: Column, num_boundaries: int
) -> DataFrame:
    """Return the rows from which slice boundaries are selected.

    Each partition sends its top `num_boundaries` rows to a single task. If there are enough
    partitions to overload it, rows are counted and downsampled to about twice the number needed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions * num_boundaries <= _MAX_CANDIDATES:
        return df
    row_count = df.agg(count_if(row_hash != 0) + 1).scalar()
    return df.filter(pmod(row_hash, row_count) < 2 * num_boundaries)


def _slice_prefix_aggregates(
    sliced: DataFrame, agg: RunningAggregate, value: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute each slice's aggregates over the preceding slices and over its entire key.

    Only keys with boundaries are included, so the result has at most two rows per boundary.
    """
    key_window = Window.partitionBy(*keys)
    prefix_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    merged = agg.aggregate(col("_part"))
    return (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(agg.aggregate(value).alias("_part"))
        .withColumns(
            {"_before": merged.over(prefix_window), "_whole": merged.over(key_window)}
        )
        .drop("_part")
    )
