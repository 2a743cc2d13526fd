"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from mailtrail.operators.running import SUM, with_running_aggregate


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null `count` and an interpolated percentile for each of `quantiles`.

    Spark's `percentile` holds all distinct values of a group in one buffer. This instead ranks them
    with a distributed cumulative count and interpolates between the two values around each quantile.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = with_running_aggregate(
        histogram, "_up_to", SUM, col("count"), keys, [value_col], final="_all"
    )

    def interpolate(quantile: float) -> Column:
        rank = (col("_all") - 1) * quantile
        lower = F.min(when(col("_up_to") > floor(rank), col(value_col)))
        upper = F.min(when(col("_up_to") > ceil(rank), col(value_col)))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        F.max("_all").alias("count"),
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )
