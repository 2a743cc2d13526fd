"""Recipient segmentation by open and click rate."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from mailtrail.folders import materialize
from mailtrail.functions.events import (
    count_true_per_column,
    is_event_class,
    safe_divide,
    stage_flags,
)
from mailtrail.operators.recipients import explode_addresses
from mailtrail.operators.rows import filter_not_null

_RATE_COLUMNS = ("open_rate", "click_rate")
_STAGES = ("delivered", "opened", "clicked")
_MAX_ITERATIONS = 200


def recipient_segments(
    log: DataFrame, num_segments: int = 4, min_delivered: int = 3
) -> DataFrame:
    """Return rates and a k-means `segment` per address with at least `min_delivered` deliveries.

    Segments are numbered in ascending order of mean open rate, then click rate.
    """
    recipients = materialize(_engagement_rates(log, min_delivered), "rates")
    return recipients.withColumn(
        "segment",
        _nearest_centroid(_fit_centroids(recipients, num_segments))["segment"],
    )


def _engagement_rates(log: DataFrame, min_delivered: int) -> DataFrame:
    return (
        explode_addresses(
            filter_not_null(
                log.filter(is_event_class("delivery", "open", "click")), "message_id"
            )
        )
        .groupBy("address", "message_id")
        .agg(*stage_flags(_STAGES))
        .filter("delivered")
        .groupBy("address")
        .agg(*count_true_per_column(_STAGES))
        .filter(col("delivered") >= min_delivered)
        .select(
            "address",
            safe_divide("opened", "delivered").alias("open_rate"),
            safe_divide("clicked", "delivered").alias("click_rate"),
        )
    )


def _fit_centroids(recipients: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Return sorted k-means centroids of the distinct rate pairs, weighted by recipient count.

    Rates are ratios of small integers, so there are far fewer pairs to cluster than recipients.
    """
    rate_pairs = materialize(recipients.groupBy(*_RATE_COLUMNS).count(), "pairs")
    first_pairs = rate_pairs.select(*_RATE_COLUMNS).take(num_segments + 1)
    if len(first_pairs) <= num_segments:
        return sorted(map(tuple, first_pairs))

    points = rate_pairs.withColumn("features", array_to_vector(array(*_RATE_COLUMNS)))
    model = KMeans(
        k=num_segments, weightCol="count", tol=1e-9, maxIter=_MAX_ITERATIONS, seed=0
    ).fit(points)
    centroids = [tuple(map(float, centroid)) for centroid in model.clusterCenters()]
    if sum(map(bool, model.summary.clusterSizes)) < num_segments:
        centroids = reseed_empty_clusters(rate_pairs, centroids, num_segments)
    return sorted(centroids)


def reseed_empty_clusters(
    rate_pairs: DataFrame, centroids: list[tuple[float, ...]], num_segments: int
) -> list[tuple[float, ...]]:
    """Resume k-means from `centroids` until it converges with `num_segments` non-empty clusters.

    Poor initialization can leave a cluster empty. It is then reseeded at the point farthest from
    its assigned centroid. Each reseed lowers the error, so the process terminates.
    """
    weighted_means = [
        F.sum(col(name) * col("count")) / F.sum("count") for name in _RATE_COLUMNS
    ]
    for _ in range(_MAX_ITERATIONS):
        assigned = rate_pairs.withColumn("nearest", _nearest_centroid(centroids))
        new_centroids = sorted(
            row[1:]
            for row in assigned.groupBy("nearest.segment")
            .agg(*weighted_means)
            .collect()
        )
        if len(new_centroids) < num_segments:
            by_distance = rate_pairs.orderBy(
                _nearest_centroid(new_centroids)["distance"].desc(), *_RATE_COLUMNS
            )
            new_centroids.append(tuple(by_distance.select(*_RATE_COLUMNS).first()))
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-9):
            return new_centroids
        centroids = new_centroids
    raise RuntimeError(f"found no {num_segments} segments in {_MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    """Return a struct with the `distance` to the nearest centroid and its index as `segment`."""
    distances = (
        struct(
            hypot(col("open_rate") - open_rate, col("click_rate") - click_rate).alias(
                "distance"
            ),
            lit(index).alias("segment"),
        )
        for index, (open_rate, click_rate) in enumerate(centroids or [(0.0, 0.0)])
    )
    return array_min(array(*distances))
