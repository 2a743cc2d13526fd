"""Group duplicates by finding the connected components of an edge list of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from mailtrail.folders import materialize
from mailtrail.operators.graph import connected_components


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum id reachable from a row's `id` via `edges` (`a`, `b`)."""
    components = connected_components(edges).toDF("id", "group")
    min_ids = materialize(
        components.groupBy("group").agg(F.min("id").alias("smallest")), "components"
    )
    labelled = df.join(components.join(min_ids, "group").drop("group"), "id", "left")
    return labelled.withColumn("component_id", coalesce("smallest", "id")).drop(
        "smallest"
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with a task-local union-find and return the minimum node in each node's component.

    Initialize `roots` to 0, 1, 2 and so on. By emitting one edge from each node to its root, a task
    preserves connectivity without emitting every pair.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
