"""Root finding and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits the
cost of a lost executor to one iteration. It also makes both sides of each join plain file scans, so
adaptive query execution (AQE) can split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from mailtrail.folders import release_materialized, materialize, materialize_with_count
from mailtrail.operators.rows import union_all


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given its single `parent`.

    A root is a parent that never appears as a child. Nodes in or leading into a cycle are dropped.
    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered. If any unresolved node leads to a root, the nearest one resolves in the next
    iteration, so an iteration that resolves nothing means only cycles remain.
    """
    pending = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("done"),
    )
    resolved_dfs = [pending.limit(0)]
    while True:
        ancestors = union_all([pending, *resolved_dfs]).toDF(
            "root", "next", "further", "next_done"
        )
        updated = pending.join(ancestors, "root", "left").select(
            "node",
            coalesce("next", "root").alias("root"),
            try_add("depth", zeroifnull("further")).alias("depth"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        progress = Observation()
        metrics = count_if("done").alias("done"), count_if(~col("done")).alias("left")
        updated = materialize(updated.observe(progress, *metrics), "ancestors")
        resolved_dfs.append(updated.filter("done"))
        pending = updated.filter(~col("done"))
        if not (progress.get.get("done") and progress.get.get("left")):
            return union_all(resolved_dfs).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its connected component, `group`.

    The label is the id of one of the component's nodes. Each iteration contracts the graph by
    merging every node into its minimum neighbour and relabelling the edges. Ordering by node id
    collapses stars and cliques immediately, and is used as long as it halves the edge count. After
    that, nodes are ordered by a hash reseeded in each iteration (Bögeholz, Brand and Todor, 2020),
    which shrinks any graph by a constant factor on average. Total work is roughly linear.
    """
    edges, edge_count = materialize_with_count(_simplify_edges(edges), "edges")
    mappings, order_by_id = [], True
    while edge_count:
        mapping = materialize(
            _min_neighbours(edges, None if order_by_id else len(mappings)), "merges"
        )
        mappings.append(mapping)
        relabelled = edges
        for endpoint in ("a", "b"):
            joined = relabelled.join(mapping.toDF(endpoint, "group"), endpoint)
            relabelled = joined.withColumn(endpoint, col("group")).drop("group")
        contracted, new_count = materialize_with_count(
            _simplify_edges(relabelled), "edges"
        )
        release_materialized(edges)
        edges, edge_count, order_by_id = (
            contracted,
            new_count,
            order_by_id and 2 * new_count <= edge_count,
        )

    components = mappings.pop() if mappings else edges.toDF("node", "group")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("group", "last"), "group", "left")
        resolved = joined.select("node", coalesce("last", "group").alias("group"))
        expanded = materialize(resolved, "groups")
        release_materialized(mapping, components)
        components = expanded
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    filtered = edges.filter(col("a") != col("b"))
    return filtered.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by id or, given a `seed`, by hash."""
    edges_by_node = edges.withColumn("node", explode(array("a", "b"))).groupBy("node")
    if seed is None:
        return edges_by_node.agg(F.min("a").alias("group"))
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    min_endpoint = when(hash_a <= hash_b, col("a")).otherwise(col("b"))
    return edges_by_node.agg(min_by(min_endpoint, least(hash_a, hash_b)).alias("group"))
