"""Find near-duplicate embeddings using a robust-pruned nearest-neighbour graph.

1. Deduplicate identical vectors into a single point with a copy count.
2. Partition the points into overlapping cluster shards and build a graph per shard.
3. Merge each point's adjacency lists across its shards.
4. Search for each point in its nearest shard's subgraph of the merged graph, starting from the
   medoids. Expand the range search in all of its shards.
5. Verify candidate pairs in double precision. Tasks emit only counts and spanning links.
6. Audit recall against brute force, sampling until enough points have true links. If recall is
   too low, retry with more overlap and a wider search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailtrail.folders import release_materialized, materialize
from mailtrail.llm import pruned_graph
from mailtrail.llm.arrays import to_list_array, to_padded_matrix
from mailtrail.llm.cells import MAX_BRANCHES, assign_overlapping_cells
from mailtrail.llm.columns import column
from mailtrail.llm.components import union_find, with_component_id
from mailtrail.llm.pruned_graph import GraphConfig, RangeSearch
from mailtrail.llm.spheres import paired_dot_products, rng_for_key, normalize_rows
from mailtrail.llm.vectors import is_finite
from mailtrail.llm.workers import ship_library

MIN_COSINE = 0.93

# Graph search runs in single precision, so relax the threshold slightly to allow for rounding.
_SEARCH_MARGIN = 1e-4
_AUDIT_BLOCK = 1024
_PROBE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. Each point is assigned to `overlap` shards of about `shard_rows` points.

    The recall audit samples `audit_rows` points, then continues until `audit_linked` of them have
    a true link or no points remain. Recall must reach `min_recall` within `attempts` attempts.
    """

    overlap: int = 3
    shard_rows: int = 1024
    branches: int = MAX_BRANCHES
    graph: GraphConfig = GraphConfig()
    audit_rows: int = 1000
    min_recall: float = 0.95
    attempts: int = 4
    audit_linked: int = 100

    def widened(self) -> IndexConfig:
        """Return the config for a retry, with larger overlap, graph degree and beam width."""
        graph = replace(
            self.graph, degree=self.graph.degree * 3 // 2, beam=2 * self.graph.beam
        )
        return replace(self, overlap=2 * self.overlap, graph=graph)


def find_near_duplicates(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    plan: IndexConfig = IndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least `min_cosine`, and no others.

    Returns one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id`
    (the smallest id in its connected component), `kept` (whether the row has that id) and
    `audit_recall` (the fraction of true links found in the audit; null if there are none between
    distinct vectors). Raises RuntimeError if every attempt fails the recall audit.

    A vector is never linked if its label is null, or if it is null, all zeros or contains a null
    or non-finite value. Vectors of different lengths are never linked. Without `label_col`, all
    vectors are compared. Rows are deduplicated by id, keeping the greatest vector, and rows with a
    null id are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    ship_library(df.sparkSession)
    vectors_df = materialize(
        _prepare_vectors(df, id_col, vector_col, label_col), "vectors"
    )
    points_df = materialize(
        vectors_df.dropna()
        .groupBy("content", "group")
        .agg(
            *map(
                expr, ("min(id) AS id", "count(*) AS copies", "first(vector) AS vector")
            )
        ),
        "points",
    )
    matches_df, recall = _search_with_recall_check(
        points_df.drop("content"), min_cosine, plan
    )

    counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    totals_df = points_df.join(counts_df, "id", "left").select(
        "content", expr("id AS first"), n_links
    )
    members_df = (
        vectors_df.select("id", "content")
        .join(totals_df, "content", "left")
        .drop("content")
    )
    members_df = materialize(members_df, "members")
    release_materialized(vectors_df, points_df)

    edges_df = (
        members_df.select("id", "first")
        .union(matches_df.select("id", "root"))
        .toDF("a", "b")
    )
    return with_component_id(members_df, edges_df).select(
        col("id").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
        lit(recall).cast("double").alias("audit_recall"),
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Deduplicate by id, adding a blocking key `group` and a 128-bit exact-match hash `content`."""
    label = column(label_col) if label_col else lit(0)
    entry = struct(column(vector_col).alias("vector"), label.alias("label"))
    df = df.groupBy(column(id_col).cast("long").alias("id")).agg(
        F.max(entry).alias("entry")
    )
    vector = col("entry.vector")
    label = col("entry.label")
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    group_key = xxhash64(label, size(vector))
    content_hash = struct(
        xxhash64(group_key, vector).alias("a"), xxhash64(vector, group_key).alias("b")
    )
    return df.filter("id IS NOT NULL").select(
        "id",
        vector,
        group_key.alias("group"),
        when(is_valid, content_hash).alias("content"),
    )


def _search_with_recall_check(
    points_df: DataFrame, min_cosine: float, plan: IndexConfig
) -> tuple[DataFrame, float | None]:
    recall = 0.0
    for _ in range(plan.attempts):
        shards_df = assign_overlapping_cells(
            points_df, plan.overlap, plan.shard_rows, min_cosine, plan.branches
        )
        graph_df = shards_df.join(_build_merged_graph(shards_df, plan.graph), "id")
        matches_df = materialize(_search(graph_df, min_cosine, plan.graph), "links")
        recall = _estimate_recall(points_df, matches_df, min_cosine, plan)
        if recall is None or recall >= plan.min_recall:
            return matches_df, recall
        release_materialized(matches_df)
        plan = plan.widened()
    raise RuntimeError(f"recall is {recall:.3f} after {plan.attempts} attempts")


def _build_merged_graph(shards_df: DataFrame, plan: GraphConfig) -> DataFrame:
    """Build a graph per shard and merge each point's adjacency lists into `neighbours`."""

    def build_shard_graph(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        vectors = normalize_rows(shard["vector"]).astype(np.float32)
        adjacency = ids[pruned_graph.build(vectors, plan, rng_for_key(key[0]))]
        is_edge = adjacency != ids[:, None]
        return pa.table(
            {
                "id": ids,
                "neighbours": to_list_array(adjacency[is_edge], is_edge.sum(axis=1)),
            }
        )

    by_shard = shards_df.select("cell", "part", "id", "vector").groupBy("cell", "part")
    adjacency_df = by_shard.applyInArrow(
        build_shard_graph, "id long, neighbours array<long>"
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return adjacency_df.groupBy("id").agg(merged_neighbours.alias("neighbours"))


def _search(graph_df: DataFrame, min_cosine: float, plan: GraphConfig) -> DataFrame:
    """Return the `links` count (including copies) and local `root` per linked point and task.

    If a cell has several partitions, each one's points also query the graphs of the earlier ones.
    """

    def search_partition_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell, base_part, query_part = (value.as_py() for value in key)
        table = table.sort_by("id")
        ids, part, copies = (
            table[name].to_numpy() for name in ("id", "part", "copies")
        )
        base_rows = np.flatnonzero(part == base_part)
        query_rows = np.flatnonzero(part == query_part)
        vectors = normalize_rows(table["vector"])
        cells = to_padded_matrix(table["cells"], np.int64)

        candidates = np.zeros((len(query_rows), len(base_rows)), bool)
        if candidates.size:
            threshold = min_cosine - _SEARCH_MARGIN
            use_medoids = (cells[query_rows, 0] == cell) | (base_part != query_part)
            candidates = _search_range(
                table, vectors, base_rows, query_rows, use_medoids, threshold, plan.beam
            )
        if base_part == query_part:
            candidates = np.triu(candidates | candidates.T, 1)
        query_idx, base_idx = np.nonzero(candidates)
        left, right = _deduplicate_cell_pairs(
            query_rows[query_idx], base_rows[base_idx], cells, cell
        )
        verified = paired_dot_products(vectors, left, vectors, right) >= min_cosine
        left, right = left[verified], right[verified]

        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = ids[union_find(np.arange(len(ids)), left, right)]
        return pa.table({"id": ids, "links": n_links, "root": roots}).filter(
            n_links > 0
        )

    replicated_df = graph_df.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    pair_cols = {"host": least("part", "other"), "guest": greatest("part", "other")}
    by_partition_pair = replicated_df.withColumns(pair_cols).groupBy(
        "cell", "host", "guest"
    )
    return by_partition_pair.applyInArrow(
        search_partition_pair, "id long, links long, root long"
    )


def _search_range(
    table: pa.Table,
    vectors: np.ndarray,
    base_rows: np.ndarray,
    query_rows: np.ndarray,
    use_medoids: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Range-search the subgraph induced by `base_rows` for each query.

    A query starts from the medoids where `use_medoids` is set, and otherwise only from its own node.
    """
    vectors = vectors.astype(np.float32)
    neighbours = table["neighbours"].combine_chunks()
    dst = (
        pc.index_in(neighbours.flatten(), table["id"].take(base_rows))
        .fill_null(-1)
        .to_numpy()
    )
    src = neighbours.value_parent_indices().to_numpy()[dst >= 0]
    dst = dst[dst >= 0]
    in_subgraph = np.isin(src, base_rows)
    edges = np.stack([np.searchsorted(base_rows, src[in_subgraph]), dst[in_subgraph]])
    search = RangeSearch(vectors[base_rows], edges, min_cosine, beam_width)

    # Besides the medoids, each query enters at its own node, or else at a neighbour in the subgraph.
    local_entries = np.zeros(len(table), np.int64)
    local_entries[src] = dst
    local_entries[base_rows] = np.arange(len(base_rows))
    medoids = pruned_graph.find_medoids(vectors[base_rows], np.random.default_rng(0))
    entry_points = np.column_stack(
        [np.tile(medoids, (len(query_rows), 1)), local_entries[query_rows]]
    )

    candidates = np.empty((len(query_rows), len(base_rows)), bool)
    candidates[use_medoids] = search.from_entries(
        vectors[query_rows[use_medoids]], entry_points[use_medoids]
    )
    candidates[~use_medoids] = search.around(local_entries[query_rows[~use_medoids]])
    return candidates


def _deduplicate_cell_pairs(
    left: np.ndarray, right: np.ndarray, cells: np.ndarray, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep a pair that shares several cells only in the one nearest to its first point."""
    first = np.minimum(left, right)
    second = np.maximum(left, right)
    cell_rank = (cells == cell).argmax(axis=1)
    for i, j in product(range(cell_rank.max()), range(cells.shape[1])):
        in_nearer_cell = (i < cell_rank[first]) & (cells[first, i] == cells[second, j])
        first = first[~in_nearer_cell]
        second = second[~in_nearer_cell]
    return first, second


def _estimate_recall(
    points_df: DataFrame, matches_df: DataFrame, min_cosine: float, plan: IndexConfig
) -> float | None:
    """Estimate recall against brute force as the lower of a sample's micro and macro averages.

    Returns None only if every point was probed and no true link exists.
    """
    totals = np.zeros(4)
    for sample in _probe_blocks(points_df, plan.audit_rows):
        totals += _link_counts(points_df, matches_df, sample, min_cosine)
        if totals[0] >= max(plan.audit_linked, 1):
            break
    n_linked, n_expected, n_found, recall_sum = totals.tolist()
    return (
        round(min(n_found / n_expected, recall_sum / n_linked), 9) if n_linked else None
    )


def _probe_blocks(points_df: DataFrame, batch_size: int) -> Iterator[pa.Table]:
    """Yield every point once, in hash order, in batches that start at `batch_size` and grow."""
    remaining_df = hashed_df = points_df.withColumn("chance", xxhash64("id"))
    while len(
        batch := remaining_df.orderBy("chance", "id").limit(batch_size).toArrow()
    ):
        yield batch
        if len(batch) < batch_size:
            return
        cursor = (
            lit(batch[key][-1].as_py()).cast("long").alias(key)
            for key in ("chance", "id")
        )
        remaining_df = hashed_df.filter(struct("chance", "id") > struct(*cursor))
        batch_size = max(batch_size, min(2 * batch_size, _PROBE_BATCH_SIZE))


def _link_counts(
    points_df: DataFrame, matches_df: DataFrame, sample: pa.Table, min_cosine: float
) -> list[float]:
    """Count sampled points with true links, and sum their expected links, found links and recall."""
    ids = sample["id"].to_numpy()
    groups = sample["group"].to_numpy()
    probes = normalize_rows(sample["vector"])

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK):
                block = batch.slice(start, _AUDIT_BLOCK)
                vectors = normalize_rows(block["vector"])[:, : probes.shape[1]]
                for probe_start in range(0, len(ids), _AUDIT_BLOCK):
                    probe_slice = slice(probe_start, probe_start + _AUDIT_BLOCK)
                    is_linked = (
                        probes[probe_slice, : vectors.shape[1]] @ vectors.T
                        >= min_cosine
                    )
                    is_linked &= groups[probe_slice, None] == block["group"].to_numpy()
                    is_linked &= ids[probe_slice, None] != block["id"].to_numpy()
                    totals[probe_slice] += is_linked @ block["copies"].to_numpy()
        yield pa.record_batch({"id": ids, "due": totals}).filter(totals > 0)

    expected_df = points_df.mapInArrow(count_true_links, "id long, due long")
    per_point_df = (
        expected_df.unionByName(
            matches_df.select("id", "links"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.sum("due").alias("due"), zeroifnull(F.sum("links")).alias("links"))
        .filter("due > 0")
    )
    sums = per_point_df.selectExpr(
        "count(*)", "sum(due)", "sum(links)", "sum(links / due)"
    ).first()
    return [value or 0 for value in sums]
