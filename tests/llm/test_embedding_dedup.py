"""Tests for graph-based near-duplicate embedding search against all-pairs cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from mailtrail.llm import pruned_graph, queries
from mailtrail.llm.cells import assign_overlapping_cells
from mailtrail.llm.embedding_dedup import IndexConfig, find_near_duplicates
from mailtrail.llm.pruned_graph import GraphConfig
from mailtrail.llm.workers import ship_library
from tests.llm.brute_force import connected_components
from tests.llm.corpus import with_conflicting_columns
from tests.support import table_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, generate a random vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def make_near_duplicate_vectors(num_base, num_pairs, cluster_size):
    """Generate unrelated vectors, pairs on both sides of the threshold, and a dense cluster."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(num_base, 64)))
    paired = make_vectors_at_cosine(
        base[:num_pairs], rng.uniform(0.92, 0.96, num_pairs), rng
    )
    cluster = make_vectors_at_cosine(
        base[[-1] * cluster_size], rng.uniform(0.95, 0.999, cluster_size), rng
    )
    return rng.permutation(np.vstack([base, paired, cluster, cluster[:10]]))


def make_vectors_df(spark, vectors):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)


def exact_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_robust_prune_drops_neighbour_occluded_by_closer_one():
    angles = np.array([0, 0.1, 0.11, -0.3, 1.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 2, 0, 1, 1, 3]])
    neighbours = pruned_graph.robust_prune(
        vectors, np.array([0]), candidates, GraphConfig(degree=4)
    )
    assert neighbours.tolist() == [[1, 3, 4, 0]]


def test_greedy_search_from_medoids_finds_near_duplicates_despite_dense_cluster():
    rng = np.random.default_rng(1)
    config = GraphConfig()
    vectors = make_near_duplicate_vectors(700, 0, 300).astype(np.float32)
    neighbours = pruned_graph.build(vectors, config, rng)
    query_vectors = make_vectors_at_cosine(
        vectors, np.full(len(vectors), 0.99), rng
    ).astype(np.float32)
    entry_points = np.tile(
        pruned_graph.find_medoids(vectors, rng), (len(query_vectors), 1)
    )
    _, cosines = pruned_graph.greedy_search(
        vectors, neighbours, query_vectors, entry_points, config.beam
    )
    assert (cosines[:, 0] >= 0.93).mean() > 0.95


@pytest.mark.parametrize("branches", [256, 6], ids=["one level", "two levels"])
def test_sharded_search_has_high_recall_without_double_counting(
    spark, no_broadcast, branches
):
    vectors = make_near_duplicate_vectors(700, 300, 500)
    config = IndexConfig(
        shard_rows=150, branches=branches, attempts=1, audit_rows=len(vectors)
    )
    result = (
        find_near_duplicates(make_vectors_df(spark, vectors), plan=config)
        .sort("vec_id")
        .toPandas()
    )

    adjacency = exact_adjacency_matrix(vectors)
    true_degrees = adjacency.sum(axis=1)
    component_ids = connected_components(np.argwhere(adjacency).tolist())
    assert (result.n_links <= true_degrees).all()
    assert result.n_links.sum() >= 0.99 * true_degrees.sum()
    assert result.n_links[true_degrees == 1].mean() >= 0.95
    assert (
        result.component_id == [component_ids.get(n, n) for n in result.vec_id]
    ).mean() >= 0.99
    mean_recall = (
        result.n_links[true_degrees > 0] / true_degrees[true_degrees > 0]
    ).mean()
    assert result.audit_recall[0] == pytest.approx(mean_recall, abs=0.005)


def test_dense_cluster_is_distributed_across_tasks(spark):
    ship_library(spark)
    points = make_vectors_df(spark, make_near_duplicate_vectors(600, 0, 900)).toDF(
        "id", "vector", "group"
    )
    assignments = assign_overlapping_cells(
        points.withColumn("group", lit(0).cast("long")), 2, 100, 0.93
    )
    assert (
        assignments.groupBy("cell", "part").count().agg(F.max("count")).first()[0] < 260
    )
    assert assignments.select("id").distinct().count() == points.count()


def test_failed_recall_audit_retries_with_wider_index_or_raises(spark):
    # In low dimensions, many edges cross cluster boundaries.
    vectors = np.random.default_rng(0).normal(size=(600, 5))
    narrow_config = IndexConfig(overlap=1, shard_rows=40, min_recall=0.9, attempts=1)
    with pytest.raises(RuntimeError, match="recall is 0"):
        find_near_duplicates(make_vectors_df(spark, vectors), plan=narrow_config)
    result = find_near_duplicates(
        make_vectors_df(spark, vectors), plan=replace(narrow_config, attempts=3)
    )
    assert (
        result.agg(F.sum("n_links")).first()[0]
        >= 0.9 * exact_adjacency_matrix(vectors).sum()
    )


def test_recall_audit_keeps_sampling_until_it_finds_rare_duplicates(spark, monkeypatch):
    ids_by_hash = [row.id for row in spark.range(60).orderBy(xxhash64("id")).collect()]
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(60, 64)))
    vectors[ids_by_hash[-1]] = vectors[ids_by_hash[-2]] + 0.001
    empty_result = spark.range(0).selectExpr("id", "id AS links", "id AS root")
    monkeypatch.setattr(
        "mailtrail.llm.embedding_dedup._search", lambda *_: empty_result
    )
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        find_near_duplicates(
            make_vectors_df(spark, vectors), plan=IndexConfig(audit_rows=10, attempts=1)
        )


def test_recall_is_null_without_true_duplicates(spark):
    result = find_near_duplicates(
        make_vectors_df(spark, np.eye(6)), plan=IndexConfig(audit_rows=2)
    )
    assert collect_tuples(result, "n_links", "audit_recall") == [(0, None)] * 6
    assert dict(result.dtypes)["audit_recall"] == "double"


def test_handles_edge_case_rows(spark):
    duplicates = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (4, [1.0, -0.0], 1),
        (6, [1e200, 1e199], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singletons = [
        (10 + n, vector, 1)
        for n, vector in enumerate([*invalid_vectors, [1.0, 0.0, 0.0], [0.0, 1.0]])
    ]
    singletons += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0], 2)]
    df = spark.createDataFrame(
        [*duplicates, *singletons, (None, [1.0, 0.0], 1)], VECTOR_SCHEMA
    ).coalesce(1)

    result = find_near_duplicates(
        with_conflicting_columns(df, "id", "group", "content", "kept")
    )
    assert sorted(collect_tuples(result.drop("audit_recall"))) == sorted(
        [(n, 2, 4, n == 4) for n in (4, 5, 6)]
        + [(n, 0, n, True) for n, _, _ in singletons]
    )


def test_compares_all_rows_without_label_col_and_handles_empty_input(spark):
    df = spark.createDataFrame(
        [(1, [1.0], 1), (2, [2.0], None)], VECTOR_SCHEMA
    ).coalesce(1)
    assert collect_tuples(find_near_duplicates(df, label_col=None), "component_id") == [
        (1,),
        (1,),
    ]
    assert find_near_duplicates(df.where("vec_id = 0")).collect() == []


def test_sample_embedding_duplicates_match_brute_force(spark, sample_dir):
    rows = table_rows(sample_dir, "embeddings")
    labels = np.array([row["label"] for row in rows])
    adjacency = exact_adjacency_matrix(np.array([row["embedding"] for row in rows])) & (
        labels[:, None] == labels
    )
    actual = dict(
        collect_tuples(
            queries.embedding_duplicates(spark, sample_dir), "vec_id", "n_links"
        )
    )
    assert actual == {
        row["vec_id"]: degree for row, degree in zip(rows, adjacency.sum(axis=1))
    }
