"""Tests for ball-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from mailtrail.llm import queries
from mailtrail.llm.ball_tree import NO_SCORE, BallTree
from mailtrail.llm.top_k import top_k
from mailtrail.llm.vectors import quantize
from tests.llm.brute_force import exact_top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import table_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).integers(-200, 200, (20, 16))
    return centroids[rng.integers(0, 20, count)] + rng.integers(-5, 6, (count, 16))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 200])
@pytest.mark.parametrize("spread", [2, 1000, 2**29])
def test_search_is_exact_with_ties_and_scores_beyond_double_precision(count, spread):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count) - 5
    points = rng.integers(-spread, spread, (count, 3))
    tree = BallTree.from_bytes(BallTree.build(ids, points, leaf_size=2).to_bytes())
    hits = tree.search(points, ids, np.full(count, NO_SCORE), k=4)

    actual = [
        (ids[query], rank + 1, hits.ids[query, rank], hits.scores[query, rank])
        for query, rank in np.argwhere(hits.scores > NO_SCORE)
    ]
    vectors = dict(zip(ids.tolist(), points.tolist()))
    assert sorted(actual) == exact_top_k(vectors, vectors, 4)


def test_bounds_prune_search_and_shared_kth_score_improves_pruning():
    first_tree, second_tree = (
        BallTree.build(np.arange(8000), make_clustered_vectors(8000, seed), 16)
        for seed in (1, 2)
    )
    query_vectors = make_clustered_vectors(50, 3)
    dummy_ids = np.full(50, -1)
    no_threshold = np.full(50, NO_SCORE)
    baseline = second_tree.search(query_vectors, dummy_ids, no_threshold, 5)
    with_threshold = second_tree.search(
        query_vectors,
        dummy_ids,
        first_tree.search(query_vectors, dummy_ids, no_threshold, 5).scores[:, -1],
        5,
    )
    assert with_threshold.products < baseline.products < 0.5 * 50 * 8000


def test_sharded_search_with_duplicate_vectors_matches_brute_force(spark, no_broadcast):
    points = make_clustered_vectors(300)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-20))
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA).coalesce(2)
    result = top_k(df, df, k=5, shard_values=16 * 25)
    assert sorted(collect_tuples(result)) == exact_top_k(vectors, vectors, 5)


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1, 2],
        2: [1, 2],
        3: [0, 0],
        4: [],
        5: [-1, 0, 9],
        6: [3],
        9: [2**57 + 1, -1],
    }
    dropped_rows = [(1, [1, 2]), (6, [2]), (7, None), (8, [1, None]), (None, [5, 5])]
    df = spark.createDataFrame(
        [*valid_vectors.items(), *dropped_rows], VECTOR_SCHEMA
    ).coalesce(1)
    df = with_conflicting_columns(df, "id", "score", "shard", "floor")
    assert sorted(collect_tuples(top_k(df, df, k=9))) == exact_top_k(
        valid_vectors, valid_vectors, 9
    )


def test_clamps_scores_that_would_overflow(spark):
    df = spark.createDataFrame(
        [(1, [2**63 - 1]), (2, [2**40]), (3, [-(2**63)])], VECTOR_SCHEMA
    )
    result = top_k(df.coalesce(1), df.filter("vec_id = 1"), k=5)
    assert collect_tuples(result) == [(1, 1, 2, 2**62), (1, 2, 3, -(2**62))]


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA).coalesce(1)
    empty_df = df.filter("vec_id = 0")
    for items_df, queries_df in ((df, empty_df), (empty_df, df), (df, df)):
        assert top_k(items_df, queries_df, k=5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, -0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(enumerate(vectors), "n int, embedding array<float>")
    actual = [
        vector for _, vector in collect_tuples(df, "n", quantize(col("embedding")))
    ]
    assert actual == [[128, -1, 0], [], None, None, None, None]


def test_top_k_on_sample_embeddings_matches_brute_force(spark, large_sample_dir):
    rows = table_rows(large_sample_dir, "embeddings")
    item_vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in item_vectors.items() if vec_id % 50 == 0
    }
    result = queries.nearest_vectors(spark, large_sample_dir)
    assert sorted(collect_tuples(result)) == exact_top_k(item_vectors, query_vectors, 5)
