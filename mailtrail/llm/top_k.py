"""Exact top-k maximum inner product search over a table of integer vectors.

The table is hash-partitioned into shards of bounded size, and each shard's ball tree is built once.
Queries search the shards in waves. After each wave, a query's hits are merged and its current kth
score becomes the initial pruning threshold for the next shards. Waves grow until one shuffles about
as many rows as the table has. Each wave is materialized to shared scratch storage, so losing an
executor requires recomputing at most part of one wave.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from mailtrail.folders import release_materialized, materialize, materialize_with_count
from mailtrail.llm.arrays import to_padded_matrix
from mailtrail.llm.ball_tree import LEAF_SIZE, NO_SCORE, BallTree
from mailtrail.llm.columns import column
from mailtrail.llm.workers import ship_library

SHARD_VALUES = 2**21

_WAVE_GROWTH = 8
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    shard_values: int = SHARD_VALUES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` top items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both tables must hold integer vectors, as produced by `vectors.quantize`. An item with the same
    id as the query is excluded, and ties go to the smaller id. Each task holds about `shard_values`
    vector components for items and the same number for queries.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded. Scores
    are clipped to [-2**62, 2**62] to avoid overflow. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and the result is empty if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = items.sparkSession
    ship_library(spark)
    item_stats = items.agg(count("*"), F.max(array_size(column(vector_col)))).first()
    item_count = item_stats[0]
    dim = item_stats[1] or 1
    rows_per_task = max(shard_values // dim, 1)
    min_shards = min(
        spark.sparkContext.defaultParallelism, item_count // (2 * LEAF_SIZE)
    )
    num_shards = max(math.ceil(item_count / rows_per_task), min_shards, 1)

    trees = materialize(
        _build_trees(_prepare_vectors(items, id_col, vector_col), num_shards), "trees"
    )
    queries, query_count = materialize_with_count(
        _prepare_vectors(queries, id_col, vector_col), "queries"
    )

    top_hits = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(0)
    for steps in _plan_waves(
        num_shards, max(item_count // max(query_count, 1), _WAVE_GROWTH)
    ):
        thresholds = (
            top_hits.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        num_blocks = max(
            math.ceil(query_count * len(steps) / num_shards / rows_per_task), 1
        )
        hits = _search_shards(
            queries.join(thresholds, "id", "left"),
            trees,
            steps,
            num_shards,
            num_blocks,
            k,
        )
        previous_hits = top_hits
        top_hits = materialize(_rank_hits(hits.union(top_hits.drop("rank")), k), "hits")
        release_materialized(previous_hits)
    release_materialized(trees, queries)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<long>")
    )
    valid_df = typed_df.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> isnotnull(x))"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _build_trees(items: DataFrame, num_shards: int) -> DataFrame:
    def build_tree(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["id"].to_numpy(), to_padded_matrix(shard["vector"], np.int64)
        )
        return pa.table({"shard": [key[0].as_py()], "tree": [tree.to_bytes()]})

    sharded_df = items.withColumn("shard", pmod(xxhash64("id"), num_shards))
    return sharded_df.groupBy("shard").applyInArrow(
        build_tree, "shard long, tree binary"
    )


def _plan_waves(num_shards: int, max_width: int) -> Iterator[range]:
    """Yield the shards to search in each wave, as offsets from a query's starting shard."""
    start, width = 0, 1
    while start < num_shards:
        yield range(start, min(start + width, num_shards))
        start = start + width
        width = min(width * _WAVE_GROWTH, max_width)


def _search_shards(
    queries: DataFrame,
    trees: DataFrame,
    steps: range,
    num_shards: int,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Cogroup each block of queries with its shard's ball tree and search the tree."""

    def search_block(block: pa.Table, tree_table: pa.Table) -> pa.Table:
        if not (len(block) and len(tree_table)):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        tree = BallTree.from_bytes(tree_table["tree"][0].as_py())
        ids = block["id"].to_numpy()
        dim = tree.points.shape[1]
        vectors = to_padded_matrix(block["vector"], np.int64, dim)[:, :dim]
        hits = tree.search(
            vectors, ids, block["floor"].fill_null(NO_SCORE).to_numpy(), k
        )
        indices = np.nonzero(hits.scores > NO_SCORE)
        return pa.table(
            {
                "query_id": ids[indices[0]],
                "vec_id": hits.ids[indices],
                "score": hits.scores[indices],
            }
        )

    routed_queries = queries.withColumn(
        "step", explode(sequence(lit(steps[0]), lit(steps[-1])))
    )
    routed_queries = routed_queries.withColumns(
        {
            "shard": (pmod(xxhash64("id"), num_shards) + col("step")) % num_shards,
            "block": pmod(F.hash("id"), num_blocks),
        }
    )
    replicated_trees = trees.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    cogrouped = routed_queries.groupBy("shard", "block").cogroup(
        replicated_trees.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_block, _HITS_SCHEMA)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
