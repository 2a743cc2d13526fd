"""Near-duplicate text detection using SimHash fingerprints and the pigeonhole principle.

If two fingerprints split into b blocks differ in at most d bits, at least b - d blocks are equal
(Manku, Jain and Das Sarma, 2007). Joining on every combination of b - d blocks therefore finds all
close pairs, and a Hamming distance check removes the false positives. No match is missed.

Identical fingerprints are deduplicated before the join. The block count grows with corpus size and
fingerprint similarity. Buckets that remain oversized are split into tiles that are compared across
many tasks, and each task emits only enough edges to keep its components connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from mailtrail.folders import materialize, materialize_with_count
from mailtrail.llm.arrays import lengths_to_offsets
from mailtrail.llm.columns import column, unique_column_name, sanitize_text
from mailtrail.llm.components import union_find, with_component_id
from mailtrail.llm.workers import with_computed_column
from mailtrail.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 1024

_FINGERPRINT_BITS = 64
_TARGET_BUCKET_SIZE = 128
_MAX_MASKS = 256
_HASH_BATCH_SIZE = 2**15
_LINK_BATCH_SIZE = 2**20


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a long `fingerprint` column: a bit is 1 if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are all runs of
    `shingle_words` words, including duplicates, joined by a space and hashed with XXH64. A text
    with fewer words forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in contents], pa.int64()
        )

    return with_computed_column(
        docs, "fingerprint", "long", sanitize_text(text_col), fingerprint_batch
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints match if their Hamming distance is at most `max_distance`, and groups are the
    connected components of those matches. Null and blank texts are matched like any others.
    Duplicate input rows produce duplicate output rows, and rows with the same id share a group.
    Rows with a null id match nothing and have no component. Empty input produces empty output,
    and other columns are ignored.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    fingerprints = materialize(
        with_fingerprint(texts, shingle_words).drop("text"), "fingerprints"
    )
    distinct_df = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    distinct_df, num_fingerprints = materialize_with_count(distinct_df, "distinct")

    exact_edges = (
        fingerprints.join(distinct_df, "fingerprint")
        .select("id", "first")
        .toDF("a", "b")
    )
    tile_pairs = _join_tile_pairs(
        _assign_buckets(distinct_df, num_fingerprints, max_distance, tile_size)
    )
    near_edges = tile_pairs.mapInArrow(
        lambda batches: (_spanning_links(batch, max_distance) for batch in batches),
        "a long, b long",
    )
    return with_component_id(
        fingerprints, exact_edges.union(near_edges)
    ).withColumnRenamed("id", "doc_id")


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    Rows with a null id are not grouped. Rows with the same id and text are deduplicated.
    """
    groups = near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    join_key = unique_column_name(docs, "surplus")
    ids_to_drop = groups.filter("doc_id <> component_id").select(
        col("doc_id").alias(join_key)
    )
    repeated_ids = docs.groupBy(column(id_col).alias("id")).count().filter("count > 1")
    if not repeated_ids.isEmpty():
        docs = docs.dropDuplicates([id_col, text_col])
    # Use a shuffle hash join to avoid sorting rows that carry the full text.
    return docs.join(
        ids_to_drop.hint("shuffle_hash"), column(id_col) == col(join_key), "left_anti"
    )


def block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one."""
    offsets = [
        _FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    single_block_masks = [
        (1 << stop) - (1 << start) for start, stop in pairwise(offsets)
    ]
    masks = [
        sum(subset)
        for subset in combinations(single_block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def candidate_block_counts(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the block counts to evaluate. More blocks mean smaller buckets but more masks.

    The first candidate keeps the mean bucket size small for uniformly distributed fingerprints.
    """
    feasible_counts = [
        num_blocks
        for num_blocks in range(
            max_distance + 1, min(2 * max_distance + 1, _FINGERPRINT_BITS) + 1
        )
        if comb(num_blocks, max_distance) <= _MAX_MASKS
    ]
    bucket_counts = {
        n: 2 ** (_FINGERPRINT_BITS * (1 - max_distance / n)) for n in feasible_counts
    }
    return [
        n
        for n in feasible_counts
        if num_fingerprints <= _TARGET_BUCKET_SIZE * bucket_counts[n]
    ] or feasible_counts[-1:]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_buckets(
    distinct_df: DataFrame, num_fingerprints: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return one row per fingerprint and mask, with its `bucket` and the bucket's `tiles` count.

    The block count is increased while doing so reduces the number of rows to join, including those
    replicated for oversized buckets. The choice does not affect which pairs match.
    """
    min_rows, best_plan = inf, None
    for num_blocks in candidate_block_counts(num_fingerprints, max_distance):
        masks = block_masks(num_blocks, max_distance)
        if num_fingerprints * len(masks) >= min_rows:
            break
        keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
        ]
        bucketed_df = distinct_df.withColumn("bucket", explode(array(*keys)))
        tile_counts = bucketed_df.groupBy("bucket").agg(
            ceil(count("*") / tile_size).alias("tiles")
        )
        oversized_df = materialize(tile_counts.filter("tiles > 1"), "crowded")
        num_tile_pairs = (
            oversized_df.selectExpr("sum(tiles * (tiles - 1) / 2)").first()[0] or 0
        )
        if (
            num_rows := num_fingerprints * len(masks) + num_tile_pairs * tile_size
        ) >= min_rows:
            break
        min_rows = num_rows
        best_plan = (bucketed_df, oversized_df)
    return lookup_join(*best_plan, ["bucket"], "left").fillna({"tiles": 1})


def _join_tile_pairs(bucketed_df: DataFrame) -> DataFrame:
    """Self-join the tiles in each bucket, returning each pair's members as `left` and `right`."""
    # A non-nullable tile avoids a null filter on one side, so both sides reuse the same shuffle.
    tile = zeroifnull(pmod(xxhash64("fingerprint"), "tiles")).alias("tile")
    tiles = (
        bucketed_df.groupBy("bucket", tile)
        .agg(
            F.max("tiles").alias("tiles"),
            collect_list(struct("fingerprint", "first")).alias("members"),
        )
        .filter("tiles > 1 OR size(members) > 1")
    )
    right_tile = explode(sequence("tile", col("tiles") - 1)).alias("tile")
    left = tiles.select("bucket", right_tile, col("members").alias("left"))
    right = tiles.select("bucket", "tile", col("members").alias("right"))
    return left.join(right, ["bucket", "tile"]).select("left", "right")


def _spanning_links(tile_pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    members = pa.concat_arrays(
        [tile_pairs[side].flatten() for side in ("left", "right")]
    )
    ids, node_indices = np.unique(
        members.field("first").to_numpy(), return_inverse=True
    )
    sizes = np.concatenate(
        [tile_pairs[side].value_lengths() for side in ("left", "right")]
    )
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)

    roots = np.arange(len(ids))
    for left, right in _find_close_pairs(
        fingerprints, lengths_to_offsets(sizes).tolist(), max_distance
    ):
        roots = union_find(roots, node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(ids))
    return pa.record_batch({"a": ids[has_parent], "b": ids[roots[has_parent]]})


def _find_close_pairs(
    fingerprints: np.ndarray, offsets: list[int], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each tile in the first half of `offsets` with the corresponding one in the second."""
    half = len(offsets) // 2
    matches, num_matches = [], 0
    for left, left_end, right, right_end in zip(
        offsets, offsets[1:], offsets[half:], offsets[half + 1 :]
    ):
        distances = np.bitwise_count(
            fingerprints[left:left_end, None] ^ fingerprints[right:right_end]
        )
        matches.append(np.argwhere(distances <= max_distance) + (left, right))
        num_matches += len(matches[-1])
        if num_matches > _LINK_BATCH_SIZE or right_end == offsets[-1]:
            yield np.concatenate(matches).T
            matches, num_matches = [], 0
