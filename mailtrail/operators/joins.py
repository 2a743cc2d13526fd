"""Join helpers for data with heavily skewed keys.

A bulletin sent to a mailing list can put a third of all events under one message id and address.
Aggregations handle this through partial aggregation before the shuffle. Joins need these helpers
because Spark's adaptive skew join optimization skips joins with a side fed directly by an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

# Caps the filter used by `bloom_prefilter` at 2**21 words, keeping the broadcast under 100 MB.
_BLOOM_WORD_BITS = 21
_BLOOM_BITS_PER_KEY = 3

_SALTS_PER_PARTITION = 4
_MAX_SPLITS = 4096
_SAMPLE_FRACTION = 0.02


def get_split_count(df: DataFrame, splits_per_partition: int) -> int:
    """Return the shuffle partition count times `splits_per_partition`, capped at `_MAX_SPLITS`."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * splits_per_partition, _MAX_SPLITS)


class HotKeys:
    """Keys holding more than 1/`lanes` of the rows, detected lazily from a sample.

    `lanes` is the number of salt buckets. If `df` is the union of the keys of several joins, pass
    their number as `joins` to share one sample between them.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], joins: int = 1):
        self._keys = df.select(*keys)
        self._joins = joins
        self.lanes = get_split_count(df, _SALTS_PER_PARTITION)

    @cached_property
    def hashes(self) -> list[int]:
        """Hashes of the hot keys, fewer than `lanes` per join.

        A key is excluded if its replicated lookup rows would outnumber its own rows.
        """
        max_hot_keys = self.lanes * self._joins
        sample = self._keys.sample(_SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(xxhash64(*sample.columns).alias("key")).rollup("key").count()
        )
        top_counts = dict(counts.orderBy(desc("count")).take(max_hot_keys + 1))
        threshold = max(
            top_counts.pop(None, 0) / max_hot_keys, self.lanes * _SAMPLE_FRACTION
        )
        return [key for key, count in top_counts.items() if count > threshold]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weigh_by: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with one row per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise `df` is sampled
    eagerly to detect hot keys. Their rows are salted and their lookup rows replicated to every salt
    bucket; without hot keys this is a plain join. Sampling only affects how work is distributed,
    never the result. `weigh_by` is either a cheaper DataFrame to sample, with a similar key
    distribution, or a `HotKeys` instance shared by several joins.

    `how` must be inner, left, left_semi or left_anti. Null keys never match.
    """
    keys = list(keys)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    hot_keys = (
        weigh_by if isinstance(weigh_by, HotKeys) else HotKeys(weigh_by or df, keys)
    )
    if not hot_keys.hashes:
        return df.join(lookup, keys, how)

    key_hash = xxhash64(*keys)
    num_salts = when(key_hash.isin(hot_keys.hashes), hot_keys.lanes).otherwise(1)
    # The partition id spreads exact duplicate rows, which a content hash alone cannot. Unlike
    # a random salt, it is deterministic across task retries.
    salted = df.withColumn(
        "_lane", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
    # Hashed together with the key, the salt doubles as a fast leading sort key for the join.
    salted_key = xxhash64(key_hash, "_lane")
    return (
        salted.withColumn("_lane", salted_key)
        .join(replicated.withColumn("_lane", salted_key), ["_lane", *keys], how)
        .drop("_lane")
    )


def bloom_prefilter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of a large `table` whose key is not in `keys_df`, without shuffling `table`."""
    return split_by_bloom_filter(table, keys_df, keys)[0]


def without_keys(
    table: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a null-safe anti join. Rows ruled out by a Bloom filter bypass the shuffle."""
    candidates, unmatched = split_by_bloom_filter(table, unwanted, keys)
    return unmatched.unionByName(
        join_null_safe(candidates, unwanted, keys, "left_anti")
    )


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large `table` into possible matches and definite non-matches against `keys_df`.

    Use this Bloom filter ahead of an exact join. It has no false negatives, even for null keys.
    Its size is bounded, so more keys only raise the false positive rate, which is about 4% at
    16 million keys. Each key sets a few bits in one 64-bit word (Putze et al., 2007), so the
    filter is built with an aggregation and probed with a broadcast join.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOOM_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions),
    )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    bloom = broadcast(bloom)
    return table.join(bloom, may_match, "left_semi"), table.join(
        bloom, may_match, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
