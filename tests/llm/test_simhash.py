"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtrail.llm import queries, simhash
from mailtrail.llm.components import union_find
from tests.llm.brute_force import connected_components
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import table_rows, collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + shingle_size]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(docs, shingle_size=4, max_distance=4):
    fingerprints = [(doc_id, fingerprint(text, shingle_size)) for doc_id, text in docs]
    pairs = combinations(fingerprints, 2)
    component_ids = connected_components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )
    return sorted(
        (doc_id, value, component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints
    )


def collect_groups(groups):
    return sorted(
        (doc_id, value % 2**64, component)
        for doc_id, value, component in collect_tuples(groups)
    )


def make_near_duplicate_chain(count):
    """Yield texts with one word changed per step, so the first and last match only transitively."""
    rng, words = random.Random(0), prose(700).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = str(rng.random())
        yield " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.sampled_from([0, 10**6, 10**9, 10**12]), st.sets(st.integers(0, 63), max_size=8)
)
def test_fingerprints_within_max_distance_share_a_blocking_key(
    corpus_size, flipped_bits
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    for num_blocks in simhash.candidate_block_counts(corpus_size, len(flipped_bits)):
        assert any(
            mask & diff_mask == 0
            for mask in simhash.block_masks(num_blocks, len(flipped_bits))
        )


def test_blocking_key_count_grows_with_corpus_size():
    min_block_counts = (
        simhash.candidate_block_counts(10**power, 4)[0] for power in (3, 7, 10)
    )
    assert [
        len(simhash.block_masks(num_blocks, 4)) for num_blocks in min_block_counts
    ] == [5, 15, 35]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_returns_min_id_in_component(edges):
    component_ids = connected_components(edges)
    roots = union_find(np.arange(30), *np.array(edges).T)
    assert roots.tolist() == [component_ids.get(n, n) for n in range(30)]


def test_edge_case_document_groups_match_brute_force(odd_docs):
    groups = simhash.near_duplicates(
        with_conflicting_columns(odd_docs, "id", "fingerprint", "component_id")
    )
    assert collect_groups(groups) == brute_force_groups(edge_case_documents())


@pytest.mark.parametrize("size, max_distance", [(4, 4), (1, 1)])
def test_splitting_skewed_buckets_preserves_matches(
    spark, no_broadcast, size, max_distance
):
    texts = [
        *make_near_duplicate_chain(150),
        *[prose(20, 1)] * 100,
        *(prose(20, n) for n in range(50)),
    ]
    docs = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    docs_df = spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(2)
    groups = simhash.near_duplicates(docs_df, size, max_distance, tile_size=4)
    assert collect_groups(groups) == brute_force_groups(docs, size, max_distance)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text, other_text = prose(300), prose(300, 1)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (9, other_text),
        (8, None),
        (7, " "),
        (None, text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1), "surplus", "count"
    )
    deduplicated_df = simhash.deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (3, text),
        (7, " "),
        (9, other_text),
        (None, text),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.deduplicate_documents(no_docs).collect() == []


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_groups(docs)
    ]
    assert (
        sorted(collect_tuples(queries.text_duplicates(spark, sample_dir))) == expected
    )
    assert any(doc_id != component for doc_id, _, component in expected)
