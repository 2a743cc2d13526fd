"""Tests for binary token shards: best-fit packing against a linear scan, and lossless round trips."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtrail.llm import queries
from mailtrail.llm.best_fit import best_fit
from mailtrail.llm.pieces import SequenceFormat
from mailtrail.llm.token_shards import NULL_DOC_ID, Shard, read_sequences, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table_rows

END_ID = queries.BYTE_END_ID


@pytest.fixture(scope="module")
def layout(byte_ranks):
    return SequenceFormat(byte_ranks, END_ID, capacity=250)


def extract_segments(rows, capacity):
    """Validate the structure of each sequence and yield its (doc_id, start, ids) segments."""
    for row in rows:
        ids, offsets = (
            np.frombuffer(row["ids"], f"<u{row['id_bytes']}").tolist(),
            row["cu_seqlens"],
        )
        assert len(ids) == capacity and (offsets[0], offsets[-1]) == (
            0,
            row["n_tokens"],
        )
        assert row["position_resets"] == [
            offset for offset in offsets if offset < capacity
        ]
        assert len(set(ids[offsets[-1] :])) <= 1
        for doc_id, doc_start, start, stop in zip(
            row["doc_ids"], row["doc_starts"], offsets, offsets[1:]
        ):
            yield doc_id, doc_start, ids[start:stop]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 17).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_assigns_each_item_to_fullest_bin_with_capacity(case):
    capacity, sizes = case
    free_space = []
    for size, bin_index in zip(sizes, best_fit(sizes, capacity), strict=True):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            assert bin_index == len(free_space)
            free_space.append(capacity)
        assert free_space[bin_index] == min(candidates, default=capacity)
        free_space[bin_index] -= size


def test_splits_only_oversized_documents_and_preserves_all_tokens(
    spark, odd_docs, layout, tmp_path
):
    output_dir = str(tmp_path / "a b%20")
    manifest = write_shards(
        with_conflicting_columns(odd_docs, "ids", "group"), output_dir, layout, 200_000
    )
    rows = collect_dicts(read_sequences(spark, output_dir))

    encode, expected = layout.vocabulary.load(), []
    for doc_id, text in edge_case_documents():
        ids = [*encode([text or ""])[0].tolist(), END_ID]
        expected += [
            (doc_id, start, ids[start : start + 250])
            for start in range(0, len(ids), 250)
        ]
    assert sorted(extract_segments(rows, 250)) == sorted(expected)
    assert manifest.count() > 2
    assert manifest.groupBy().sum("n_sequences", "n_segments").first() == (
        len(rows),
        len(expected),
    )


def test_shard_files_are_plain_numpy_arrays(spark, byte_ranks, tmp_path):
    docs = spark.createDataFrame(
        [(7, "a b c d e f g"), (8, "a b"), (None, None)], DOCUMENT_SCHEMA
    )
    write_shards(
        docs.coalesce(1), str(tmp_path), SequenceFormat(byte_ranks, 70_000, capacity=5)
    )

    ids = np.load(tmp_path / "00000000.ids.npy", mmap_mode="r")
    assert ids.dtype == "<u4" and (ids == 70_000).astype(int).tolist() == [
        [0, 0, 0, 0, 0],
        [0, 0, 1, 1, 1],
        [0, 0, 1, 1, 1],
    ]
    shard = Shard.load(str(tmp_path), 0)
    assert shard.position_ids().tolist() == [
        [0, 1, 2, 3, 4],
        [0, 1, 2, 0, 1],
        [0, 1, 2, 0, 0],
    ]
    assert shard.cu_seqlens.tolist() == [5, 3, 3, 4]
    assert shard.origins.tolist() == [[7, 0], [7, 5], [8, 0], [NULL_DOC_ID, 0]]


def test_rejects_overwrite_of_completed_dataset_and_detects_corruption(
    spark, layout, tmp_path
):
    first_df, second_df = (
        spark.createDataFrame([(1, text)], DOCUMENT_SCHEMA).coalesce(1) for text in "ab"
    )
    write_shards(first_df, str(tmp_path), layout)
    ids_path = tmp_path / "00000000.ids.npy"
    original_bytes = ids_path.read_bytes()
    with pytest.raises(Exception, match="already exists"):
        write_shards(second_df, str(tmp_path), layout)
    assert ids_path.read_bytes() == original_bytes

    # Simulate file corruption.
    ids_path.write_bytes(original_bytes[:-1] + b"\x00")
    with pytest.raises(Exception, match="doesn't match its checksum"):
        read_sequences(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, no_docs, layout, tmp_path):
    assert write_shards(no_docs, str(tmp_path), layout).collect() == []
    assert read_sequences(spark, str(tmp_path)).collect() == []


def test_sample_documents_round_trip_through_shards(spark, sample_dir, byte_ranks):
    rows = collect_dicts(queries.token_files(spark, sample_dir))
    tokens_by_id = {rank: token for token, rank in byte_ranks.tokens().items()} | {
        END_ID: b""
    }
    decoded_texts = defaultdict(bytes)
    for doc_id, _, ids in sorted(extract_segments(rows, 2048)):
        decoded_texts[doc_id] += b"".join(map(tokens_by_id.get, ids))
    docs = table_rows(sample_dir, "documents")
    assert decoded_texts == {doc["doc_id"]: doc["text"].encode() for doc in docs}
    assert sum(row["n_tokens"] for row in rows) > 0.99 * 2048 * len(rows)
