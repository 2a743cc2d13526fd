"""Tests for cost-balanced packing: token preservation, sequence utilization and cost balance."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailtrail.llm import queries
from mailtrail.llm.best_fit import best_fit
from mailtrail.llm.packing import (
    AttentionCost,
    balance_by_cost,
    pack_documents,
    assemble_sequences,
)
from mailtrail.llm.pieces import SequenceFormat
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table_rows, collect_tuples

COST = AttentionCost(1.0, 0.05)


@pytest.fixture(scope="module")
def layout(word_tokenizer):
    return SequenceFormat(word_tokenizer, end_id=1, capacity=300)


@pytest.fixture(scope="module")
def ids_of(word_tokenizer):
    tokenizer = Tokenizer.from_str(word_tokenizer.content)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def brute_force_balance(lengths, capacity):
    """Reference implementation of `balance_by_cost` that scans all sequences for each piece."""
    num_sequences = -(-sum(lengths) // capacity)
    costs = [0.0] * num_sequences
    used = [0] * num_sequences
    placements = []
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    while pending:
        neg_length, piece, start = pending.pop(pending.index(min(pending)))
        candidates = [
            n for n in range(num_sequences) if used[n] - neg_length <= capacity
        ]
        target = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else used.index(min(used))
        )
        size = min(-neg_length, capacity - used[target])
        placements.append((piece, start, size, target, used[target]))
        costs[target], used[target] = costs[target] + COST(size), used[target] + size
        pending += [(neg_length + size, piece, start + size)] * (size < -neg_length)
    return placements


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    return end_offsets


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    assert list(balance_by_cost(lengths, 16, COST)) == brute_force_balance(lengths, 16)


def test_balances_costs_better_than_best_fit():
    rng = random.Random(0)
    lengths = sorted(
        (min(int(rng.lognormvariate(4, 1)) + 1, 900) for _ in range(3000))
    )[::-1]
    placements = np.array(list(balance_by_cost(lengths, 2048, COST)))
    balanced_costs = np.bincount(placements[:, 3], COST(placements[:, 2]))
    best_fit_costs = np.bincount(best_fit(lengths, 2048), COST(np.array(lengths)))
    assert (
        balanced_costs.std() < 0.6 * best_fit_costs.std()
        and balanced_costs.max() < 0.6 * best_fit_costs.max()
    )


def test_slack_avoids_splitting_pieces():
    assert [piece.length for piece in balance_by_cost([6, 6, 6], 10, COST)] == [
        6,
        6,
        4,
        2,
    ]
    assert [
        piece.length for piece in balance_by_cost([6, 6, 6], 10, COST, slack=0.2)
    ] == [6, 6, 6]


def test_packs_each_token_of_edge_case_documents_exactly_once(odd_docs, layout, ids_of):
    docs = with_conflicting_columns(odd_docs, "ids", "start", "group", "id")
    pieces = collect_dicts(pack_documents(docs, layout, group_bytes=200_000))
    actual = Counter(
        (piece["doc_id"], piece["start"] + position, int(token), piece["doc_tokens"])
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece["ids"], "<u4"))
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in edge_case_documents()]
    assert actual == Counter(
        (doc_id, position, token, len(ids))
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )

    lengths = sequence_lengths(pieces)
    group_sizes = Counter(sequence_id >> 32 for sequence_id in lengths)
    assert max(lengths.values()) <= 300
    assert 300 * len(lengths) - lengths.total() < 300 * len(group_sizes)
    # Groups stay balanced even though one document contains most of the tokens.
    assert len(group_sizes) > 2 and max(group_sizes.values()) < 1.5 * min(
        group_sizes.values()
    )


def test_packing_is_independent_of_input_partitioning(odd_docs, layout):
    single_partition_df, multi_partition_df = (
        odd_docs.filter("doc_id < 40").repartition(count) for count in (1, 3)
    )
    first, second = (
        collect_tuples(pack_documents(docs, layout, group_bytes=9999))
        for docs in (single_partition_df, multi_partition_df)
    )
    assert first == second


@pytest.mark.parametrize("words, padding", [(2, 295), (5, 0)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, layout, ids_of, words, padding
):
    docs = spark.createDataFrame(
        [(1, "a " * words), (2, None), (None, "")], DOCUMENT_SCHEMA
    ).coalesce(1)
    [row] = collect_dicts(
        assemble_sequences(pack_documents(docs, layout), layout.capacity, pad_id=7)
    )
    assert (row["doc_ids"], row["lengths"]) == ([1, 2, None], [words + 1, 1, 1])
    expected = [*ids_of("a " * words), 1, 1] + [7] * padding
    assert (row["padding"], np.frombuffer(row["ids"], "<u4").tolist()) == (
        padding,
        expected,
    )


def test_empty_input_returns_no_rows(no_docs, layout):
    assert (
        assemble_sequences(pack_documents(no_docs, layout), layout.capacity).collect()
        == []
    )


def test_packs_sample_documents_with_minimal_padding(spark, sample_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in table_rows(sample_dir, "documents")
    }
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == doc_offsets[piece["doc_id"]]
        doc_offsets[piece["doc_id"]] += piece["length"]
        expected_ids = ids_by_doc[piece["doc_id"]][
            piece["start"] : doc_offsets[piece["doc_id"]]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = sequence_lengths(pieces)
    assert (
        max(lengths.values()) == 2048 and 2048 * len(lengths) - lengths.total() < 2048
    )
