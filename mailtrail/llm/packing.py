"""Pack documents into full training sequences with balanced compute cost.

When attention is masked at document boundaries, a sequence with one long document is slower than
one with many short documents, and a training step waits for its slowest sequence. Documents are
therefore assigned, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from mailtrail.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets
from mailtrail.llm.pieces import (
    GROUP_BYTES,
    SequenceFormat,
    split_into_grouped_pieces,
    sort_longest_first,
    make_sequence_ids,
)

_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for n tokens that attend to each other: `linear` * n + `quadratic` * n * n.

    A transformer layer of width d takes about 24 * d * d operations per token and 4 * d per pair of
    tokens. The defaults use that ratio at d = 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        return num_tokens * (self.linear + self.quadratic * num_tokens)


class Placement(NamedTuple):
    """Assignment of a piece's tokens `[skip : skip + length]` to `offset` in a sequence."""

    piece: int
    skip: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    seq_format: SequenceFormat,
    cost: AttentionCost = AttentionCost(),
    slack: float = 0.0,
    group_bytes: int = GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece with its position.

    Columns: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (contiguous from 0), `cost` and `ids` (little-endian uint32). Each token
    belongs to exactly one piece.

    Pieces are hashed into groups of about `group_bytes` of text. One task packs each group into the
    minimum number of sequences, increased by the fraction `slack`. More slack means more padding
    and fewer splits. The result is independent of the partitioning and row order of `docs`.

    Null or empty texts produce only the end token. Duplicate rows are each packed. Length ties are
    broken by `doc_id`, and cost ties by sequence index. Empty input produces empty output, and
    other columns are ignored.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    capacity = seq_format.capacity
    id_type = seq_format.id_type

    def pack_group(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = sort_longest_first(pieces)
        placements = sorted(
            balance_by_cost(pieces["length"].to_pylist(), capacity, cost, slack)
        )
        piece_idx, piece_offset, length, seq_idx, seq_offset = np.array(
            placements, np.int64
        ).T
        token_ids = to_byte_buffer(pieces["ids"].chunk(0))[0].view(id_type)
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece_idx),
                "start": pieces["start"].to_numpy()[piece_idx] + piece_offset,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(piece_idx),
                "sequence_id": make_sequence_ids(key[0].as_py(), seq_idx),
                "offset": seq_offset,
                "cost": cost(length.astype(np.float64)),
                "ids": to_binary_array(
                    token_ids.astype("<u4"), lengths_to_offsets(length)
                ),
            }
        )

    pieces_df = split_into_grouped_pieces(
        docs, seq_format, group_bytes, id_col, text_col
    )
    return pieces_df.groupBy("group").applyInArrow(pack_group, _PACKED_SCHEMA)


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate the pieces from `pack_documents` into one row per sequence.

    Columns: `sequence_id`, `n_tokens`, `padding`, `cost`, the `doc_ids` and `lengths` of its pieces
    in order, and `ids`. A sequence is padded to `capacity` unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        pieces.alias("pieces"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_bytes = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        pad_length.alias("padding"),
        "cost",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat("ids", pad_bytes).alias("ids"),
    )


def balance_by_cost(
    lengths: Sequence[int], capacity: int, cost: AttentionCost, slack: float = 0.0
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the lowest-cost sequence with enough remaining capacity.

    A piece that fits in no sequence is split to fill the largest gap, and the remainder requeued.
    """
    num_sequences = math.ceil(sum(lengths) * (1 + slack) / capacity)
    pending = [(-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [(0.0, seq_idx, 0) for seq_idx in range(num_sequences)]
    # Holds sequences with too little capacity left until the pieces are short enough to fit.
    size_heap: list[tuple[int, int, float]] = []

    while pending:
        neg_length, piece_idx, piece_offset = heapq.heappop(pending)
        length = -neg_length
        while size_heap and size_heap[0][0] + length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(size_heap)[::-1])
        while cost_heap and cost_heap[0][2] + length > capacity:
            heapq.heappush(size_heap, heapq.heappop(cost_heap)[::-1])

        seq_cost, seq_idx, seq_size = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(size_heap)[::-1]
        )
        num_placed = min(length, capacity - seq_size)
        yield Placement(piece_idx, piece_offset, num_placed, seq_idx, seq_size)
        heapq.heappush(
            cost_heap, (seq_cost + cost(num_placed), seq_idx, seq_size + num_placed)
        )
        if num_placed < length:
            heapq.heappush(
                pending, (num_placed - length, piece_idx, piece_offset + num_placed)
            )
