"""Tokenise documents, split them into pieces that fit a sequence, and group them for packing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from mailtrail.llm.arrays import (
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    run_positions,
)
from mailtrail.llm.columns import column, sanitize_text
from mailtrail.llm.vocabulary import Vocabulary, text_encoder
from mailtrail.llm.workers import ship_library

GROUP_BYTES = 16 * 2**20

_TASKS_PER_PARTITION = 8
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_LONGEST_FIRST = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
]


@dataclass(frozen=True)
class SequenceFormat:
    """The vocabulary, end-of-document token id and token capacity of a training sequence."""

    vocabulary: Vocabulary
    end_id: int
    capacity: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.end_id < 0:
            raise ValueError(
                "capacity must be positive, and end_id must not be negative"
            )

    @cached_property
    def id_type(self) -> np.dtype:
        """The little-endian dtype for token ids: uint16 if all ids fit, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary.size() - 1, self.end_id) < 2**16 else "<u4"
        )


def split_into_grouped_pieces(
    docs: DataFrame,
    seq_format: SequenceFormat,
    group_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Tokenise full texts, split them every `capacity` tokens, and assign each piece a `group`.

    Columns: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (packed as `seq_format.id_type`) and `group`. There is one group per `group_bytes` of text.
    Pieces are hashed by position and content, so each group is a representative sample of the
    corpus and no single source or very large document can cause skew.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    id_type = seq_format.id_type

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = text_encoder(seq_format.vocabulary, id_type)
            offset = 0
            for texts in bounded_slices(batch["text"]):
                yield _split_documents(
                    batch["id"].slice(offset, len(texts)), *encoder(texts), seq_format
                )
                offset += len(texts)

    num_groups = math.ceil(text_bytes / group_bytes)
    group_id = pmod(xxhash64("doc_id", "start", "ids"), num_groups).cast("int")
    # Assign groups to tasks round-robin. Hash partitioning on the group id would cause heavy skew.
    max_tasks = _TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    pieces_df = texts_df.mapInArrow(encode_and_split, _PIECES_SCHEMA).withColumn(
        "group", group_id
    )
    return pieces_df.repartitionById(min(num_groups, max_tasks), "group")


def sort_longest_first(pieces: pa.Table) -> pa.Table:
    """Sort a group's pieces by descending length, breaking ties independently of input order."""
    return pieces.sort_by(_LONGEST_FIRST).combine_chunks()


def make_sequence_ids(group_id: int, seq_indices: np.ndarray) -> np.ndarray:
    """Build globally unique ids from the group id (high 32 bits) and sequence index (low 32)."""
    return (group_id << 32) + seq_indices.astype(np.int64)


def _split_documents(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    counts: np.ndarray,
    seq_format: SequenceFormat,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, np.cumsum(counts), seq_format.end_id)
    counts = counts + 1
    doc_idx, piece_idx = run_positions(-(-counts // seq_format.capacity))
    starts = piece_idx * seq_format.capacity
    lengths = np.minimum(counts[doc_idx] - starts, seq_format.capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[doc_idx],
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
