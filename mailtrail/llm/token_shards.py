"""Training sequences stored as NumPy files and packed with best-fit decreasing.

A document is split only if it exceeds the sequence length, and no tokens are dropped. A dataset is
a directory with a Parquet `manifest` (one row per shard) and these files for each shard:

| `<shard>.<part>.npy` | Content                                                                  |
|----------------------|--------------------------------------------------------------------------|
| `ids`                | Matrix with one padded sequence per row; a trainer can memory-map it     |
| `position_resets`    | Bit-packed mask of the same shape, set where position ids reset to 0     |
| `cu_seqlens`         | Per segment: end offset within its row (cumulative segment length)       |
| `origins`            | Per segment: its `doc_id` and its token offset within the document       |
| `row_segments`       | Per row: index of its first segment; the last entry is the segment count |

Executors write each file under a temporary name and then rename it. A shard's name and content
depend only on its pieces, so task retries are idempotent. The manifest is committed last: a dataset
without one is incomplete.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from mailtrail.folders import StoragePath
from mailtrail.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from mailtrail.llm.best_fit import best_fit
from mailtrail.llm.pieces import (
    GROUP_BYTES,
    SequenceFormat,
    split_into_grouped_pieces,
    sort_longest_first,
    make_sequence_ids,
)
from mailtrail.llm.workers import ship_library

NULL_DOC_ID = -(2**63)

_MANIFEST_SCHEMA = (
    "shard long, n_sequences long, n_segments long, n_tokens long, checksum long"
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, shard long, n_tokens int, cu_seqlens array<int>, "
    "position_resets array<int>, doc_ids array<long>, doc_starts array<long>, id_bytes int, "
    "ids binary"
)


class Shard(NamedTuple):
    """The arrays that make up one shard."""

    ids: np.ndarray
    position_resets: np.ndarray
    cu_seqlens: np.ndarray
    origins: np.ndarray
    row_segments: np.ndarray

    @classmethod
    def load(cls, folder: str, number: int) -> Shard:
        """Read a shard. Does not require Spark."""
        fs, root = _resolve_filesystem(folder)
        streams = (
            fs.open_input_stream(_path(root, number, part)) for part in cls._fields
        )
        return cls(*(np.load(io.BytesIO(stream.readall())) for stream in streams))

    def save(self, folder: str, number: int) -> None:
        """Write each of the shard's files atomically."""
        fs, root = _resolve_filesystem(folder)
        for part, array in zip(self._fields, self):
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                np.save(stream, array)
            fs.move(temp_path, _path(root, number, part))

    def checksum(self) -> int:
        """Compute the CRC-32 over all arrays."""
        crc = 0
        for array in self:
            crc = zlib.crc32(array, crc)
        return crc

    def reset_mask(self) -> np.ndarray:
        """Return a mask that is True at the first token of each segment and of the padding."""
        return np.unpackbits(
            self.position_resets, axis=1, count=self.ids.shape[1]
        ).view(bool)

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.ids.shape[1], dtype=np.int32)
        return columns - np.maximum.accumulate(self.reset_mask() * columns, axis=1)


def write_shards(
    docs: DataFrame,
    folder: str,
    seq_format: SequenceFormat,
    shard_bytes: int = GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into a new dataset in `folder` and return its manifest.

    Writes roughly one shard per `shard_bytes` of text. Sequences are padded with the EOS token.
    `folder` must be accessible to PyArrow on every executor: a shared mount, HDFS, S3 or GCS.
    Raises `FileExistsError` if it already contains a manifest.

    Null or empty text is encoded as just the EOS token, and a null id is stored as `NULL_DOC_ID`.
    Duplicate rows are not removed. Pieces of equal length are ordered by `doc_id`. Empty input
    produces an empty manifest, and other columns are ignored.
    """
    spark = docs.sparkSession
    target = StoragePath(spark, folder)
    if (target / "manifest").holds_data():
        raise FileExistsError(f"a data set already exists in {target.uri}")
    target.make_folder()
    uri = target.full_uri
    capacity = seq_format.capacity
    id_type = seq_format.id_type
    pad_id = seq_format.end_id

    def write_shard(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        shard = _pack_shard(sort_longest_first(pieces), capacity, id_type, pad_id)
        shard.save(uri, key[0].as_py())
        entry = {
            "shard": key[0].as_py(),
            "n_sequences": len(shard.ids),
            "n_segments": len(pieces),
            "n_tokens": pieces["length"].to_numpy().sum(),
            "checksum": shard.checksum(),
        }
        return pa.Table.from_pylist([entry])

    pieces = split_into_grouped_pieces(docs, seq_format, shard_bytes, id_col, text_col)
    manifest = pieces.groupBy("group").applyInArrow(write_shard, _MANIFEST_SCHEMA)
    # Use append mode so the empty manifest directory left by a failed run doesn't block a retry.
    manifest.write.parquet(f"{uri}/manifest", mode="append")
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard, with its counts and checksum."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's shards as one row per sequence. A corrupt shard raises an error.

    `ids` is the padded row as little-endian unsigned integers of `id_bytes` bytes. `cu_seqlens`
    runs from 0 to `n_tokens`, `position_resets` lists the offsets where position ids reset to 0,
    and `doc_ids` and `doc_starts` give each segment's source document and offset within it.
    """
    ship_library(spark)
    uri = StoragePath(spark, folder).full_uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                shard = Shard.load(uri, entry["shard"])
                if shard.checksum() != entry["checksum"]:
                    raise OSError(
                        f"shard {entry['shard']} in {uri} doesn't match its checksum"
                    )
                yield _rows(entry["shard"], shard)

    manifest = read_manifest(spark, uri)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, _SEQUENCES_SCHEMA
    )


def _pack_shard(
    pieces: pa.Table, capacity: int, id_type: np.dtype, pad_id: int
) -> Shard:
    bins = np.array(best_fit(pieces["length"].to_pylist(), capacity))
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order)
    row_indices = bins[order]

    lengths = pieces["length"].to_numpy()
    row_segments = lengths_to_offsets(np.bincount(row_indices))
    offsets = lengths_to_offsets(lengths)
    ends = offsets[1:] - offsets[row_segments[row_indices]]
    row_lengths = ends[row_segments[1:] - 1, None]

    ids = np.full((len(row_lengths), capacity), pad_id, id_type)
    ids[np.arange(capacity) < row_lengths] = to_byte_buffer(
        pieces["ids"].combine_chunks()
    )[0].view(id_type)
    reset_mask = np.arange(capacity) == row_lengths
    reset_mask[row_indices, ends - lengths] = True
    origins = np.column_stack(
        [pieces["doc_id"].fill_null(NULL_DOC_ID), pieces["start"]]
    )
    return Shard(
        ids, np.packbits(reset_mask, axis=1), ends.astype("<i4"), origins, row_segments
    )


def _rows(number: int, shard: Shard) -> pa.RecordBatch:
    num_sequences, capacity = shard.ids.shape
    segment_counts = np.diff(shard.row_segments)
    cu_seqlens_with_zero = np.insert(shard.cu_seqlens, shard.row_segments[:-1], 0)
    reset_rows, reset_columns = np.nonzero(shard.reset_mask())
    return pa.record_batch(
        {
            "sequence_id": make_sequence_ids(number, np.arange(num_sequences)),
            "shard": np.full(num_sequences, number),
            "n_tokens": shard.cu_seqlens[shard.row_segments[1:] - 1],
            "cu_seqlens": to_list_array(cu_seqlens_with_zero, segment_counts + 1),
            "position_resets": to_list_array(
                reset_columns.astype(np.int32), np.bincount(reset_rows)
            ),
            "doc_ids": to_list_array(shard.origins[:, 0], segment_counts),
            "doc_starts": to_list_array(shard.origins[:, 1], segment_counts),
            "id_bytes": np.full(num_sequences, shard.ids.itemsize, np.int32),
            "ids": to_binary_array(
                shard.ids.ravel(), np.arange(num_sequences + 1) * capacity
            ),
        }
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Unlike Hadoop, PyArrow requires escaped URIs and `s3://`."""
    uri = re.sub(r"^s3[an]://", "s3://", str(folder))
    return FileSystem.from_uri(
        quote(uri, safe=":/@") if ":/" in uri else Path(uri).resolve()
    )


def _path(root: str, number: int, part: str) -> str:
    return f"{root}/{number:08d}.{part}.npy"
