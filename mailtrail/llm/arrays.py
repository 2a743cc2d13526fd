"""Helpers for variable-length strings and lists stored as a flat NumPy array with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 4 * 2**20


def bounded_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `size` bytes or list items.

    A value larger than `size` gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield values.slice(start, stop - start)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each item of concatenated runs."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `items` at `offsets`."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `items` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type, width: int = 0
) -> np.ndarray:
    """Stack numeric lists as matrix rows, zero-padded to the longest list or `width` if larger."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=max(width, 1))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class SlidingWindows:
    """Overlapping windows that fully cover each text. An empty text has one empty window."""

    content: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def over(
        cls, data: np.ndarray, offsets: np.ndarray, size: int, overlap: int
    ) -> SlidingWindows:
        """Split texts into `size`-byte windows. `content` past a window's length is undefined."""
        stride = size - overlap
        window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        text_idx, window_idx = run_positions(window_counts)
        starts = offsets[text_idx] + window_idx * stride
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, size)), size
        )
        return cls(
            windows[starts],
            np.minimum(offsets[text_idx + 1] - starts, size),
            window_counts,
        )

    def blocks(self, block_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the content and lengths of `block_size` windows at a time."""
        for start in range(0, len(self.lengths), block_size):
            yield self.content[start : start + block_size], self.lengths[
                start : start + block_size
            ]


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. All runs must be non-empty."""
    return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1], axis=-1)
