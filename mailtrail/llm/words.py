"""Word-by-word text encoding, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtrail.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets

# Takes a list of words; returns a flat array of token ids and the token count of each word.
EncodeWords = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_CACHE_BYTES = 40 * 2**20


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _byte_set(string.ascii_letters.encode())
_IS_WORD_END = _byte_set((string.whitespace + ".,;:!?#$%&*)").encode())
# Leading bytes of UTF-8 characters that may be whitespace: control characters, space, U+0080 to
# U+00BF and U+1000 to U+3FFF.
_MAYBE_SPACE = _byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where texts can be split without changing a word-based tokenizer's output.

    Splits occur at text boundaries, after a letter followed by whitespace or punctuation, and
    before a space followed by a visible character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = _IS_LETTER.take(current_bytes) & _IS_WORD_END.take(next_bytes)
    is_boundary[:-2] |= (current_bytes == ord(" ")) & ~_MAYBE_SPACE.take(next_bytes)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachedWordEncoder:
    """Text encoder with a bounded word cache that calls `encode_words` only on cache misses.

    Disable `by_word` for tokenizers that use context across word boundaries. Each text is then
    treated as a single word.
    """

    def __init__(
        self, encode_words: EncodeWords, id_type: np.dtype, by_word: bool = True
    ):
        self._encode_words = encode_words
        self._id_type = np.dtype(id_type)
        self._by_word = by_word
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts and the token count of each text."""
        data, offsets = to_byte_buffer(texts)
        word_offsets = (
            find_word_boundaries(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        id_bytes_per_text = np.diff(id_offsets[np.searchsorted(word_offsets, offsets)])
        return ids.view(self._id_type), id_bytes_per_text // self._id_type.itemsize

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Frequent words tend to appear early, so evict the newer half of the cache.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        cache_indices = np.full(len(distinct_words), -1)
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            new_words = distinct_words.take(cache_misses)
            ids, counts = self._encode_words(
                new_words.cast(pa.string()).to_numpy(False).tolist()
            )
            packed_ids = to_binary_array(
                ids.astype(self._id_type), lengths_to_offsets(counts)
            )
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, packed_ids])
        return self._ids.take(cache_indices)
