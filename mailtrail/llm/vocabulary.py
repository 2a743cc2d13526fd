"""Tokenizer files, read on the driver and serialized with the tasks that use them."""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from mailtrail.llm.words import EncodeWords, CachedWordEncoder

# Pre-tokenization pattern for the 50k byte-level vocabularies: contractions, runs of letters,
# digits or other symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_BATCH_SIZE = 256
_PROBE_TEXT = "It's one of the  best,\n\n isn't it?! In New York (a.k.a. NYC): été 12%; x* R&D c# a$ \t"


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)


class Vocabulary(ABC):
    """Base class for the contents of a tokenizer file."""

    @abstractmethod
    def size(self) -> int:
        """Return the highest token id plus one."""

    @abstractmethod
    def load(self) -> EncodeWords:
        """Load the tokenizer as an encoding function that adds no special tokens."""

    def keeps_words_apart(self) -> bool:
        """Check whether word-by-word and full-text encoding give the same ids for a probe text."""
        encode = self.load()
        per_word_ids, _ = CachedWordEncoder(encode, np.int64)(pa.array([_PROBE_TEXT]))
        return np.array_equal(per_word_ids, encode([_PROBE_TEXT])[0])


@dataclass(frozen=True)
class RankFile(Vocabulary):
    """A byte-level vocabulary in tiktoken format, with one base64 token and its rank per line."""

    content: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> RankFile:
        """Read a `.tiktoken` file."""
        return cls(Path(path).read_bytes(), pattern)

    def tokens(self) -> dict[bytes, int]:
        """Return a mapping from token to rank."""
        lines = filter(None, map(bytes.split, self.content.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def size(self) -> int:
        return max(self.tokens().values()) + 1

    def load(self) -> EncodeWords:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self.pattern,
            mergeable_ranks=self.tokens(),
            special_tokens={},
        )
        return lambda words: _flatten_ids(map(encoding.encode_ordinary, words))


@dataclass(frozen=True)
class TokenizerFile(Vocabulary):
    """A Hugging Face `tokenizers` JSON file. Its padding and truncation settings are ignored."""

    content: str = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a tokenizer's `.json` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def size(self) -> int:
        return max(Tokenizer.from_str(self.content).get_vocab().values()) + 1

    def load(self) -> EncodeWords:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode_in_batches(words: list[str]) -> Iterator[list[int]]:
            for start in range(0, len(words), _WORD_BATCH_SIZE):
                batch = words[start : start + _WORD_BATCH_SIZE]
                for encoded in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                ):
                    yield encoded.ids

        return lambda words: _flatten_ids(encode_in_batches(words))


@lru_cache(maxsize=1)
def text_encoder(vocabulary: Vocabulary, id_type: np.dtype) -> CachedWordEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return CachedWordEncoder(vocabulary.load(), id_type, vocabulary.keeps_words_apart())


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("q"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.array(ids, np.int64), np.diff(offsets)
