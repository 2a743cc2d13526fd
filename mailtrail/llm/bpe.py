"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Each word starts as one row per byte. A recursive query joins these rows to the merge table and
merges the leftmost lowest-rank pair in every word until no mergeable pair remains. Decoding joins
token ids to their bytes and concatenates them in order. There is no shuffle, and each partition is
processed in batches of a few megabytes of text.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from mailtrail.llm.arrays import (
    bounded_slices,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    run_positions,
)
from mailtrail.llm.columns import column, sanitize_text
from mailtrail.llm.vocabulary import RankFile
from mailtrail.llm.words import CachedWordEncoder
from mailtrail.llm.workers import with_computed_column

LONG_WORD_BYTES = 256

_TEXT_BATCH_BYTES = 2**21
_ID_BATCH_SIZE = 2**18

# Every way to split a token into two tokens. A token's id is its rank.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token AS token, tail.token AS next_token, whole.token AS merged
FROM (SELECT token, digits, unnest(range(2, length(digits), 2)) AS cut FROM tokens) whole
JOIN tokens head ON head.digits = substr(whole.digits, 1, cut)
JOIN tokens tail ON tail.digits = substr(whole.digits, cut + 1)
"""

# Each row is a token spanning bytes `start` to `stop` of a word. `best` packs a pair's rank and its
# left token's span into one integer, so the minimum is the leftmost lowest-rank pair. A merge drops
# the left row, stores the merged token in the right row and updates the previous `next_token`.
MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, (best >> 32)::INTEGER AS merged,
                   ((best >> 16) & 65535)::INTEGER AS head, (best & 65535)::INTEGER AS tail
            FROM (
                SELECT word, min(merged * 4294967296 + start * 65536 + stop) AS best
                FROM parts JOIN merges USING (token, next_token)
                GROUP BY word
            )
        )
        SELECT word, if(start = tail, head, start), stop, if(start = tail, merged, token),
               if(stop = head, merged, next_token), merged IS NULL
        FROM parts LEFT JOIN chosen USING (word)
        WHERE NOT done AND start IS DISTINCT FROM head
    )
)
SELECT word, start, token FROM parts WHERE done
"""

# One merge per iteration is quadratic in word length. However, no token exceeds $reach bytes, so a
# pair with the lowest rank within that distance will be merged regardless of merges further away.
# For long words, each iteration merges all such eligible (`due`) pairs. In a run of identical
# overlapping pairs, every other pair is merged from the left once the first one is eligible. The
# result is the same as merging the pairs one at a time.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE parts(word, start, token, next_token, done) AS (
    SELECT word, start, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, merged, start // $reach AS stretch
            FROM parts LEFT JOIN merges USING (token, next_token)
            WHERE NOT done
        ), nearby AS (
            SELECT word, stretch + side AS stretch, min(lowest) AS lowest
            FROM (
                SELECT word, stretch, min(merged) AS lowest, unnest([-1, 0, 1]) AS side
                FROM pairs GROUP BY word, stretch
            )
            GROUP BY ALL
        ), numbered AS (
            SELECT word, start, token, merged, coalesce(merged = lowest, false) AS due,
                   row_number() OVER (PARTITION BY word ORDER BY start) AS place
            FROM pairs JOIN nearby USING (word, stretch)
        ), decided AS (
            SELECT word, start, token, merged,
                   due AND (place - max(if(due, 0, place)) OVER so_far) % 2 = 1
                       AND merged IS DISTINCT FROM
                           last_value(if(due, NULL, coalesce(merged, -1)) IGNORE NULLS) OVER so_far
                   AS taken
            FROM numbered
            WINDOW so_far AS (PARTITION BY word ORDER BY start ROWS UNBOUNDED PRECEDING)
        ), contracted AS (
            SELECT word, start, if(taken, merged, token) AS token
            FROM decided
            QUALIFY NOT lag(taken, 1, false) OVER (PARTITION BY word ORDER BY start)
        )
        SELECT word, start, token, lead(token, 1, -1) OVER (PARTITION BY word ORDER BY start),
               word NOT IN (SELECT word FROM nearby WHERE lowest IS NOT NULL)
        FROM contracted
    )
)
SELECT word, start, token FROM parts WHERE done
"""

DECODE_SQL = """
SELECT item, unhex(string_agg(digits, '' ORDER BY place)) AS content, count(*) AS known
FROM id_rows JOIN tokens USING (token)
GROUP BY item
"""


def encode(
    df: DataFrame, ranks: RankFile, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add `ids_col` with the token ids of the full text, matching tiktoken's output.

    Special tokens like `<|endoftext|>` are encoded as plain text. Null or empty text yields no ids.
    All rows, including duplicates, and all columns are preserved; an existing `ids_col` is replaced.
    """
    text = sanitize_text(text_col)
    return with_computed_column(
        df, ids_col, "array<int>", text, lambda batch: _get_codec(ranks).encode(batch)
    )


def decode(
    df: DataFrame, ranks: RankFile, ids_col: str = "ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add `bytes_col` with the decoded bytes, which may contain incomplete UTF-8 characters.

    A null or empty array yields empty bytes, and an array with a null or unknown id yields null.
    Rows and other columns are preserved as in `encode`.
    """
    ids = column(ids_col).try_cast("array<int>")
    return with_computed_column(
        df, bytes_col, "binary", ids, lambda batch: _get_codec(ranks).decode(batch)
    )


def round_trip(
    df: DataFrame, ranks: RankFile, text_col: str = "text", result_col: str = "coded"
) -> DataFrame:
    """Add `result_col`, a struct of the encoded token `ids` and their `decoded` bytes.

    This needs one Python process per task, whereas `encode` followed by `decode` needs two.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(ranks).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(ranks).decode(ids)], ["ids", "decoded"]
        )

    result_type = "ids array<int>, decoded binary"
    return with_computed_column(
        df, result_col, result_type, sanitize_text(text_col), encode_and_decode
    )


class SqlCodec:
    """BPE codec backed by an in-memory DuckDB database holding the vocabulary and merge table."""

    def __init__(self, ranks: RankFile):
        tokens = ranks.tokens()
        self._split = regex.compile(ranks.pattern).findall
        self._contents = pa.array(tokens.keys(), pa.binary())
        self._ids = np.fromiter(tokens.values(), np.int32)
        self._byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )
        self._reach = max(map(len, tokens))
        self._encoder = CachedWordEncoder(
            self._encode_words, np.int32, ranks.keeps_words_apart()
        )
        # Use one thread, as Spark runs one task per core, and don't spill to the executor's disk.
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.register(
            "listed", pa.table({"token": self._ids, "content": self._contents})
        )
        self._db.execute(
            "CREATE TABLE tokens AS SELECT token, hex(content) AS digits FROM listed"
        )
        self._db.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        batches = bounded_slices(texts, _TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [to_list_array(*self._encoder(batch)) for batch in batches]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pa.concat_arrays(
            list(map(self._decode, bounded_slices(id_lists, _ID_BATCH_SIZE)))
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        id_rows = {
            "item": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            "place": np.arange(lengths.sum(), dtype=np.int32),
            "token": id_lists.flatten(),
        }
        self._db.register("id_rows", pa.table(id_rows))
        decoded = [None if length else b"" for length in lengths]
        for row_idx, content, matched_count in self._db.execute(DECODE_SQL).fetchall():
            if matched_count == lengths[row_idx]:
                decoded[row_idx] = content
        return pa.array(decoded, pa.binary())

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each split-pattern match separately; those in the vocabulary skip merging."""
        matches = list(map(self._split, words))
        pieces = pa.array(chain.from_iterable(matches), pa.string()).cast(pa.binary())
        data, offsets = to_byte_buffer(pieces)
        sizes = np.diff(offsets)

        ids_by_offset = np.full(len(data), -1, np.int32)
        vocab_idx = pc.index_in(pieces, self._contents).fill_null(-1).to_numpy()
        ids_by_offset[offsets[:-1][vocab_idx >= 0]] = self._ids[
            vocab_idx[vocab_idx >= 0]
        ]

        piece_idx, start = run_positions(sizes)
        byte_tokens = self._byte_ids[data]
        word_bytes = pa.table(
            {
                "word": piece_idx.astype(np.int32),
                "start": start.astype(np.int32),
                "token": byte_tokens,
                "next_token": np.where(
                    start + 1 < sizes[piece_idx], np.roll(byte_tokens, -1), -1
                ),
            }
        )
        for query, parameters, piece_mask in (
            (MERGE_WORDS_SQL, None, (vocab_idx < 0) & (sizes <= LONG_WORD_BYTES)),
            (
                MERGE_LONG_WORDS_SQL,
                {"reach": self._reach},
                (vocab_idx < 0) & (sizes > LONG_WORD_BYTES),
            ),
        ):
            if piece_mask.any():
                self._db.register(
                    "word_bytes", word_bytes.filter(piece_mask[piece_idx])
                )
                merged = self._db.execute(query, parameters).fetchnumpy()
                ids_by_offset[offsets[merged["word"]] + merged["start"]] = merged[
                    "token"
                ]

        word_offsets = offsets[lengths_to_offsets(list(map(len, matches)))]
        return ids_by_offset[ids_by_offset >= 0], np.diff(
            lengths_to_offsets(ids_by_offset >= 0)[word_offsets]
        )


@lru_cache(maxsize=1)
def _get_codec(ranks: RankFile) -> SqlCodec:
    """Return this process's cached codec, which is reused across partitions."""
    return SqlCodec(ranks)
