"""Tests that the SQL encoder matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailtrail.llm import bpe, queries, words
from mailtrail.llm.vocabulary import SPLIT_PATTERN, RankFile, tokenizer_path
from mailtrail.llm.words import CachedWordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, table_rows, collect_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab'sStT1 \n\t\x0b\x1c.,;*<|é́  　\u0085数Σ", max_size=30
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=ranks.pattern, mergeable_ranks=ranks.tokens(), special_tokens={}
    )


@pytest.fixture(scope="module")
def expected(byte_ranks):
    return make_tiktoken_encoding(byte_ranks).encode_ordinary


@pytest.fixture(scope="module")
def codec(byte_ranks):
    return bpe.SqlCodec(byte_ranks)


def test_edge_case_texts_match_tiktoken_and_round_trip(odd_docs, byte_ranks, expected):
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(odd_docs, "IDS", "decoded"), byte_ranks),
        byte_ranks,
    )
    assert result.columns == ["doc_id", "text", "ids", "decoded", "odd.name"]
    assert collect_tuples(result, "doc_id", "ids", "decoded") == sorted(
        (
            (doc_id, expected(text or ""), (text or "").encode())
            for doc_id, text in edge_case_documents()
        ),
        key=repr,
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
def test_arbitrary_texts_match_tiktoken(codec, expected, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_long_word_merges_match_pairwise_bpe(name):
    ranks = RankFile.read(tokenizer_path(name))
    rng = random.Random(0)

    def generate_runs(chars):
        return "".join(
            rng.choice(chars) * rng.choice([1, 1, 2, 3, 7, 300]) for _ in range(40)
        )

    texts = [
        generate_runs(chars)
        for chars in ("ab", "-=", "*.#_", "0129", " \n", "数据")
        for _ in range(3)
    ]
    texts += [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000)),
        "the" * 2000 + "re",
    ]
    texts += [
        "x" * length
        for length in range(bpe.LONG_WORD_BYTES - 1, bpe.LONG_WORD_BYTES + 3)
    ]
    actual = bpe.SqlCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_pattern_spanning_words_is_applied_to_full_text(byte_ranks):
    three_char_ranks = RankFile(byte_ranks.content, r"(?s).{1,3}")
    assert (
        byte_ranks.pattern == SPLIT_PATTERN and not three_char_ranks.keeps_words_apart()
    )
    texts = [prose(50), "", prose(3)]
    actual = bpe.SqlCodec(three_char_ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(
        map(make_tiktoken_encoding(three_char_ranks).encode_ordinary, texts)
    )


def test_per_word_encoding_matches_tokenizer_that_drops_spaces(word_tokenizer):
    reference = Tokenizer.from_str(word_tokenizer.content)
    encoder = CachedWordEncoder(word_tokenizer.load(), np.uint16)

    @settings(max_examples=100, deadline=None, database=None)
    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[1:-2]),
            min_size=1,
            max_size=10,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder(pa.array(texts))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_full_word_cache_does_not_change_token_ids(byte_ranks, expected, monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 500)
    encoder = CachedWordEncoder(byte_ranks.load(), np.uint16)
    for text in (prose(100, seed) for seed in range(5)):
        assert encoder(pa.array([text]))[0].tolist() == expected(text)


def test_decode_handles_null_and_unknown_token_ids(spark, byte_ranks, expected):
    id_lists = [None, [], [64, None], [64, 60_000], [-1], [2**40], expected("数")[:1]]
    df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<long>").coalesce(
        1
    )
    decoded = [
        content
        for _, content in collect_tuples(bpe.decode(df, byte_ranks), "n", "decoded")
    ]
    assert decoded[:6] == [b"", b"", None, None, None, None]
    assert decoded[6] and "数".encode().startswith(decoded[6])


def test_empty_input_returns_no_rows(no_docs, byte_ranks):
    assert bpe.decode(bpe.encode(no_docs, byte_ranks), byte_ranks).collect() == []


def test_sample_document_digests_match_reference(spark, sample_dir, expected):
    def build_expected_row(row):
        ids = expected(row["text"])
        payloads = " ".join(map(str, ids)).encode(), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = queries.bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    assert set(collect_tuples(result)) == set(
        map(build_expected_row, table_rows(sample_dir, "documents"))
    )
