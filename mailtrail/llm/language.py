"""Language identification for multilingual documents, with the share of each language.

Each language is modelled as a distribution over byte n-grams, counted across all training
documents. A document is a mixture in which each short span comes from one language.
Expectation-maximisation estimates the shares, and a language is added to the mixture only if it
improves the likelihood by more than a penalty. The approach follows Lui, Lau and Baldwin (2014).
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from mailtrail.llm.arrays import (
    SlidingWindows,
    bounded_slices,
    to_byte_buffer,
    to_list_array,
)
from mailtrail.llm.columns import column, unique_column_name, sanitize_text
from mailtrail.llm.mixture import SpanLikelihoods, source_confidence, select_mixture
from mailtrail.llm.workers import ship_library, with_computed_column

UNDETERMINED = "und"
MIN_SCORE = 0.5

_NGRAM_ORDERS = (2, 4)
_NGRAMS_PER_SPAN = 24
_SPANS_PER_BLOCK = 2048
_HASH_BITS = 18
_HASH_FACTOR = np.uint32(2654435761)
# Interpolation weight for smoothing each language towards the mean of all languages.
_SMOOTHING = 0.02

_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A hashed n-gram model. `log_ratios[g, l]` is log(P(g | l) / mean P(g) over languages)."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Return the primary language, its score and the language mixture for each full text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        likelihoods = self._evidence(texts)
        shares = select_mixture(likelihoods, penalty)
        primary = shares.argmax(axis=0)
        scores = (
            shares.max(axis=0)
            * source_confidence(likelihoods, shares, primary)
            * has_letters
        )

        lang_names = pa.array(self.languages)
        ranking = np.argsort(-shares.T, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares.T, ranking, axis=1).round(9)
        is_detected = (sorted_shares > 0) & has_letters[:, None]
        mixtures = pa.StructArray.from_arrays(
            [lang_names.take(ranking[is_detected]), sorted_shares[is_detected]],
            ["lang", "share"],
        )
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letters, lang_names.take(primary), UNDETERMINED),
                scores.round(9),
                to_list_array(mixtures, is_detected.sum(axis=1)),
            ],
            ["lang", "score", "mixture"],
        )

    def _evidence(self, texts: pa.Array) -> SpanLikelihoods:
        spans = _split_into_spans(texts)
        block_scores = [
            sum(self.log_ratios.take(row, axis=0) for row in _hash_ngrams(*block))
            for block in spans.blocks(_SPANS_PER_BLOCK)
        ]
        # Each byte appears in n n-grams of order n, so rescale to count it only once.
        log_likelihoods = np.concatenate(block_scores).T / sum(_NGRAM_ORDERS)
        return SpanLikelihoods.of(
            log_likelihoods, np.clip(spans.lengths, 1, _NGRAMS_PER_SPAN), spans.per_text
        )


def train(
    docs: DataFrame,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train an n-gram model on the full text of every labelled row, including duplicates.

    N-grams are counted per partition and then summed by Spark. The model takes 1 MB per language
    regardless of corpus size. Raises ValueError if there are more than `max_languages` languages.
    """
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"the column {lang_col} holds more than {max_languages} languages"
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in bounded_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts_by_lang[lang] = counts_by_lang.get(lang, 0) + _count_ngrams(
                        texts
                    )
        for lang, ngram_counts in counts_by_lang.items():
            hashes = np.flatnonzero(ngram_counts)
            flat_indices = hashes * len(languages) + languages.index(lang)
            yield pa.record_batch({"cell": flat_indices, "seen": ngram_counts[hashes]})

    partial_counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "cell long, seen long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((2**_HASH_BITS, len(languages)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    return LanguageModel(tuple(languages), _log_ratios(counts))


def identify(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 4.0,
    text_col: str = "text",
    result_col: str = "language",
) -> DataFrame:
    """Identify languages from the full text alone and add them as the struct column `result_col`.

    - `lang`: the language with the largest share, with ties broken alphabetically.
    - `score`: that share times the confidence that the language is correct, from 0 to 1. Text in
      a script not seen during training scores 1 / number of languages.
    - `mixture`: each detected language and its share, in descending order of share.

    An additional language must improve the log-likelihood by `penalty` + log(number of spans) / 2.
    Texts that are null or have no letters get `und`, score 0 and an empty mixture, as do all texts
    if the model has no languages. All rows and columns are preserved, except that an existing
    `result_col` is overwritten.
    """
    if not model.languages:
        undetermined = struct(lit(UNDETERMINED), lit(0.0), array())
        return docs.withColumn(
            result_col, undetermined.cast(f"struct<{_RESULT_SCHEMA}>")
        )
    identify_batch = partial(model.identify, penalty=penalty)
    return with_computed_column(
        docs, result_col, _RESULT_SCHEMA, sanitize_text(text_col), identify_batch
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose primary language is in `wanted` and scores at least `min_score`.

    Rows are returned unchanged. `wanted` defaults to all of the model's languages.
    """
    temp_col = unique_column_name(docs, "language")
    prediction = col(temp_col)
    is_wanted = prediction["lang"].isin(
        list(model.languages if wanted is None else wanted)
    )
    identified_df = identify(docs, model, text_col=text_col, result_col=temp_col)
    return identified_df.filter(is_wanted & (prediction["score"] >= min_score)).drop(
        temp_col
    )


def _split_into_spans(texts: pa.Array) -> SlidingWindows:
    """Normalise texts to lowercase words surrounded by single spaces and split them into spans."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    data = _LETTERS_ONLY.take(data)
    is_extra_space = np.concatenate(
        [[False], (data[1:] == _SPACE) & (data[:-1] == _SPACE)]
    )
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    overlap = max(_NGRAM_ORDERS) - 1
    return SlidingWindows.over(
        data[~is_extra_space], offsets, _NGRAMS_PER_SPAN + overlap, overlap
    )


def _hash_ngrams(content: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return n-gram hashes with one column per span. Hash 0 marks a missing n-gram."""
    by_position = np.ascontiguousarray(content.T).astype(np.uint32)
    remaining = (lengths - np.arange(_NGRAMS_PER_SPAN)[:, None]).astype(np.int8)
    state, hashes = np.uint32(1), []
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        state = (
            state + by_position[order - 1 : order - 1 + _NGRAMS_PER_SPAN]
        ) * _HASH_FACTOR
        if order in _NGRAM_ORDERS:
            hashes.append((state >> (32 - _HASH_BITS)) * (remaining >= order))
    return np.concatenate(hashes)


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    blocks = _split_into_spans(texts).blocks(8 * _SPANS_PER_BLOCK)
    counts = sum(
        np.bincount(_hash_ngrams(*block).ravel(), minlength=2**_HASH_BITS)
        for block in blocks
    )
    counts[0] = 0
    return counts


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log ratios. Unseen n-grams get 0, and rare ones are shrunk towards 0."""
    freqs = counts / np.maximum(counts.sum(axis=0, dtype=np.float64), 1).astype(
        np.float32
    )
    mean = freqs.sum(axis=1, keepdims=True) / max(counts.shape[1], 1)
    ratios = np.divide(freqs, mean, out=np.ones_like(freqs), where=mean > 0)
    smoothing = np.maximum(_SMOOTHING, 1 / (1 + counts.sum(axis=1, keepdims=True)))
    return np.log((1 - smoothing) * ratios + smoothing)
