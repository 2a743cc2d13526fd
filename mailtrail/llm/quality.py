"""Document quality scoring with a byte-level network trained on labelled documents.

Scores depend only on the text. Training uses a bounded sample, while scoring processes every text
in full within the scan tasks, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, sha2, xxhash64

from mailtrail.folders import release_materialized, materialize
from mailtrail.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from mailtrail.llm.columns import column, unique_column_name, sanitize_text
from mailtrail.llm.convnet import CHUNK_BYTES, ConvNet, TrainingConfig, chunk_texts, fit
from mailtrail.llm.workers import with_computed_column

MIN_SCORE = 0.3


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    plan: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ConvNet:
    """Train the network on documents labelled 0 or 1 in `labels`, ignoring other label values.

    The sample holds up to `max_rows` labelled rows with the lowest id hashes. Each training step
    samples chunks from their full texts, and only those chunks are collected to the driver (at most
    17 MB by default). Labels are deduplicated, and the model is independent of row order. With no
    labelled documents, the model scores every text 0.5.
    """
    sample_order = xxhash64("id"), "id", "label"
    sampled_labels_df = (
        labels.select(
            column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .distinct()
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    texts_df = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples = with_computed_column(
        texts_df.join(broadcast(sampled_labels_df), "id").withColumn(
            "digest", sha2("text", 256)
        ),
        "chunks",
        "long",
        col("text"),
        lambda texts: pa.array(chunk_texts(texts).per_text),
    )
    examples = materialize(examples, "examples")
    sample = (
        examples.drop("text").orderBy(*sample_order, "digest").limit(max_rows).toArrow()
    )
    read_chunks = partial(_read_chunks, examples, sample)
    model = fit(
        sample["chunks"].to_numpy(), read_chunks, sample["label"].to_numpy(), plan
    )
    release_materialized(examples)
    return model


def score(
    docs: DataFrame, model: ConvNet, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Add `score_col` with the probability, from 0 to 1, that the full text has label 1.

    Null and empty texts are scored as a single empty chunk. Identical texts get identical scores.
    All rows and columns are preserved, except that an existing `score_col` is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts).round(9))

    return with_computed_column(
        docs, score_col, "double", sanitize_text(text_col), score_batch
    )


def filter_by_quality(
    docs: DataFrame,
    model: ConvNet,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a quality score of at least `min_score`, leaving them unchanged."""
    temp_col = unique_column_name(docs, "score")
    return (
        score(docs, model, text_col, temp_col)
        .filter(col(temp_col) >= min_score)
        .drop(temp_col)
    )


def _read_chunks(
    examples: DataFrame, sample: pa.Table, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the content and lengths of the sample's chunks at the ascending indices `numbers`."""
    offsets = lengths_to_offsets(sample["chunks"].to_numpy())
    counts = np.diff(np.searchsorted(numbers, offsets))
    indices_per_text = to_list_array(numbers, counts)
    lookup = pa.table(
        {"digest": sample["digest"], "first": offsets[:-1], "numbers": indices_per_text}
    )
    lookup = examples.sparkSession.createDataFrame(lookup.filter(counts > 0))
    texts_df = (
        examples.select("digest", "text").distinct().join(broadcast(lookup), "digest")
    )
    chunks = texts_df.mapInArrow(
        _chunk_batches, "number long, content binary, length long"
    )
    chunks = chunks.toArrow().sort_by("number")
    content, _ = to_byte_buffer(chunks["content"].combine_chunks())
    return content.view(np.uint16).reshape(-1, CHUNK_BYTES), chunks["length"].to_numpy()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in bounded_slices(batch["text"]):
            rows = batch.slice(row_offset, len(texts))
            chunks = chunk_texts(texts)
            row_offset += len(texts)
            global_idx = rows["numbers"].flatten().to_numpy()
            shifts = lengths_to_offsets(chunks.per_text)[:-1] - rows["first"].to_numpy()
            local_idx = global_idx + np.repeat(
                shifts, rows["numbers"].value_lengths().to_numpy()
            )
            offsets = np.arange(len(local_idx) + 1) * CHUNK_BYTES
            content = to_binary_array(chunks.content[local_idx].ravel(), offsets)
            lengths = chunks.lengths[local_idx]
            yield pa.record_batch(
                {"number": global_idx, "content": content, "length": lengths}
            )
