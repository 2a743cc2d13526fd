"""Tests for the quality classifier: gradients, held-out accuracy and full-text coverage."""

import numpy as np
import pyarrow as pa
import pytest

from mailtrail.llm import quality, queries
from mailtrail.llm.arrays import SlidingWindows, to_byte_buffer
from mailtrail.llm.convnet import ConvNet, TrainingConfig, chunk_texts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table_rows, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"
FAST_TRAINING = TrainingConfig(steps=120)


def junk(words, seed=0):
    return prose(words, seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(prose if n % 2 else junk)(30 + n, n) for n in range(60)]
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (61, None),
        (None, 1),
        (2, 7),
        (99, 0),
    ]
    docs = spark.createDataFrame(
        enumerate([*texts, None, "unlabelled"]), DOCUMENT_SCHEMA
    )
    return (
        docs.coalesce(1).cache(),
        spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1).cache(),
    )


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels = labelled
    docs = with_conflicting_columns(docs, "label", "id")
    labels = with_conflicting_columns(labels, "text")
    return quality.train(docs, labels, plan=FAST_TRAINING)


@pytest.mark.parametrize("length", [0, 1, 9, 10, 11, 17, 18, 100])
def test_windows_overlap_and_cover_the_whole_text(length):
    text = bytes(range(length))
    windows = SlidingWindows.over(
        *to_byte_buffer(pa.array([text, b"next"])), size=10, overlap=3
    )
    first, *rest, next_text = (
        bytes(row[:size]) for row, size in zip(windows.content, windows.lengths)
    )
    assert (
        first + b"".join(window[3:] for window in rest) == text and next_text == b"next"
    )
    assert all(len(window) > 3 for window in rest)


def test_log_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (
        weights.shape
        for weights in ConvNet.untrained(TrainingConfig(filters=3, hidden=4))
    )
    net = ConvNet(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = pa.array([prose(60)[:200], ("again and " * 30)[:150]])
    labels = np.array([1, 0])
    chunks = chunk_texts(texts)

    def log_loss(weights):
        return -np.log(
            np.abs(1 - labels - ConvNet(*weights).probabilities(texts))
        ).mean()

    for layer, gradient in enumerate(
        net.gradient(chunks.content, chunks.lengths, labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weights + delta if n == layer else weights for n, weights in enumerate(net)
        ]
        assert log_loss(perturbed) - log_loss(net) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_score_reflects_all_parts_of_long_text(model):
    good, bad = prose(2000), junk(8000)
    texts = [good, good + bad, bad + good, good * 20 + bad[:300]]
    assert (model.probabilities(pa.array(texts)) > 0.5).tolist() == [
        True,
        False,
        False,
        True,
    ]


def test_learns_noise_at_any_position_in_long_text(spark):
    # Synthetic texts of 128 chunks. Low-quality texts are clean only around every eighth chunk.
    def make_text(seed, is_good):
        clean, noisy = prose(4000, seed), junk(4000, seed)
        positions = range(128 * 112)
        return "".join(
            (clean if is_good or 400 <= n % 896 < 600 else noisy)[n] for n in positions
        )

    docs = spark.createDataFrame(
        [(n, make_text(n // 2, n % 2)) for n in range(12)], DOCUMENT_SCHEMA
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(12)], LABEL_SCHEMA)
    trained_model = quality.train(
        docs.coalesce(2), labels.coalesce(1), plan=FAST_TRAINING
    )
    bad_score, good_score = trained_model.probabilities(
        pa.array([make_text(99, False), make_text(99, True)])
    )
    assert bad_score < 0.1 and good_score > 0.9


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["same same same", "same same same", *EDGE_CASE_TEXTS[1:]]
    unbatched_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-12
    )


def test_scores_all_edge_case_rows(odd_docs, no_docs, model):
    scored_df = quality.score(with_conflicting_columns(odd_docs, "score"), model)
    scores = collect_tuples(scored_df, "doc_id", "score")
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[0] == scores_by_id[1] and scores_by_id[5] == scores_by_id[6]
    assert quality.score(no_docs, model).collect() == []


def test_filter_preserves_columns_and_values_of_retained_rows(spark, model):
    docs = spark.createDataFrame(
        [(1, prose(80, 99)), (2, junk(80, 99))], DOCUMENT_SCHEMA
    ).coalesce(1)
    docs = with_conflicting_columns(docs, "score", "Score_")
    assert (
        quality.filter_by_quality(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_training_is_independent_of_row_order(labelled, model):
    retrained_model = quality.train(
        *(df.repartition(3) for df in labelled), plan=FAST_TRAINING
    )
    assert all(map(np.array_equal, model, retrained_model))


def test_scores_default_to_half_without_training_data(labelled, no_docs):
    docs, labels = labelled
    for untrained_model in (
        quality.train(docs, labels.limit(0)),
        quality.train(no_docs, labels),
    ):
        assert untrained_model.probabilities(pa.array(["", "any text"])).tolist() == [
            0.5,
            0.5,
        ]


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    rows = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(table_rows(sample_dir, "documents"))
    for label in (0, 1):
        held_out = (
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        )
        predictions = [row["predicted"] for row in held_out]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
