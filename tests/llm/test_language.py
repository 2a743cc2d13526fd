"""Tests for language identification: mixture share estimation and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from mailtrail.llm import language, queries
from mailtrail.llm.mixture import SpanLikelihoods, estimate_shares
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, physical_plan, table_rows, collect_tuples


@pytest.fixture(scope="module")
def known(spark):
    rows = [(prose(200, n, lang), lang) for n in range(10) for lang in LANGUAGES]
    rows += [(None, "aa"), ("", "bb"), (prose(500, 0, "cc"), None)]
    return (
        spark.createDataFrame(rows, "text string, lang string").repartition(2).cache()
    )


@pytest.fixture(scope="module")
def model(known):
    return language.train(with_conflicting_columns(known, "cell", "seen"))


def language_shares(model, text, penalty=4.0):
    [prediction] = model.identify(pa.array([text]), penalty).to_pylist()
    return {
        component["lang"]: component["share"] for component in prediction["mixture"]
    }


def test_estimated_shares_maximize_likelihood():
    rng = np.random.default_rng(0)
    log_likelihoods = rng.normal(0, 2, (2, 500)) + 3 * (rng.random(500) < 0.7) * [
        [1],
        [0],
    ]
    spans = SpanLikelihoods.of(log_likelihoods, np.ones(500), np.array([500]))
    grid = np.linspace(0.01, 0.99, 99)
    best_share = max(
        grid,
        key=lambda share: spans.log_likelihood(np.array([[share], [1 - share]]))[0],
    )
    assert estimate_shares(spans, np.ones((2, 1)))[0, 0] == pytest.approx(
        best_share, abs=0.015
    )


def test_recovers_shares_of_three_language_mixture(model):
    parts = {
        "aa": prose(150, 77, "aa"),
        "cc": prose(300, 77, "cc"),
        "bb": prose(900, 77, "bb"),
    }
    text = " ".join(parts.values())
    actual = language_shares(model, text)
    assert list(actual) == ["bb", "cc", "aa"]
    expected = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    assert actual == pytest.approx(expected, abs=0.02)


def test_adds_language_only_when_likelihood_gain_exceeds_penalty(model):
    assert all(
        language_shares(model, prose(3000, 77, lang)) == {lang: 1.0}
        for lang in LANGUAGES
    )
    mixed_text = f"{prose(300, 77)} {prose(10, 77, 'dd')}"
    assert list(language_shares(model, mixed_text)) == ["aa", "dd"]
    assert list(language_shares(model, mixed_text, penalty=1000)) == ["aa"]


def test_prediction_ignores_case_digits_and_other_texts_in_batch(model):
    text = prose(40, 77, "dd") + " " + prose(20, 77, "bb")
    predictions = model.identify(
        pa.array([text, *EDGE_CASE_TEXTS[1:], f"12 {text.upper()} $$$"]), 4.0
    )
    assert predictions[0] == predictions[-1] == model.identify(pa.array([text]), 4.0)[0]


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    identified_df = language.identify(
        with_conflicting_columns(odd_docs, "language"), model
    )
    rows = collect_dicts(identified_df)
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        prediction = row["language"]
        if any(map(str.isalpha, row["text"] or "")):
            assert prediction["lang"] in LANGUAGES and 0 < prediction["score"] <= 1
        else:
            assert prediction == {"lang": "und", "score": 0, "mixture": []}
    assert language.identify(no_docs, model).collect() == []


def test_filter_keeps_high_confidence_documents_in_target_languages(spark, model):
    samples = {lang: prose(200, 77, lang)[:600] for lang in LANGUAGES[:3]}
    texts = [
        samples["aa"],
        samples["bb"],
        " ".join(samples.values()),
        "αβγ δεζ",
        "123",
        None,
    ]
    docs = spark.createDataFrame(enumerate(texts), "n int, text string").coalesce(1)
    docs = with_conflicting_columns(docs, "language")
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.collect() == docs.filter("n < 2").collect()
    assert physical_plan(filtered_df).count("compute(") == 1
    assert collect_tuples(
        language.filter_by_language(docs, model, wanted=["bb"]), "n"
    ) == [(1,)]


def test_empty_model_returns_undetermined_language(known, odd_docs):
    empty_model = language.train(known.filter("lang IS NULL"))
    predictions_df = (
        language.identify(odd_docs, empty_model).select("language.*").distinct()
    )
    assert collect_tuples(predictions_df) == [("und", 0.0, [])]
    assert language.filter_by_language(odd_docs, empty_model).collect() == []


def test_train_rejects_too_many_languages(known):
    with pytest.raises(ValueError, match="more than 3 languages"):
        language.train(known, max_languages=3)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(sample_dir, "documents")}
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 0
