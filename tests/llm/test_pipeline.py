"""Tests for the corpus pipeline using documents with injected data quality issues."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import LANGUAGES, EDGE_CASE_TEXTS, prose
from tests.support import collect_tuples

CLEAN = range(80)
JUNK = range(100, 140)
MIXED = range(200, 203)
COPIES = range(300, 310)
TEXT_FIELDS = dict.fromkeys(["text", "lang", "score"], pa.string())
DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), **TEXT_FIELDS})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(output_dir, docs, labels):
    for name, schema, rows in (
        ("documents", DOCUMENT_SCHEMA, docs),
        ("labels", LABEL_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_document_text(n):
    return prose(150 + n, n, LANGUAGES[n % 4])


def test_each_stage_removes_only_its_targeted_documents(spark, tmp_path):
    docs = [(n, make_document_text(n), LANGUAGES[n % 4], "extra") for n in CLEAN]
    docs += [
        (n, make_document_text(n).replace(" ", "### "), LANGUAGES[n % 4]) for n in JUNK
    ]
    docs += [
        (n, " ".join(make_document_text(n + offset) for offset in range(4)))
        for n in MIXED
    ]
    docs += [
        (n, make_document_text(n - 300).replace(" ", "\n", 3)) for n in COPIES
    ] + docs[:1]
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN[:60], *JUNK[:30])]
    data_dir = write_corpus(tmp_path, docs, labels)

    df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [0, *CLEAN, *MIXED, *COPIES],
        [0, *CLEAN, *COPIES],
        list(CLEAN),
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, df, data_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        assert sorted(collect_tuples(df, "doc_id")) == list(zip(expected_ids))
        assert df.columns == source_df.columns and set(collect_tuples(df)) <= set(
            collect_tuples(source_df)
        )

    pieces = corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
    totals = pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(
        n for n, doc_tokens, packed_tokens in totals if doc_tokens == packed_tokens
    ) == list(CLEAN)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, prose(60_000)]], ids=["empty", "odd"]
)
def test_handles_empty_and_edge_case_inputs(spark, tmp_path, texts):
    docs = [(n, text, "aa" if n % 2 else None) for n, text in enumerate(texts)]
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, docs * 2, [(0, None)]))
    ids_with_letters = {
        texts.index(text) for text in texts if any(map(str.isalpha, text or ""))
    }
    assert sorted(collect_tuples(pieces.filter("start = 0"), "doc_id")) == sorted(
        zip(ids_with_letters)
    )
