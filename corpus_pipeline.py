"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage's output is materialized to Parquet, so losing an executor never recomputes an earlier
stage. All stages but the last are filters that return rows of `documents` unchanged, including any
extra columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mailtrail.folders import release_materialized, materialize
from mailtrail.llm import language, quality, queries, simhash
from mailtrail.session import get_session


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.3 with a model trained on the labels in `sf_dir`."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one known language; drop those with no letters."""
    return language.filter_by_language(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group: the one with the smallest id."""
    return simhash.deduplicate_documents(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and its position in a sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
