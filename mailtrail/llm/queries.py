"""Run the operators with production settings on the corpus tables in a data directory.

| Table           | Columns                                       |
|-----------------|-----------------------------------------------|
| `pages`         | `page_id`, `url`, `html`                      |
| `documents`     | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels`        | `doc_id`, `quality` (0 or 1)                  |
| `embeddings`    | `vec_id`, `embedding`, `label`                |
| `conversations` | `conv_id`, `turn`, `role`, `text`             |

Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from mailtrail.folders import create_scratch_folder
from mailtrail.llm import (
    bpe,
    embedding_dedup,
    language,
    packing,
    quality,
    simhash,
    token_shards,
)
from mailtrail.llm.convnet import ConvNet
from mailtrail.llm.extraction import extract_articles
from mailtrail.llm.pieces import SequenceFormat
from mailtrail.llm.top_k import top_k
from mailtrail.llm.vectors import quantize
from mailtrail.llm.vocabulary import RankFile, TokenizerFile, tokenizer_path
from mailtrail.sources.tables import table_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_corpus_table(spark, data_dir, "pages"))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to `output_dir` as packed 2048-token sequences and read them back."""
    folder = output_dir or create_scratch_folder(spark, "token-shards")
    seq_format = SequenceFormat(RankFile.read(tokenizer_path(BYTE_RANKS)), BYTE_END_ID)
    token_shards.write_shards(
        read_corpus_table(spark, data_dir, "documents"), folder, seq_format
    )
    return token_shards.read_sequences(spark, folder)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with other tokenizers."""
    ranks = RankFile.read(tokenizer_path(BYTE_RANKS))
    round_trip_df = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), ranks
    )
    return round_trip_df.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = quality.score(docs, train_quality_model(spark, data_dir))
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced 2048-token sequences."""
    packed_df = pack_for_training(read_corpus_table(spark, data_dir, "documents"))
    return packed_df.drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the one-third holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return language.identify(docs, train_language_model(docs)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        to_json("language.mixture").alias("mixture"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash (4-word shingles, Hamming distance at most 4)."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    items = embeddings.select("vec_id", quantize(col("embedding")).alias("embedding"))
    return top_k(items, items.filter("vec_id % 50 = 0"), k=5)


def train_quality_model(spark: SparkSession, data_dir: str) -> ConvNet:
    """Train the quality model on the corpus in `data_dir`, excluding the holdout labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality.train(read_corpus_table(spark, data_dir, "documents"), labels)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on `docs`, excluding the holdout set."""
    return language.train(docs.filter(~_is_language_holdout()))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences and return each piece with its token `ids` and their checksum."""
    seq_format = SequenceFormat(
        TokenizerFile.read(tokenizer_path(WORD_TOKENIZER)), WORD_END_ID
    )
    packed_df = packing.pack_documents(docs, seq_format)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(*packed_df.columns[:3], checksum, *packed_df.columns[3:])


def _is_quality_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _is_language_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
