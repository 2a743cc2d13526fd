import pytest

from mailtrail.llm import queries
from mailtrail.llm.vocabulary import RankFile, TokenizerFile, tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents


@pytest.fixture(scope="session")
def byte_ranks():
    return RankFile.read(tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="session")
def word_tokenizer():
    return TokenizerFile.read(tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return (
        spark.createDataFrame(edge_case_documents(), DOCUMENT_SCHEMA)
        .repartition(2)
        .cache()
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")
