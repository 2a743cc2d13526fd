"""Tests that every catalog query handles empty tables and returns its documented columns."""

import re
from pathlib import Path

import pytest

from mailtrail.plans.catalog import QUERIES
from mailtrail.plans.sql import load_statements

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def query_guide():
    return (
        (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8").splitlines()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_documented_columns(
    spark, empty_dir, query_guide, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.collect() == []
    [doc_row] = (row for row in query_guide if row.startswith(f"| `{name}` "))
    assert doc_row.endswith(f"| {', '.join(result_df.columns)} |")
