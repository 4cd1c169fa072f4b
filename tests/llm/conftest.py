"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import make_df


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, duplicates, a very long text and column names that conflict with the operators'."""
    return with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [], DOCUMENTS_SCHEMA)
