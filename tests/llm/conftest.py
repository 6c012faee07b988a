"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import edge_case_documents, with_conflicting_columns
from tests.support import table


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", odd_rows))
