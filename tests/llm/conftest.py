"""Corpus fixtures shared by all text operator tests."""

import pytest

from aislewise.llm.corpus import read_table
from tests.llm.corpora import documents, edge_case_rows, with_clashes


@pytest.fixture(params=["sample", "odd", "empty"])
def any_corpus(request, spark, sample_shop):
    """Provide each corpus with conflicting columns. The edge-case one disables broadcast joins."""
    if request.param == "sample":
        return with_clashes(read_table(spark, sample_shop, "documents"))
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return with_clashes(
        documents(spark, edge_case_rows() if request.param == "odd" else [])
    )
