"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with columns that operators may use inside."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "s", 0, "x", "x") for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, id string, content string")
    return make
