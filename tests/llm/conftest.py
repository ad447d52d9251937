"""Small tables that every operator has to cope with."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, target double"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source) rows. The
    last three columns clash with names that operators add."""
    def make(rows):
        return spark.createDataFrame(
            [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", 0, -1, -1, -1.0) for row in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and blank texts, repeated rows and ids, one long text."""
    return [(1, "One two three"), (1, "One two three"), (1, "another text"), (None, "no id"), (None, "no id"),
            (2, None), (3, ""), (4, " \n\t "), (5, "word " * 30_000 + "end"), (6, "ünï 漢字 \U0001F600 #tag")]
