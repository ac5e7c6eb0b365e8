"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a document table from ``(doc_id, text)`` or ``(doc_id, text, source)``."""

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, None) for r in rows], SCHEMA)

    return build


@pytest.fixture
def odd(documents):
    """Nulls, blanks, repeated rows and a long text, made up for the tests."""
    return documents([(1, None), (2, ""), (3, " \n\t "), (4, "one word"), (4, "one word"), (None, "no id here"), (7, "a b c d e f g h " * 4000), (8, "x" * 300_000)])
