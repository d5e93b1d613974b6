"""Small odd tables, made up for these tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, key long, n string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, columns named like internal ones."""
    prose = "The quick brown fox jumps over the lazy dog, and then it sleeps in the warm sun near the old mill."
    rows = [
        (1, prose, "en", "a", 99, "x", 1, "n"),
        (1, prose, "en", "a", 99, "x", 1, "n"),
        (2, prose, None, None, None, None, None, None),
        (3, None, "en", "a", 0, "x", 1, "n"),
        (4, "", "de", "b", 0, "x", 1, "n"),
        (5, " \t\n", None, "b", 3, "x", 1, "n"),
        (6, "!!! 123 ???", "en", "b", 11, "x", 1, "n"),
        (7, "Der schnelle braune Fuchs springt über den faulen Hund. " * 4000, "de", "b", 1, "x", 1, "n"),
        (8, "x" * 300_000, "en", "b", 1, "x", 1, "n"),
        (9, "Ünïcödé 漢字 🙂 text", "de", "c", 1, "x", 1, "n"),
        (None, "A row without an id has a text of its own here.", "en", "c", 1, "x", 1, "n"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
