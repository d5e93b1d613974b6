"""Variants compared in one pass give what separately fitted models give."""

from __future__ import annotations

import pytest

from shelfsort.jobs import bayes
from shelfsort.operators import terms
from shelfsort.operators.terms import stop_words_for
from shelfsort.plans.preparation import ProductData
from shelfsort.plans.term_bayes import accuracy_row, run_term_bayes


@pytest.fixture
def times_split(monkeypatch):
    """How often the texts have been split into terms."""
    calls, split = [], terms.term_occurrences
    monkeypatch.setattr(terms, "term_occurrences", lambda *args: calls.append(1) or split(*args))
    return calls


@pytest.mark.parametrize(
    "job, column, variant, language, options",
    [
        (bayes.compare_stop_word_lists, "variant", "both", ("english", "german"), {}),
        (bayes.fit_on_all_rows_comparison, "variant", "all_rows", "english", {"fit_on": "all"}),
        (bayes.compare_manufacturer_encodings, "encoding", "index", "english", {"manufacturer": "index"}),
    ],
)
def test_variant_equals_its_own_model(spark, sf0001, times_split, job, column, variant, language, options):
    rows = {r[column]: r for r in job(spark, sf0001).collect()}
    assert len(times_split) == 1
    data = ProductData.load(spark, sf0001)
    run = run_term_bayes(data.labelled, stop_words_for(data.stop_words, language), **options)
    alone, found = accuracy_row(run.predictions).first(), rows[variant]
    assert (found.test_rows, found.correct, found.accuracy) == tuple(alone)
    if "vocabulary" in found:
        assert found.vocabulary == run.model.vocabulary_size
