"""The sparse Naive Bayes job gives the rows of Spark ML's NaiveBayes pipeline."""

from __future__ import annotations

import pytest

from shelfsort.jobs import training


def test_sparse_fit_equals_spark_ml_naive_bayes(spark, sf0001):
    sparse = {r.id: r for r in training.train_naive_bayes(spark, sf0001).collect()}
    trained = training.train(spark, sf0001, ("nb",), "nb_pipeline")
    pipeline = {r.id: r for r in training._reloaded_predictions(trained, "nb").collect()}
    assert sparse.keys() == pipeline.keys()
    for key, row in sparse.items():
        assert row.predicted_group == pipeline[key].predicted_group
        assert row.probability == pytest.approx(pipeline[key].probability, rel=1e-6, abs=1e-9)
