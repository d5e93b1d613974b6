"""Training on real feature vectors, and jobs that use what was trained."""

from __future__ import annotations

import pytest

from shelfsort.jobs import feed, training


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return training.kept_models(spark, sf001)


def test_accuracy_of_both_models(trained):
    metrics = {(r["algorithm"], r["metric"]): r["value"] for r in trained.metrics.collect()}
    assert len(metrics) == 8
    assert metrics["Logistic Regression", "accuracy"] >= 0.9
    assert metrics["Naive Bayes", "accuracy"] >= 0.85


def test_logistic_regression_recognises_small_groups(spark, sf001, trained):
    groups = [r for r in training.model_agreement(spark, sf001).collect() if r["test_rows"] >= 100]
    assert groups and min(r["lr_right"] / r["test_rows"] for r in groups) >= 0.85


def test_features_carry_no_slot_names(spark, trained):
    features = spark.read.parquet(f"{trained.run_dir}/features").schema["features"]
    assert not features.metadata


def test_unused_slots_can_be_left_out(spark, sf0001):
    full, used = sorted(training.train_on_sliced_features(spark, sf0001).collect())
    assert used["slots"] < full["slots"] and used["test_rows"] == full["test_rows"] > 0
    assert used["objective"] == pytest.approx(full["objective"], abs=1e-6)
    assert full["max_difference"] <= 1e-4
