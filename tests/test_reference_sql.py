"""Spark jobs against their reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from shelfsort.jobs import bayes, feed, requests, text
from shelfsort.sql import reference_sql
from tests.compare import assert_same

JOBS = {
    "upsert_latest_products": feed.upsert_latest_products,
    "fill_defaults": feed.fill_defaults,
    "split_train_test": feed.split_train_test,
    "split_counts": feed.split_counts,
    "class_balance_by_split": feed.class_balance_by_split,
    "label_index": feed.label_index,
    "manufacturer_index": feed.manufacturer_index,
    "manufacturer_group_profile": feed.manufacturer_group_profile,
    "null_profile": feed.null_profile,
    "distinct_manufacturers": feed.distinct_manufacturers,
    "exclude_add_text_value": feed.exclude_add_text_value,
    "term_frequency": text.term_frequency,
    "document_frequency_idf": text.document_frequency_idf,
    "tfidf_weights": text.tfidf_weights,
    "top_terms_per_group": text.top_terms_per_group,
    "nb_predict": bayes.nb_predict,
    "confusion_matrix": bayes.confusion_matrix,
    "accuracy": bayes.accuracy,
    "per_class_metrics": bayes.per_class_metrics,
    "f1_weighted": bayes.f1_weighted,
    "top_predictions": bayes.top_predictions,
    "decode_predictions": bayes.decode_predictions,
    "dedupe_requests": requests.dedupe_requests,
    "route_requests_by_algorithm": requests.route_requests_by_algorithm,
    "unseen_manufacturers_in_requests": requests.unseen_manufacturers_in_requests,
}


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, reference_sql()[name], digits=6)


@pytest.mark.parametrize("name", ["upsert_latest_products", "fill_defaults", "term_frequency", "nb_predict", "dedupe_requests"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = str(data_root / "odd")
    assert_same(JOBS[name](spark, odd), odd, reference_sql()[name], digits=6)
