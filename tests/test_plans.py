"""Physical plans: shuffles, pruning and top-k where the design expects them."""

from __future__ import annotations


from shelfsort.jobs import bayes
from shelfsort.operators import products
from shelfsort.sources.tables import load_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_products_shuffles_once(spark, sf0001):
    text = plan(products.current_products(load_table(spark, sf0001, "products")))
    assert text.count("Exchange hashpartitioning") == 1


def test_profile_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(products.distinct_manufacturers(load_table(spark, sf0001, "products")))
    assert "ReadSchema: struct<manufacturer:string>" in text


def test_top_predictions_is_a_top_k(spark, sf0001):
    text = plan(bayes.top_predictions(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_small_model_is_broadcast_when_scoring(spark, sf0001):
    text = plan(bayes.nb_predict(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
