"""Metrics of each group, and how often they ask for the predictions."""

from __future__ import annotations

from shelfsort.operators.evaluate import per_class_metrics


def test_metrics_make_predictions_once(spark):
    asked = spark.sparkContext.accumulator(0)

    def predict(batches):
        for batch in batches:
            asked.add(len(batch))
            yield batch

    rows = [("A", "A"), ("A", "B"), ("B", "B"), ("A", "A"), ("C", "A")]
    pred = spark.createDataFrame(rows, "product_group string, predicted_group string")
    found = per_class_metrics(pred.mapInPandas(predict, pred.schema).filter("product_group <> '-'")).collect()
    assert asked.value == len(rows)
    assert sorted((r.product_group, r.support, r.predicted, r.tp) for r in found) == [("A", 3, 3, 2), ("B", 1, 2, 1), ("C", 1, 0, 0)]
