"""Quality of predictions: confusion counts, accuracy, F1, per-class metrics.

Everything is computed from the (true, predicted) pair counts, a grouped
count with partial aggregation; the per-class arithmetic then runs over a
few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(pred: DataFrame, truth: str = "product_group", predicted: str = "predicted_group") -> DataFrame:
    """``(product_group, predicted_group, rows)`` for every occurring pair."""
    return pred.groupBy(F.col(truth).alias("product_group"), F.col(predicted).alias("predicted_group")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def accuracy(pred: DataFrame, algorithm: str) -> DataFrame:
    """One row: algorithm, test_rows, correct, accuracy."""
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted_group") == F.col("product_group")).alias("correct"),
    ).select(
        F.lit(algorithm).alias("algorithm"),
        "test_rows",
        "correct",
        (F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def per_class_metrics(pred: DataFrame) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per group."""
    # Each pair counts for its true and for its predicted group, so predictions are made only once.
    hits = F.when(F.col("product_group") == F.col("predicted_group"), F.col("rows")).otherwise(0)
    sides = F.array(
        F.struct(F.col("product_group").alias("g"), F.col("rows").alias("support"), F.lit(0).cast("long").alias("predicted"), hits.alias("tp")),
        F.struct(F.col("predicted_group").alias("g"), F.lit(0).cast("long").alias("support"), F.col("rows").alias("predicted"), F.lit(0).cast("long").alias("tp")),
    )
    merged = confusion(pred).select(F.inline(sides)).groupBy("g").agg(*(F.sum(c).alias(c) for c in ("support", "predicted", "tp")))
    return merged.select(
        F.col("g").alias("product_group"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        (2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
    ).filter(F.col("product_group").isNotNull())


def f1_weighted(pred: DataFrame, algorithm: str) -> DataFrame:
    """One row: support-weighted F1 over the true groups."""
    per_class = per_class_metrics(pred)
    return per_class.agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1")
    ).select(F.lit(algorithm).alias("algorithm"), "f1")


def metric_rows(pred: DataFrame, algorithm: str, train_rows: int) -> DataFrame:
    """``(algorithm, metric, value)``: accuracy, f1, train_rows, test_rows."""
    totals = per_class_metrics(pred).agg(
        F.sum("support").alias("test_rows"),
        F.sum("tp").alias("correct"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1"),
    )
    return totals.select(
        F.lit(algorithm).alias("algorithm"),
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), (F.col("correct") / F.col("test_rows")).cast("double").alias("value")),
                F.struct(F.lit("f1").alias("metric"), F.col("f1").cast("double").alias("value")),
                F.struct(F.lit("train_rows").alias("metric"), F.lit(float(train_rows)).alias("value")),
                F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").cast("double").alias("value")),
            )
        ),
    )
