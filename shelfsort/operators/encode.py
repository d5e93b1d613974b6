"""Category encodings: label numbers, manufacturer index, one-hot, assembly.

All are fitted on training rows.  Values are ranked by frequency, ties by
the value itself in code-point order, the rule Spark ML's ``StringIndexer``
follows with ``frequencyDesc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.operators.joins import lookup_join
from shelfsort.operators.ranking import rank_rows, rank_small
from shelfsort.schema import NUM_BUCKETS


def label_index(train: DataFrame) -> DataFrame:
    """``(product_group, n, label)``: groups numbered by training frequency.

    The number of groups is the number of classes of the model, so the
    ranking window runs over a handful of rows.
    """
    counts = train.groupBy("product_group").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_small(counts, [F.col("n").desc(), F.col("product_group").asc()], "label")
    return ranked.select("product_group", "n", F.col("label").cast("double").alias("label"))


def label_map(labels: DataFrame) -> DataFrame:
    """``(product_group, label)``: the dimension that decodes predictions."""
    return labels.select("product_group", "label")


def manufacturer_index(train: DataFrame) -> DataFrame:
    """``(manufacturer, n, idx)`` over filled training manufacturers."""
    counts = train.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_rows(counts, [F.col("n").desc(), F.col("manufacturer").asc()], "idx")
    return ranked.select("manufacturer", "n", F.col("idx").cast("double").alias("idx"))


def one_hot_positions(prepared: DataFrame, index: DataFrame, m: int, keep=()) -> DataFrame:
    """``(id, size, position)``: the manufacturer's slot, null when unseen."""
    looked_up = lookup_join(
        prepared.select("id", *keep, "manufacturer"),
        index.select("manufacturer", F.col("idx").cast("int").alias("position")),
        ["manufacturer"],
        "left",
    )
    return looked_up.select("id", *keep, F.lit(m).cast("int").alias("size"), "position")


def assemble_long(hashed: DataFrame, positions: DataFrame, m: int, num_buckets: int = NUM_BUCKETS, keep=()) -> DataFrame:
    """Non-zero slots of [main buckets | add buckets | one-hot manufacturer].

    The vector length is the same for every row (2 * buckets + m), so the
    slots of both sources are simply stacked; no join by id is needed.
    """
    offset = F.when(F.col("field") == "main", F.lit(0)).otherwise(F.lit(num_buckets))
    terms = hashed.select(
        "id", *keep, (offset + F.col("bucket")).cast("int").alias("slot"), F.col("tf").cast("double").alias("value")
    )
    manufacturer = positions.filter(F.col("position").isNotNull()).select(
        "id", *keep, (F.lit(2 * num_buckets) + F.col("position")).cast("int").alias("slot"), F.lit(1.0).alias("value")
    )
    size = F.lit(2 * num_buckets + m).cast("int")
    return terms.unionByName(manufacturer).select("id", *keep, "slot", "value", size.alias("size"))
