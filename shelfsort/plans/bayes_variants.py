"""Variants of the term-keyed Naive Bayes model, compared in one pass.

Models that differ only in which features they count share the sums behind them:
a feature's count in a group is the same in each.  So the features are written, added
up and met by the test rows once, and each variant takes the part it knows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.operators.bayes import FEATURE_KEY, ClassInfo, TermNaiveBayes, decide
from shelfsort.workspace import materialize


@dataclass
class Variant:
    """A model's name, its classes, and whether it knows a feature.

    ``knows`` reads kind, field, value and ``trained`` (whether a training row has the feature).
    """

    name: str
    classes: Sequence[ClassInfo]
    knows: Column


def compare_variants(features: DataFrame, variants: Sequence[Variant], run_dir: str) -> DataFrame:
    """``(variant, test_rows, correct, accuracy, vocabulary)`` for each variant.

    ``features`` are written rows ``(id, product_group, split, kind, field, value, x)``.
    """
    groups = sorted({c.group for v in variants for c in v.classes})
    if not groups:
        raise ValueError("no classes: the training rows hold no labelled product")
    place = {group: k for k, group in enumerate(groups)}
    trained = F.col("split") == "train"
    sums = features.groupBy(*FEATURE_KEY).agg(
        F.max(trained).alias("trained"),
        *(F.sum(F.when(trained & (F.col("product_group") == g), F.col("x")).otherwise(0.0)).alias(f"t_{k}") for g, k in place.items()),
    )
    known = [f"known_{v}" for v in range(len(variants))]
    sums = sums.select("*", *(v.knows.alias(name) for v, name in zip(variants, known)))
    sums = materialize(sums.filter(F.greatest(*known, F.lit(False))).drop("trained"), f"{run_dir}/sums")

    totals = sums.agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count_if(F.col(name)).alias(name) for name in known),
        *(F.sum(F.when(F.col(name), F.col(f"t_{k}"))).alias(f"{name}_{k}") for name in known for k in place.values()),
    ).first()
    table = sums.select(*FEATURE_KEY, *known, *(F.log(F.col(f"t_{k}") + 1.0).alias(f"lp_{k}") for k in place.values()))
    shared = TermNaiveBayes(
        log_probs=table, classes=[ClassInfo(k, g, 0) for g, k in place.items()], priors=[], vocabulary_size=totals["rows"],
    )
    parts, right = [], []
    for v, (variant, name) in enumerate(zip(variants, known)):
        n_all, raws = sum(c.n for c in variant.classes), []
        for c in variant.classes:
            k = place[c.group]
            prior = math.log(c.n + 1.0) - math.log(n_all + len(variant.classes))
            norm = math.log((totals[f"{name}_{k}"] or 0.0) + totals[name])
            part = F.sum(F.when(F.col(name), F.col("x") * (F.col(f"lp_{k}") - norm)).otherwise(0.0))
            parts.append(part.alias(f"s_{v}_{k}"))
            raws.append(F.lit(prior) + F.col(f"s_{v}_{k}"))
        right.append(F.count_if(decide(variant.classes, raws)[1] == F.col("product_group")))
    scored = shared.meet(features.filter(F.col("split") == "test").drop("split")).groupBy("id", "product_group").agg(*parts)
    found = scored.agg(F.count(F.lit(1)).alias("test_rows"), *(r.alias(f"right_{v}") for v, r in enumerate(right)))
    rows = F.array(*(
        F.struct(F.lit(variant.name).alias("variant"), F.col(f"right_{v}").alias("correct"), F.lit(totals[name]).cast("long").alias("vocabulary"))
        for v, (variant, name) in enumerate(zip(variants, known))
    ))
    return found.select("test_rows", F.inline(rows)).select(
        "variant", "test_rows", "correct", (F.col("correct") / F.col("test_rows")).alias("accuracy"), "vocabulary"
    )
