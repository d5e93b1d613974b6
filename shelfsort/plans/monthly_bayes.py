"""Naive Bayes as it would have stood at the start of each month, for all months at once.

A model that is fitted on all products known by then is a set of sums, and from one month
to the next few of them change.  So each product version is read when it comes into force
and when a newer one replaces it; running totals over these changes are the models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.operators import joins
from shelfsort.operators.bayes import FEATURE_KEY
from shelfsort.operators.products import fill_defaults
from shelfsort.plans.term_bayes import count_features
from shelfsort.schema import VERSION_ORDER
from shelfsort.workspace import materialize

_CHANGE = ("month", "change", "is_new")


def monthly_changes(feed: DataFrame) -> DataFrame:
    """Prepared product versions that are current from the end of ``month`` on (``change`` 1) or no longer (-1).

    ``is_new`` marks the first version of a product that no earlier month holds.
    """
    rows = feed.select("id", *VERSION_ORDER, F.trunc("loaded_at", "month").alias("month")).filter("month IS NOT NULL")
    newest = rows.repartition("id").groupBy("id", "month").agg(F.max(F.struct(*VERSION_ORDER)).alias("newest"))
    earlier = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = newest.withColumn("before", F.max("newest").over(earlier))
    first = F.col("before").isNull()

    def changed(version: str, change: int):
        return F.struct(F.col(version).alias("version"), F.lit(change).alias("change"), first.alias("is_new"))

    changes = F.when(first, F.array(changed("newest", 1))).when(
        F.col("newest") > F.col("before"), F.array(changed("before", -1), changed("newest", 1))
    )
    return fill_defaults(known.select("id", "month", F.inline(changes)).select("id", *_CHANGE, "version.*"), keep=_CHANGE)


def classify_month_by_month(feed: DataFrame, stop_words: Sequence[str], run_dir: str) -> DataFrame:
    """``(month, train_rows, scored_rows, correct, accuracy)``: each month's new products, by the model of all earlier months."""
    labelled = materialize(monthly_changes(feed).filter(F.col("product_group").isNotNull()), f"{run_dir}/changes")
    features = materialize(count_features(labelled, stop_words, ("product_group", *_CHANGE)), f"{run_dir}/features")
    products = labelled.groupBy("month", "product_group").agg(F.sum("change").alias("n")).collect()
    groups = sorted({r.product_group for r in products})

    # A new product's features change the sums of its own month, so each has a row here with the totals before.
    sums = features.groupBy("month", *FEATURE_KEY).agg(
        *(F.sum(F.when(F.col("product_group") == g, F.col("x") * F.col("change")).otherwise(0.0)).alias(f"c_{k}") for k, g in enumerate(groups))
    )
    earlier = Window.partitionBy(*FEATURE_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("*", *(F.coalesce(F.sum(f"c_{k}").over(earlier), F.lit(0.0)).alias(f"t_{k}") for k in range(len(groups))))
    total = sum((F.col(f"t_{k}") for k in range(len(groups))), F.lit(0.0))
    change = sum((F.col(f"c_{k}") for k in range(len(groups))), F.lit(0.0))
    sums = materialize(
        sums.withColumns({"known": total > 0, "entered": (total + change > 0).cast("int") - (total > 0).cast("int")}), f"{run_dir}/sums"
    )

    models = feed.sparkSession.createDataFrame(
        _models(products, groups, sums),
        "month date, train_rows long, priors array<double>, norms array<double>, places array<int>",
    )
    log_probs = sums.filter("known").join(F.broadcast(models), "month").select(
        "month", *FEATURE_KEY, *((F.log(F.col(f"t_{k}") + 1.0) - F.col("norms")[k]).alias(f"lp_{k}") for k in range(len(groups)))
    )
    log_probs = materialize(log_probs, f"{run_dir}/log_probs")
    likely = F.greatest(F.lit(-math.inf), *(F.col(f"lp_{k}") for k in range(len(groups))))
    new = features.filter("is_new").select("id", "product_group", "month", *FEATURE_KEY, "x")
    met = joins.split_join(new, log_probs, ["month", *FEATURE_KEY], likely, joins.MAX_HEAVY_ROWS)
    scored = met.groupBy("id", "month", "product_group").agg(
        *(F.sum(F.col("x") * F.coalesce(F.col(f"lp_{k}"), F.lit(0.0))).alias(f"s_{k}") for k in range(len(groups)))
    )
    # A group without a product has no prior, and a null is never the maximum.
    best = F.array_max(F.array(*(
        F.struct((F.col("priors")[k] + F.col(f"s_{k}")).alias("raw"), F.col("places")[k].alias("place"), F.lit(g).alias("product_group"))
        for k, g in enumerate(groups)
    )))
    return scored.join(F.broadcast(models), "month").groupBy("month", "train_rows").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(best["product_group"] == F.col("product_group")).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("scored_rows"))


def _models(products: list, groups: list[str], sums: DataFrame) -> list[tuple]:
    """Priors, normalising terms and places (higher wins ties) of the groups, for each month that has earlier products."""
    changes = {
        r.month: r for r in sums.groupBy("month").agg(F.sum("entered").alias("entered"), *(F.sum(f"c_{k}").alias(f"c_{k}") for k in range(len(groups)))).collect()
    }
    counts, totals, vocabulary, models = dict.fromkeys(groups, 0), [0.0] * len(groups), 0, []
    for month in sorted(changes):
        present = sorted((g for g in groups if counts[g]), key=lambda g: (-counts[g], g))
        if present:
            n = sum(counts.values())
            priors = [math.log(counts[g] + 1.0) - math.log(n + len(present)) if counts[g] else None for g in groups]
            norms = [math.log(t + vocabulary) for t in totals]
            models.append((month, n, priors, norms, [-present.index(g) if g in present else None for g in groups]))
        for r in products:
            if r.month == month:
                counts[r.product_group] += r.n
        totals = [t + changes[month][f"c_{k}"] for k, t in enumerate(totals)]
        vocabulary += changes[month].entered
    return models
