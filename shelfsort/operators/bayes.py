"""Multinomial Naive Bayes over term-keyed features, as DataFrame jobs.

Features are long rows ``(id, kind, field, value, x)``: one per term of a
text field (kind ``term``) with its count, and one for the manufacturer.
Fitting is one grouped sum per feature with one conditional sum per class
(partial aggregation before the shuffle, no pivot, no cross join).  Scoring
joins the feature rows to the per-feature log-probabilities (those of frequent
features are broadcast, only the rare ones are shuffled) and sums per row.

With n_c training rows of class c, N rows, K classes, T_cf the summed count
of feature f in class c, T_c the sum over f and V the vocabulary size:
prior_c = ln(n_c + 1) - ln(N + K), log_prob(c, f) = ln(T_cf + 1) - ln(T_c + V),
raw_c = prior_c + sum_f x_f log_prob(c, f), probability = softmax(raw) at the
arg max, ties to the smaller label number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.operators import joins
from shelfsort.operators.joins import lookup_join
from shelfsort.operators.terms import term_frequency

FEATURE_KEY = ["kind", "field", "value"]


@dataclass
class ClassInfo:
    """One class of the model: its label number, name and training rows."""

    label: int
    group: str
    n: int


def classes_from_index(labels: DataFrame, counts: DataFrame | None = None) -> list[ClassInfo]:
    """Collect the (small) label index; ``counts`` may supply training n per group."""
    rows = labels.select("product_group", "label", "n").collect()
    n_by_group = {r.product_group: r.n for r in rows}
    if counts is not None:
        n_by_group = {r.product_group: r.n for r in counts.select("product_group", "n").collect()}
    return sorted(
        (ClassInfo(int(r.label), r.product_group, int(n_by_group.get(r.product_group, 0))) for r in rows),
        key=lambda c: c.label,
    )


def manufacturer_features(products: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Feature rows of each product's manufacturer."""
    return products.select(
        "id", *keep, F.lit("manufacturer").alias("kind"), F.lit("").alias("field"),
        F.col("manufacturer").alias("value"), F.lit(1.0).alias("x"),
    )


def manufacturer_index_features(products: DataFrame, keep: tuple[str, ...], index: DataFrame, unseen: int) -> DataFrame:
    """Feature rows that count each product's manufacturer by its index number."""
    looked_up = lookup_join(
        products.select("id", *keep, "manufacturer"), index.select("manufacturer", "idx"), ["manufacturer"], "left"
    )
    return looked_up.select(
        "id", *keep, F.lit("manufacturer_index").alias("kind"), F.lit("").alias("field"),
        F.lit("").alias("value"), F.coalesce(F.col("idx"), F.lit(float(unseen))).alias("x"),
    )


def term_features(
    with_terms: DataFrame,
    keep: tuple[str, ...] = ("product_group", "split"),
    manufacturer: str = "one_hot",
    manufacturer_index: DataFrame | None = None,
    unseen_index: int | None = None,
    weights: DataFrame | None = None,
    unseen_weight: float | None = None,
) -> DataFrame:
    """Long feature rows ``(id, *keep, kind, field, value, x)``.

    ``manufacturer='one_hot'``: one feature per manufacturer value, count 1.
    ``manufacturer='index'``: a single feature whose count is the
    manufacturer's index number (unseen values get ``unseen_index``).
    ``weights`` (field, term, idf) turns term counts into tf-idf weights.
    """
    keep = tuple(keep)
    tf = term_frequency(with_terms, keep=keep)
    if weights is not None:
        tf = lookup_join(tf, weights.select("field", "term", "idf"), ["field", "term"], "left")
        x = F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen_weight))
    else:
        x = F.col("tf").cast("double")
    terms = tf.select("id", *keep, F.lit("term").alias("kind"), "field", F.col("term").alias("value"), x.alias("x"))
    if manufacturer == "one_hot":
        man = manufacturer_features(with_terms, keep)
    elif manufacturer == "index":
        man = manufacturer_index_features(with_terms, keep, manufacturer_index, unseen_index)
    else:
        raise ValueError(f"unknown manufacturer encoding {manufacturer!r}")
    return terms.unionByName(man)


@dataclass
class TermNaiveBayes:
    """A fitted model: per-feature log-probabilities plus class priors."""

    log_probs: DataFrame  # (kind, field, value, lp_0 .. lp_{K-1})
    classes: list[ClassInfo]
    priors: list[float]
    vocabulary_size: int
    # Log-probability of a feature never seen in class c (T_cf = 0), used for
    # scored features outside the table when the feature space is fixed
    # (hashed slots); None ignores such features (term vocabulary).
    absent: list[float] | None = None
    # Rows of ``log_probs`` (features present in training), when that differs
    # from the vocabulary size.
    table_rows: int | None = None
    # Cached sums behind ``log_probs`` of a model that was just fitted.
    sums: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached sums once the model has been saved or used."""
        if self.sums is not None:
            self.sums.unpersist()

    def _absent(self, i: int) -> float:
        return 0.0 if self.absent is None else self.absent[i]

    def tables(self) -> DataFrame:
        """Long model rows ``(product_group, kind, field, value, log_prob)``."""
        spark = self.log_probs.sparkSession
        prior_rows = spark.createDataFrame(
            [(c.group, "prior", None, None, p) for c, p in zip(self.classes, self.priors)],
            "product_group string, kind string, field string, value string, log_prob double",
        )
        per_class = F.array(
            *[F.struct(F.lit(c.group).alias("product_group"), F.col(f"lp_{c.label}").alias("log_prob")) for c in self.classes]
        )
        feature_rows = self.log_probs.select(
            F.inline(per_class),
            "kind",
            F.when(F.col("kind") == "term", F.col("field")).alias("field"),
            F.when(F.col("kind") != "manufacturer_index", F.col("value")).alias("value"),
        ).select("product_group", "kind", "field", "value", "log_prob")
        return prior_rows.unionByName(feature_rows)

    def score(self, features: DataFrame, keep: tuple[str, ...] = ("product_group",)) -> DataFrame:
        """``(id, *keep, prediction, predicted_group, probability)`` per scored row."""
        return self.raw_scores(features, keep).select("id", *keep, *decide(self.classes))

    def raw_scores(self, features: DataFrame, keep: tuple[str, ...] = ("product_group",)) -> DataFrame:
        """``(id, *keep, raw_0 .. raw_K-1)``: the log-probability of each class, up to a constant.

        Every row to score must have at least one feature row (each product
        has a manufacturer feature); features outside the vocabulary add 0.
        """
        # Grouped by as well, texts need no sort as they would in an aggregate.
        sums = self.meet(features).groupBy("id", *keep).agg(
            *[
                F.sum(F.col("x") * F.coalesce(F.col(f"lp_{c.label}"), F.lit(self._absent(i)))).alias(f"s_{c.label}")
                for i, c in enumerate(self.classes)
            ],
        )
        raws = [F.lit(p) + F.col(f"s_{c.label}") for c, p in zip(self.classes, self.priors)]
        return sums.select("id", *keep, *[r.alias(f"raw_{c.label}") for r, c in zip(raws, self.classes)])

    def meet(self, features: DataFrame) -> DataFrame:
        """Feature rows with the log-probabilities of their feature; those of unknown features are null."""
        if (self.table_rows or self.vocabulary_size) <= joins.MAX_HEAVY_ROWS:
            return features.join(F.broadcast(self.log_probs), FEATURE_KEY, "left")
        # The more frequent a feature is in some class, the higher its log-probability there.
        likely = F.array_max(F.array(*[F.col(f"lp_{c.label}") for c in self.classes]))
        return joins.split_join(features, self.log_probs, FEATURE_KEY, likely, joins.MAX_HEAVY_ROWS)


def decide(classes: Sequence[ClassInfo], raw: Sequence[Column] | None = None) -> list[Column]:
    """Prediction, group and probability from each class's log-probability (by default ``raw_<label>``)."""
    raw = raw or [F.col(f"raw_{c.label}") for c in classes]
    best = F.greatest(*raw) if len(raw) > 1 else raw[0]
    label = None
    group = None
    for c, r in zip(classes, raw):  # label order: the first maximum wins ties
        label = (F.when(r == best, F.lit(float(c.label))) if label is None else label.when(r == best, F.lit(float(c.label))))
        group = (F.when(r == best, F.lit(c.group)) if group is None else group.when(r == best, F.lit(c.group)))
    total = sum((F.exp(r - best) for r in raw[1:]), F.exp(raw[0] - best))
    return [label.alias("prediction"), group.alias("predicted_group"), (F.lit(1.0) / total).alias("probability")]


def fit_term_naive_bayes(
    train_features: DataFrame,
    classes: list[ClassInfo],
    vocabulary: DataFrame | None = None,
    smoothing: float = 1.0,
    feature_space: int | None = None,
) -> TermNaiveBayes:
    """Fit on training feature rows ``(id, product_group, kind, field, value, x)``.

    ``vocabulary`` (kind, field, value) may widen the feature space beyond the
    training rows; by default it is the features present in training rows.
    ``feature_space`` fixes V instead (the length of a hashed vector): every
    slot counts, and slots absent from training get ln(1) - ln(T_c + V).
    The per-feature table is persisted because it is counted, summed and
    then joined by every scoring job.
    """
    if not classes:
        raise ValueError("no classes: the training rows hold no labelled product")
    group_to_label = F.create_map(*[x for c in classes for x in (F.lit(c.group), F.lit(c.label))])
    labelled = train_features.withColumn("_label", F.element_at(group_to_label, F.col("product_group")))
    sums = labelled.groupBy(*FEATURE_KEY).agg(
        *[F.sum(F.when(F.col("_label") == c.label, F.col("x")).otherwise(0.0)).alias(f"t_{c.label}") for c in classes]
    )
    if vocabulary is not None:
        vocab = vocabulary.select(*FEATURE_KEY).distinct()
        sums = vocab.join(sums, FEATURE_KEY, "left").fillna(0.0)
    sums = sums.persist()
    totals = sums.agg(F.count(F.lit(1)).alias("v"), *[F.sum(f"t_{c.label}").alias(f"t_{c.label}") for c in classes]).first()
    v = int(totals["v"]) if feature_space is None else feature_space
    n_all = sum(c.n for c in classes)
    k = len(classes)
    priors = [math.log(c.n + smoothing) - math.log(n_all + k * smoothing) for c in classes]
    log_probs = sums.select(
        *FEATURE_KEY,
        *[
            (F.log(F.col(f"t_{c.label}") + smoothing) - F.lit(math.log((totals[f"t_{c.label}"] or 0.0) + v * smoothing))).alias(f"lp_{c.label}")
            for c in classes
        ],
    )
    absent = None
    if feature_space is not None:
        absent = [math.log(smoothing) - math.log((totals[f"t_{c.label}"] or 0.0) + v * smoothing) for c in classes]
    return TermNaiveBayes(
        log_probs=log_probs, classes=classes, priors=priors, vocabulary_size=v, absent=absent,
        table_rows=int(totals["v"]), sums=sums,
    )


def save_naive_bayes(model: TermNaiveBayes, path: str) -> None:
    """Write the model as two tables: per-feature log-probabilities and classes."""
    spark = model.log_probs.sparkSession
    model.log_probs.write.parquet(f"{path}/log_probs")
    rows = [
        (c.label, c.group, c.n, p, None if model.absent is None else model.absent[i], model.vocabulary_size,
         model.table_rows)
        for i, (c, p) in enumerate(zip(model.classes, model.priors))
    ]
    spark.createDataFrame(
        rows, "label int, product_group string, n bigint, prior double, absent double, vocabulary_size bigint, "
              "table_rows bigint",
    ).coalesce(1).write.parquet(f"{path}/classes")


def load_naive_bayes(spark, path: str) -> TermNaiveBayes:
    """Read a model written by ``save_naive_bayes``."""
    rows = sorted(spark.read.parquet(f"{path}/classes").collect(), key=lambda r: r.label)
    absent = None if rows[0].absent is None else [r.absent for r in rows]
    return TermNaiveBayes(
        log_probs=spark.read.parquet(f"{path}/log_probs"),
        classes=[ClassInfo(r.label, r.product_group, r.n) for r in rows],
        priors=[r.prior for r in rows],
        vocabulary_size=int(rows[0].vocabulary_size),
        absent=absent,
        table_rows=None if rows[0].table_rows is None else int(rows[0].table_rows),
    )
