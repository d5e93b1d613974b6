"""Term-keyed Naive Bayes from labelled products to test predictions.

The flow: term lists per product, feature rows (terms plus manufacturer),
fit on training rows, score test rows.  Options cover the variants the
project compares: tf-idf weights instead of counts, the manufacturer as an
index number instead of a one-hot feature, and vocabulary and label order
taken from all labelled rows instead of training rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.operators import encode, terms
from shelfsort.operators.bayes import (
    ClassInfo,
    TermNaiveBayes,
    classes_from_index,
    fit_term_naive_bayes,
    load_naive_bayes,
    manufacturer_features,
    save_naive_bayes,
    term_features,
)
from shelfsort.schema import NUM_BUCKETS
from shelfsort.workspace import materialize, new_run_dir

FEATURE_COLUMNS = ["id", "product_group", "kind", "field", "value", "x"]


@dataclass
class TermBayesRun:
    model: TermNaiveBayes
    predictions: DataFrame  # id, product_group, prediction, predicted_group, probability
    classes: list[ClassInfo]
    persisted: list[DataFrame]

    def release(self) -> None:
        """Drop the cached rows once the predictions have been used."""
        for frame in self.persisted:
            frame.unpersist()


def run_term_bayes(
    labelled: DataFrame,
    stop_words: Sequence[str],
    *,
    manufacturer: str = "one_hot",
    weighting: str = "tf",
    fit_on: str = "train",
) -> TermBayesRun:
    """Fit on the training split of ``labelled`` and score its test split.

    ``labelled`` holds prepared, labelled rows with ``split``.
    """
    with_terms = terms.add_terms(labelled, stop_words)
    train_rows = with_terms.filter(F.col("split") == "train")
    train_counts = encode.label_index(train_rows)
    if fit_on == "train":
        classes = classes_from_index(train_counts)
    elif fit_on == "all":
        classes = classes_from_index(encode.label_index(with_terms), counts=train_counts)
    else:
        raise ValueError(f"fit_on must be 'train' or 'all', not {fit_on!r}")
    options = {}
    if manufacturer == "index":
        index_rows = train_rows if fit_on == "train" else with_terms
        index = encode.manufacturer_index(index_rows).persist()
        options.update(manufacturer_index=index, unseen_index=index.count())
    if weighting == "tfidf":
        n_train = sum(c.n for c in classes)
        idf = terms.document_frequency(terms.term_frequency(train_rows), n_train).persist()
        options.update(weights=idf, unseen_weight=math.log(n_train + 1.0))
    elif weighting != "tf":
        raise ValueError(f"weighting must be 'tf' or 'tfidf', not {weighting!r}")
    # Written in columns, feature rows take a fraction of the room that cached ones need.
    keep = ("product_group", "split")
    if options:
        features = term_features(with_terms, keep=keep, manufacturer=manufacturer, **options)
    else:
        features = count_features(labelled, stop_words, keep)
    features = materialize(features, new_run_dir(labelled.sparkSession, "term_features"))
    train = features.filter(F.col("split") == "train").select(*FEATURE_COLUMNS)
    vocabulary = features.select(*FEATURE_COLUMNS) if fit_on == "all" else None
    model = fit_term_naive_bayes(train, classes, vocabulary=vocabulary)
    test = features.filter(F.col("split") == "test").select(*FEATURE_COLUMNS)
    return TermBayesRun(
        model=model, predictions=model.score(test, keep=("product_group",)), classes=classes,
        persisted=[model.sums],
    )


def count_features(labelled: DataFrame, stop_words: Sequence[str], keep: tuple[str, ...]) -> DataFrame:
    """Feature rows of prepared products: one each time a term stands in a text, and one for the manufacturer."""
    found = terms.term_occurrences(labelled, stop_words, keep)
    features = found.select("id", *keep, F.lit("term").alias("kind"), "field", F.col("term").alias("value"), F.lit(1.0).alias("x"))
    return features.unionAll(manufacturer_features(labelled, keep))


def accuracy_row(pred: DataFrame) -> DataFrame:
    """``(test_rows, correct, accuracy)`` of a prediction frame."""
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted_group") == F.col("product_group")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def hashed_slot_features(labelled: DataFrame, stop_words: Sequence[str], manufacturers: DataFrame, m: int) -> DataFrame:
    """Long rows of the assembled vector [main buckets | add buckets | one-hot].

    Feature rows ``(id, product_group, split, kind='slot', field='', value=slot, x)``;
    every product also gets one zero-valued row so that a product with no
    non-zero slot is still scored.
    """
    keep = ("product_group", "split")
    with_terms = terms.add_terms(labelled, stop_words)
    hashed = terms.hashed_term_frequency(with_terms, keep=keep)
    positions = encode.one_hot_positions(labelled, manufacturers, m, keep=keep)
    slots = encode.assemble_long(hashed, positions, m, keep=keep)
    features = slots.select(
        "id", *keep, F.lit("slot").alias("kind"), F.lit("").alias("field"),
        F.col("slot").cast("string").alias("value"), F.col("value").alias("x"),
    )
    presence = labelled.select(
        "id", *keep, F.lit("row").alias("kind"), F.lit("").alias("field"), F.lit("").alias("value"),
        F.lit(0.0).alias("x"),
    )
    return features.unionByName(presence)


def train_slot_bayes(
    labelled: DataFrame, stop_words: Sequence[str], manufacturers: DataFrame, m: int,
    classes: list[ClassInfo], run_dir: str, num_buckets: int = NUM_BUCKETS,
) -> tuple[TermNaiveBayes, DataFrame, str]:
    """Naive Bayes on the hashed vector, fitted as sparse sums per class and slot.

    Same model as Spark ML's multinomial ``NaiveBayes`` on the assembled
    vector (V is the vector length), without dense per-class arrays of
    2 * 262144 + m entries in every partition.  Returns the model reloaded
    from its saved folder, the test feature rows and that folder.
    """
    features = materialize(hashed_slot_features(labelled, stop_words, manufacturers, m), f"{run_dir}/slot_features")
    train = features.filter((F.col("split") == "train") & (F.col("kind") == "slot")).select(*FEATURE_COLUMNS)
    model = fit_term_naive_bayes(train, classes, feature_space=2 * num_buckets + m)
    path = f"{run_dir}/models/nb_slots"
    save_naive_bayes(model, path)
    reloaded = load_naive_bayes(labelled.sparkSession, path)
    return reloaded, features.filter(F.col("split") == "test").select(*FEATURE_COLUMNS), path
