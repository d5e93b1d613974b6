"""Jobs that train, save, reload and evaluate the Spark ML classifiers."""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.messages import ACCURACY_LEAD, ALGORITHM_NAMES, number_text
from shelfsort.plans import registry
from shelfsort.plans.registry import UsedSlotsLogisticRegression
from shelfsort.plans.models import (
    TrainedModels,
    attach_labels,
    feature_pipeline,
    load_model,
    open_trained,
    save_model,
    score_rows,
    train_models,
    write_features,
)
from shelfsort.operators.evaluate import metric_rows
from shelfsort.plans.preparation import ProductData
from shelfsort.plans.term_bayes import train_slot_bayes
from shelfsort.schema import NAIVE_BAYES
from shelfsort.sources.tables import load_table, path_exists
from shelfsort.workspace import materialize, new_run_dir, workspace_root


def train(
    spark: SparkSession, base_dir: str, algorithms=("lr", "nb"), label: str = "training", **features: str | int
) -> TrainedModels:
    """Train the named models on the products of ``base_dir`` in a fresh run folder."""
    data = ProductData.load(spark, base_dir)
    return train_models(spark, data.current, data.words, new_run_dir(spark, label), algorithms, **features)


def feed_state(spark: SparkSession, base_dir: str) -> str:
    """A name for the product feed as it stands: its files, their sizes and times."""
    files = load_table(spark, base_dir, "products").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    total = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return sha256(f"{base_dir} {total}".encode()).hexdigest()[:24]


def train_and_keep(spark: SparkSession, base_dir: str) -> TrainedModels:
    """Train both models and make them the ones that later jobs use."""
    trained = train(spark, base_dir, ("lr", "nb"), "startup")
    spark.range(1, numPartitions=1).select(
        F.lit(trained.run_dir).alias("run_dir"), F.current_timestamp().alias("trained_at")
    ).write.mode("append").parquet(_kept_path(spark, base_dir))
    return trained


def kept_models(spark: SparkSession, base_dir: str) -> TrainedModels:
    """The models kept for the feed as it stands; they are trained once if there are none."""
    path = _kept_path(spark, base_dir)
    if not path_exists(spark, path):
        return train_and_keep(spark, base_dir)
    latest = spark.read.parquet(path).agg(F.max_by("run_dir", "trained_at")).first()[0]
    return _opened(spark, latest)


@lru_cache(maxsize=4)
def _opened(spark: SparkSession, run_dir: str) -> TrainedModels:
    """Kept models stay loaded for the session: a run folder is never written to again."""
    return open_trained(spark, run_dir)


def _kept_path(spark: SparkSession, base_dir: str) -> str:
    return f"{workspace_root(spark)}/kept_models/{feed_state(spark, base_dir)}"


def _reloaded_predictions(trained: TrainedModels, name: str) -> DataFrame:
    """Test rows scored by the model loaded back from its saved folder."""
    model = load_model(trained.model_path(name))
    return score_rows(model, trained.test_rows, trained.label_map, ["id", "product_group"]).select(
        "id", "product_group", "predicted_group", "probability"
    )


def train_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on the hashed feature vector: fit, save, reload, score, evaluate.

    The model is the multinomial Naive Bayes of the Spark ML pipeline (same
    priors and slot log-probabilities over the full vector length), fitted as
    sparse grouped sums; the test rows are scored by the reloaded model and
    accuracy and weighted F1 go to the metrics table.
    """
    data = ProductData.load(spark, base_dir)
    run_dir = new_run_dir(spark, "train_naive_bayes")
    labelled = materialize(data.labelled, f"{run_dir}/labelled")
    model, test, _ = train_slot_bayes(labelled, data.words, data.manufacturers, data.m, data.classes, run_dir)
    pred = model.score(test, keep=("product_group",)).persist()
    metric_rows(pred, NAIVE_BAYES, data.n_train).write.parquet(f"{run_dir}/metrics")
    return pred.select("id", "product_group", "predicted_group", "probability")


def train_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reloaded_predictions(train(spark, base_dir, ("lr",), "train_logistic_regression"), "lr")


def train_models_at_startup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models on one feature table; returns the persisted metrics table."""
    return train_and_keep(spark, base_dir).metrics


def train_registered_estimator(spark: SparkSession, base_dir: str, name: str = "nb") -> DataFrame:
    """Any registered estimator, by name or alias: its metrics rows."""
    return train(spark, base_dir, (name,), f"estimator_{registry.estimator_key(name)}").metrics


def train_on_tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models on terms weighted by inverse document frequency: their answers for each test row."""
    trained = train(spark, base_dir, ("nb", "lr"), "tfidf_training", weighting="tfidf")
    nb, lr = (
        _reloaded_predictions(trained, key).withColumnsRenamed(
            {"predicted_group": f"{key}_group", "probability": f"{key}_probability"}
        )
        for key in ("nb", "lr")
    )
    return nb.join(lr.drop("product_group"), "id")


def train_support_vector_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test row's probability for every group, by the reloaded support vector machines."""
    trained = train(spark, base_dir, ("svm",), "support_vectors")
    scored = load_model(trained.model_path("svm")).transform(trained.test_rows)
    names = trained.label_map.select(F.col("label").cast("int").alias("label"), F.col("product_group").alias("candidate_group"))
    return (
        scored.select("id", "product_group", F.posexplode(vector_to_array("probability")).alias("label", "probability"))
        .join(F.broadcast(names), "label")
        .select("id", "product_group", "candidate_group", "probability")
    )


def train_neural_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reloaded neural network's answer for each test row."""
    return _reloaded_predictions(train(spark, base_dir, ("mlp",), "neural_network"), "mlp")


def accuracy_answers(metrics: DataFrame, algorithm_ids=(1, 2)) -> DataFrame:
    """The accuracy sentence per algorithm id, read from a metrics table."""
    for algorithm_id in algorithm_ids:
        if algorithm_id not in ACCURACY_LEAD:
            raise ValueError(f"unknown algorithm id {algorithm_id!r}")
    wanted = [(i, ALGORITHM_NAMES[i], ACCURACY_LEAD[i]) for i in algorithm_ids]
    spark = metrics.sparkSession
    ids = spark.createDataFrame(wanted, "algorithm_id int, algorithm string, lead string")
    acc = metrics.filter(F.col("metric") == "accuracy").select("algorithm", "value")
    return ids.join(F.broadcast(acc), "algorithm", "left").select(
        "algorithm_id", F.concat(F.col("lead"), number_text(F.col("value"))).alias("message")
    )


def accuracy_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return accuracy_answers(kept_models(spark, base_dir).metrics)


def model_save_load_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save (twice, the second replacing the first), reload and compare scores."""
    trained = train(spark, base_dir, ("lr", "nb"), "roundtrip")
    out = None
    for key, model in trained.models.items():
        path = trained.model_paths[key]
        save_model(model, path)  # replaces the save made during training
        before = score_rows(model, trained.test_rows, trained.label_map, ["id"])
        after = score_rows(load_model(path), trained.test_rows, trained.label_map, ["id"])
        compared = before.alias("b").join(after.alias("a"), "id", "full")
        differs = ~(
            F.col("b.predicted_group").eqNullSafe(F.col("a.predicted_group"))
            & F.col("b.probability").eqNullSafe(F.col("a.probability"))
        )
        row = compared.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("rows_differing")).select(
            F.lit(registry.display_name(key)).alias("algorithm"), "rows_scored", "rows_differing"
        )
        out = row if out is None else out.unionByName(row)
    return out


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    trained = kept_models(spark, base_dir)
    lr = trained.predictions["lr"].select("id", "product_group", F.col("predicted_group").alias("lr"))
    nb = trained.predictions["nb"].select("id", F.col("predicted_group").alias("nb"))
    both = lr.join(nb, "id")
    right_lr = F.col("lr") == F.col("product_group")
    right_nb = F.col("nb") == F.col("product_group")
    return both.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("lr") == F.col("nb")).alias("agree"),
        F.count_if(right_lr & right_nb).alias("both_right"),
        F.count_if(right_lr).alias("lr_right"),
        F.count_if(right_nb).alias("nb_right"),
    )


def _labelled_features(spark: SparkSession, base_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Written feature rows of all labelled products, and the label numbers."""
    data = ProductData.load(spark, base_dir)
    labels = data.labels.select("product_group", "label")
    features = feature_pipeline(data.words).fit(data.train)
    rows = features.transform(attach_labels(data.labelled, labels)).select("id", "split", "label", "features")
    return write_features(rows, f"{new_run_dir(spark, label)}/features"), labels


def lr_fit_to_convergence(spark: SparkSession, base_dir: str, max_iter: int = 300, tol: float = 1e-10) -> DataFrame:
    """Regularised multinomial logistic regression fitted to its optimum.

    Same objective as the project's model (L2 0.3 on standardised weights,
    unpenalised intercepts) with iterations until the objective stops moving.
    """
    featurised, labels = _labelled_features(spark, base_dir, "lr_convergence")
    # Same objective as the project's model, iterated to convergence, on the
    # slots training rows use (unused slots have zero variance and weight 0).
    lr = UsedSlotsLogisticRegression(maxIter=max_iter, tol=tol)
    model = lr.fit(featurised.filter(F.col("split") == "train").coalesce(registry.FIT_PARTITIONS))
    scored = model.transform(featurised.filter(F.col("split") == "test"))
    per_class = scored.select("id", F.posexplode(vector_to_array(F.col("probability"))).alias("label", "probability"))
    names = labels.select(F.col("label").cast("int").alias("label"), "product_group")
    return per_class.join(F.broadcast(names), "label").select("id", "product_group", "probability")


def train_on_sliced_features(spark: SparkSession, base_dir: str, max_iter: int = 300, tol: float = 1e-10) -> DataFrame:
    """Whether slots that no training row uses can be left out of the fit.

    Logistic regression is fitted to its optimum on the full vector and on the
    used slots.  One row for each: size, objective reached, and the largest
    difference between the two fits' probabilities on test rows.
    """
    featurised, _ = _labelled_features(spark, base_dir, "sliced_features")
    train = featurised.filter(F.col("split") == "train").coalesce(registry.FIT_PARTITIONS)
    own_columns = {f"{kind}Col": f"full_{kind}" for kind in ("prediction", "rawPrediction", "probability")}
    full = LogisticRegression(**registry.LR_PARAMS | own_columns | {"maxIter": max_iter, "tol": tol}).fit(train)
    sliced = UsedSlotsLogisticRegression(maxIter=max_iter, tol=tol).fit(train)

    scored = full.transform(sliced.transform(featurised.filter(F.col("split") == "test")))
    differences = F.zip_with(
        vector_to_array("probability"), vector_to_array("full_probability"), lambda used, whole: F.abs(used - whole)
    )
    tested = scored.agg(F.count("*"), F.max(F.array_max(differences))).first()
    fits = [
        (name, model.numFeatures, model.numFeatures * model.numClasses, tested[0], model.summary.objectiveHistory[-1], tested[1])
        for name, model in (("full", full), ("used", sliced.stages[-1]))
    ]
    return spark.createDataFrame(
        fits, "feature_set string, slots long, weights long, test_rows long, objective double, max_difference double"
    )
