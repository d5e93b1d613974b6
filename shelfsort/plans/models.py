"""Spark ML pipelines: features, training, saving, loading and scoring.

One ``PipelineModel`` holds the fitted feature stages and the classifier, so
requests and held-out rows are encoded exactly as the training rows were
(the manufacturer index is never refitted on what is being scored).  Feature
stages are fitted on training rows only.

Features: hashed term counts of both text fields (262144 buckets each, after
lower-casing, splitting at white space and removing stop words), weighted by
inverse document frequency if asked for, followed by the one-hot manufacturer.
A feed with very many manufacturers can have them hashed instead, so that no
list of them is gathered.  The last stage names the predicted group.  Unseen manufacturers (and any value met only at
scoring time) map to the index reserved by ``handleInvalid='keep'``, which
one-hot encoding with ``dropLast`` turns into the all-zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.messages import prediction_message
from shelfsort.functions.vectors import max_probability
from shelfsort.operators.encode import label_index
from shelfsort.operators.evaluate import metric_rows
from shelfsort.operators.products import fill_defaults
from shelfsort.plans import registry
from shelfsort.plans.preparation import split_products
from shelfsort.schema import NUM_BUCKETS, TEXT_FIELDS
from shelfsort.workspace import materialize


def feature_pipeline(
    stop_words: Sequence[str],
    num_buckets: int = NUM_BUCKETS,
    manufacturer_encoding: str = "one_hot",
    weighting: str = "tf",
) -> Pipeline:
    """Unfitted feature stages producing ``features`` from prepared rows.

    ``manufacturer_encoding`` is one_hot, hashed (one of ``num_buckets`` slots) or
    index (a number); ``weighting`` of terms is tf or tfidf.
    """
    if weighting not in ("tf", "tfidf"):
        raise ValueError(f"unknown weighting {weighting!r}")
    stages = []
    for field_name, column in TEXT_FIELDS.items():
        counts = f"{field_name}_vec" if weighting == "tf" else f"{field_name}_counts"
        stages += [
            RegexTokenizer(
                inputCol=column, outputCol=f"{field_name}_tokens", pattern="\\s+", gaps=True,
                toLowercase=True, minTokenLength=1,
            ),
            StopWordsRemover(
                inputCol=f"{field_name}_tokens", outputCol=f"{field_name}_terms",
                stopWords=list(stop_words), caseSensitive=False, locale="en_US",
            ),
            HashingTF(inputCol=f"{field_name}_terms", outputCol=counts, numFeatures=num_buckets),
        ]
        if weighting == "tfidf":
            stages.append(IDF(inputCol=counts, outputCol=f"{field_name}_vec"))
    stages += _manufacturer_stages(manufacturer_encoding, num_buckets)
    stages.append(
        VectorAssembler(inputCols=[f"{f}_vec" for f in TEXT_FIELDS] + ["manufacturer_vec"], outputCol="assembled")
    )
    stages.append(SQLTransformer(statement="SELECT * EXCEPT (assembled), coalesce(assembled) AS features FROM __THIS__"))
    return Pipeline(stages=stages)


def _manufacturer_stages(encoding: str, num_buckets: int) -> list:
    if encoding == "hashed":
        return [
            SQLTransformer(statement="SELECT *, array(manufacturer) AS manufacturer_value FROM __THIS__"),
            HashingTF(inputCol="manufacturer_value", outputCol="manufacturer_vec", numFeatures=num_buckets),
        ]
    if encoding not in ("one_hot", "index"):
        raise ValueError(f"unknown manufacturer encoding {encoding!r}")
    # Category values become attribute names in the vector metadata, which
    # may not be empty; a fixed prefix keeps every value (even "") distinct
    # and non-empty without changing the frequency order.
    named = SQLTransformer(statement="SELECT *, concat('m:', manufacturer) AS manufacturer_key FROM __THIS__")
    index = StringIndexer(inputCol="manufacturer_key", handleInvalid="keep", stringOrderType="frequencyDesc")
    if encoding == "index":
        return [named, index.setOutputCol("manufacturer_vec")]
    one_hot = OneHotEncoder(inputCols=["manufacturer_idx"], outputCols=["manufacturer_vec"], dropLast=True)
    return [named, index.setOutputCol("manufacturer_idx"), one_hot]


def write_features(featurised: DataFrame, path: str) -> DataFrame:
    """Write feature rows and read them back, without names for the vector's slots.

    The assembler names each of the 2 * 262144 + m slots in the column's
    metadata: megabytes that every plan, task and file would carry along.
    """
    return materialize(featurised.withMetadata("features", {}), path)


def attach_labels(rows: DataFrame, label_map: DataFrame) -> DataFrame:
    """Add the ``label`` number of each row's group (null if not a class).

    The label map has one row per class, so it is broadcast.
    """
    return rows.join(F.broadcast(label_map.select("product_group", "label")), "product_group", "left")


def decode(pred: DataFrame, label_map: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Predicted label number to group name, plus the largest probability."""
    names = label_map.select(F.col("label").alias("prediction"), F.col("product_group").alias("predicted_group"))
    return pred.join(F.broadcast(names), "prediction", "left").select(
        *keep, "prediction", "predicted_group", max_probability(F.col("probability")).alias("probability")
    )


@dataclass
class TrainedModels:
    """Result of ``train_models``: paths, label map and test predictions."""

    run_dir: str
    label_map: DataFrame
    model_paths: dict[str, str]
    predictions: dict[str, DataFrame]
    metrics: DataFrame
    models: dict[str, PipelineModel] = field(default_factory=dict)
    test_rows: DataFrame | None = None

    def model_path(self, name: str) -> str:
        return self.model_paths[registry.estimator_key(name)]

    def model(self, name: str) -> PipelineModel:
        """The fitted pipeline; a saved one is loaded when it is first asked for."""
        key = registry.estimator_key(name)
        if key not in self.models:
            self.models[key] = load_model(self.model_paths[key])
        return self.models[key]


def open_trained(spark: SparkSession, run_dir: str, algorithms: Sequence[str] = ("lr", "nb")) -> TrainedModels:
    """What an earlier ``train_models`` left in ``run_dir``."""
    keys = [registry.estimator_key(name) for name in algorithms]
    return TrainedModels(
        run_dir=run_dir,
        label_map=spark.read.parquet(f"{run_dir}/label_map"),
        model_paths={key: f"{run_dir}/models/{key}" for key in keys},
        predictions={key: spark.read.parquet(f"{run_dir}/predictions/{key}") for key in keys},
        metrics=spark.read.parquet(f"{run_dir}/metrics"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing an earlier save at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_models(
    spark: SparkSession,
    current: DataFrame,
    stop_words: Sequence[str],
    run_dir: str,
    algorithms: Sequence[str] = ("lr", "nb"),
    **features: str | int,
) -> TrainedModels:
    """Prepare, featurise once, then fit, save, score and evaluate each model.

    ``features`` are options of ``feature_pipeline``.
    ``current`` holds current products.  Rows without a label are written to
    ``<run_dir>/quarantine``; the label map to ``<run_dir>/label_map``; the
    metrics to ``<run_dir>/metrics``; models to ``<run_dir>/models/<name>``.
    """
    # The feed is deduplicated once; every later pass reads the written rows.
    prepared = materialize(fill_defaults(current), f"{run_dir}/prepared")
    prepared.filter(F.col("product_group").isNull()).withColumn("reason", F.lit("missing_label")).write.parquet(
        f"{run_dir}/quarantine"
    )
    labelled = split_products(prepared)
    train = labelled.filter(F.col("split") == "train")
    labels = materialize(label_index(train), f"{run_dir}/label_index")
    label_map = labels.select("product_group", "label")
    label_map.write.parquet(f"{run_dir}/label_map")
    features_model = feature_pipeline(stop_words, **features).fit(train)
    groups = [r.product_group for r in label_map.orderBy("label").collect()]
    names = IndexToString(inputCol="prediction", outputCol="group_name", labels=groups)
    featurised = features_model.transform(attach_labels(labelled, label_map)).select(
        "id", "product_group", "split", "label", "features"
    )
    # Written once and read by every fit and every scoring pass.
    featurised = write_features(featurised, f"{run_dir}/features")
    train_features = featurised.filter(F.col("split") == "train").coalesce(registry.FIT_PARTITIONS)
    test_features = featurised.filter(F.col("split") == "test")
    n_train = int(labels.agg(F.sum("n")).first()[0] or 0)
    paths, predictions, metrics, models = {}, {}, [], {}
    for name in algorithms:
        key = registry.estimator_key(name)
        fitted = registry.build(key).fit(train_features)
        full = PipelineModel(stages=[*features_model.stages, fitted, names])
        paths[key] = f"{run_dir}/models/{key}"
        save_model(full, paths[key])
        models[key] = full
        scored = decode(fitted.transform(test_features), label_map, ["id", "product_group"])
        scored = scored.select("id", "product_group", "predicted_group", "probability", "prediction")
        predictions[key] = materialize(scored, f"{run_dir}/predictions/{key}")
        metrics.append(metric_rows(predictions[key], registry.display_name(key), n_train))
    table = metrics[0]
    for extra in metrics[1:]:
        table = table.unionByName(extra)
    table = materialize(table, f"{run_dir}/metrics")
    return TrainedModels(
        run_dir=run_dir, label_map=label_map, model_paths=paths, predictions=predictions, metrics=table,
        models=models, test_rows=labelled.filter(F.col("split") == "test"),
    )


def score_rows(model: PipelineModel, rows: DataFrame, label_map: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score prepared rows with a saved pipeline: prediction, group, probability."""
    return decode(model.transform(rows), label_map, keep)


def answer_columns(scored: DataFrame, algorithm_name: str) -> DataFrame:
    """Request answer: algorithm name and the sentence shown to users."""
    return scored.withColumn("algorithm_name", F.lit(algorithm_name)).withColumn(
        "message", prediction_message(F.col("predicted_group"), F.col("probability"), F.col("algorithm_name"))
    )
