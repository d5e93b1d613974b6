"""Jobs that question Naive Bayes: doubtful labels, honest probabilities, reasons for answers."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.split import md5_bucket
from shelfsort.functions.vectors import max_probability
from shelfsort.jobs.requests import request_terms
from shelfsort.jobs.training import kept_models
from shelfsort.operators.bayes import FEATURE_KEY, classes_from_index, decide, fit_term_naive_bayes, term_features
from shelfsort.operators.encode import label_index
from shelfsort.operators.joins import lookup_join
from shelfsort.plans.preparation import ProductData
from shelfsort.plans.term_bayes import run_term_bayes
from shelfsort.workspace import materialize, new_run_dir


def fold_of(key: Column, folds: int) -> Column:
    """One of ``folds`` parts for a product, independent of whether it trains or tests."""
    return F.floor(md5_bucket(key, 10 * folds) / 10).cast("int")


def find_mislabelled_products(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Labelled products whose group a model that never saw them contradicts.

    ``log_odds`` tells by how much; it is null if the given group occurs nowhere
    else.  Each product is scored by the model of the other folds.
    """
    data, run_dir = ProductData.load(spark, base_dir), new_run_dir(spark, "mislabelled")
    labelled = materialize(data.labelled.withColumn("fold", fold_of(F.col("id"), folds)), f"{run_dir}/labelled")
    features = materialize(term_features(data.with_terms(labelled), keep=("product_group", "fold")), f"{run_dir}/features")
    doubtful = []
    for fold in range(folds):
        classes = classes_from_index(label_index(labelled.filter(F.col("fold") != fold)))
        if not classes:
            continue
        model = fit_term_naive_bayes(features.filter(F.col("fold") != fold).drop("fold"), classes)
        scores = model.raw_scores(features.filter(F.col("fold") == fold))
        own = F.coalesce(*(F.when(F.col("product_group") == c.group, F.col(f"raw_{c.label}")) for c in classes), F.lit(None))
        best = F.greatest(*(F.col(f"raw_{c.label}") for c in classes), F.lit(float("-inf")))
        found = scores.select("id", "product_group", decide(classes)[1], (best - own).alias("log_odds"))
        doubtful.append(materialize(found.filter("predicted_group <> product_group"), f"{run_dir}/{fold}"))
    empty = spark.createDataFrame([], "id long, product_group string, predicted_group string, log_odds double")
    return reduce(DataFrame.unionByName, doubtful, empty)


def fit_calibration(answers: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``score`` that is nearest to ``right`` (1 or 0) in squares.

    Answers are summed up by score first: scores have six decimals, so there are at most a million.
    """
    by_score = answers.groupBy("score").agg(F.avg("right").alias("right"), F.count("*").cast("double").alias("answers"))
    return IsotonicRegression(
        featuresCol="score", labelCol="right", weightCol="answers", predictionCol="calibrated"
    ).fit(by_score)


def calibrate_naive_bayes(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Test answers of the kept Naive Bayes model with probabilities that match how often it is right.

    The calibration is learned from training rows, each scored by a model fitted
    without it, and saved in the run's folder.
    """
    kept, run_dir = kept_models(spark, base_dir), new_run_dir(spark, "calibration")
    train = spark.read.parquet(f"{kept.run_dir}/features").filter("split = 'train'").withColumn("fold", fold_of(F.col("id"), folds))
    answers = []
    for fold in range(folds):
        model = NaiveBayes(smoothing=1.0).fit(train.filter(F.col("fold") != fold))
        answers.append(
            model.transform(train.filter(F.col("fold") == fold)).select(
                F.round(max_probability(F.col("probability")), 6).alias("score"), (F.col("prediction") == F.col("label")).cast("double").alias("right")
            )
        )
    calibration = fit_calibration(materialize(reduce(DataFrame.unionAll, answers), f"{run_dir}/answers"))
    calibration.save(f"{run_dir}/model")
    scored = kept.predictions["nb"].withColumn("score", F.round("probability", 6))
    return calibration.transform(scored).select("id", "product_group", "predicted_group", "probability", "calibrated")


def explain_request_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each known term and manufacturer of a request adds to its answer over the runner-up.

    Weights and the two groups' priors add up to the distance between their scores.
    """
    data = ProductData.load(spark, base_dir)
    model = run_term_bayes(data.labelled, data.words).model
    features = term_features(request_terms(spark, base_dir, data.words), keep=())
    known = lookup_join(features, model.log_probs, FEATURE_KEY, "inner", table_rows=model.vocabulary_size)
    log_probs = F.array(*(F.col(f"lp_{c.label}") for c in model.classes))
    field = F.when(F.col("kind") == "manufacturer", F.lit("manufacturer")).otherwise(F.col("field"))
    # A request's own features are few; they are gathered with its scores in one shuffle.
    requests = known.groupBy("id").agg(
        F.collect_list(F.struct(field.alias("field"), "value", "x", log_probs.alias("log_probs"))).alias("features"),
        F.array(*(F.lit(p) + F.sum(F.col("x") * F.col(f"lp_{c.label}")) for c, p in zip(model.classes, model.priors))).alias("raw"),
    )
    ranked = F.array_sort(F.transform("raw", lambda raw, k: F.named_struct(F.lit("below"), -raw, F.lit("k"), k)))
    groups = F.array(*(F.lit(c.group) for c in model.classes))
    return (
        requests.filter(F.size("raw") > 1)
        .select("id", ranked[0]["k"].alias("first"), F.get(ranked, F.lit(1))["k"].alias("second"), F.explode("features").alias("f"))
        .select(
            F.col("id").alias("request_id"),
            F.get(groups, F.col("first")).alias("predicted_group"),
            F.get(groups, F.col("second")).alias("runner_up"),
            "f.field",
            "f.value",
            F.col("f.x").cast("long").alias("occurrences"),
            (F.col("f.x") * (F.get("f.log_probs", F.col("first")) - F.get("f.log_probs", F.col("second")))).alias("weight"),
        )
    )
