"""Jobs over scoring requests: deduplication, routing, scoring and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import requests as req
from shelfsort.operators.products import fill_defaults
from shelfsort.operators.terms import add_terms
from shelfsort.plans import registry
from shelfsort.plans.models import TrainedModels, answer_columns, score_rows
from shelfsort.plans.preparation import ProductData
from shelfsort.jobs.training import kept_models
from shelfsort.sources.tables import load_table
from shelfsort.workspace import materialize, new_run_dir

ANSWER_SCHEMA = "request_id long, algorithm_name string, predicted_group string, probability double, message string"
ANSWER_COLUMNS = ["request_id", "algorithm_name", "predicted_group", "probability", "message"]


def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.dedupe_requests(load_table(spark, base_dir, "product_requests"))


def route_requests_by_algorithm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route per request; rejected ones go to a quarantine table."""
    routed = req.route_requests(req.dedupe_requests(load_table(spark, base_dir, "product_requests")))
    routed.filter(F.col("route") == "rejected").write.parquet(f"{new_run_dir(spark, 'routing')}/rejected")
    return routed


def unseen_manufacturers_in_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    deduped = req.dedupe_requests(load_table(spark, base_dir, "product_requests"))
    return req.unseen_manufacturers(deduped, data.manufacturers)


def request_terms(spark: SparkSession, base_dir: str, stop_words: list[str]) -> DataFrame:
    """Every request once, prepared and split into terms as products are, its id as ``id``."""
    deduped = req.dedupe_requests(load_table(spark, base_dir, "product_requests"))
    prepared = fill_defaults(deduped.withColumnRenamed("request_id", "id").withColumn("product_group", F.lit(None).cast("string")))
    return add_terms(prepared, stop_words)


def out_of_vocabulary_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    with_terms = request_terms(spark, base_dir, data.words).withColumnRenamed("id", "request_id")
    vocabulary = data.idf().persist()
    return req.out_of_vocabulary(with_terms, vocabulary)


def prepared_requests(deduped: DataFrame) -> DataFrame:
    """Requests as prepared product rows (defaults filled), with their route."""
    routed = deduped.select(
        F.col("request_id").alias("id"),
        F.lit(None).cast("string").alias("product_group"),
        "main_text",
        "add_text",
        "manufacturer",
        req.route_column(F.col("algorithm")).alias("route"),
        F.col("main_text").alias("stored_main_text"),
        F.col("manufacturer").alias("stored_manufacturer"),
    )
    filled = fill_defaults(routed, keep=("route", "stored_main_text", "stored_manufacturer"))
    return filled.withColumnRenamed("id", "request_id")


def score_requests(trained: TrainedModels, deduped: DataFrame, algorithms=("lr", "nb"), keep=()) -> DataFrame:
    """Score routed requests with the trained models."""
    rows = prepared_requests(deduped)
    answers = None
    for key in map(registry.resolve, algorithms):
        part = rows.filter(F.col("route") == key)
        scored = answer_columns(
            score_rows(trained.model(key), part, trained.label_map, ["request_id", *keep]), registry.display_name(key)
        )
        answers = scored if answers is None else answers.unionByName(scored)
    return answers


def score_requests_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers for every routed request, written partitioned by algorithm."""
    trained, run_dir = kept_models(spark, base_dir), new_run_dir(spark, "requests_batch")
    deduped = materialize(req.dedupe_requests(load_table(spark, base_dir, "product_requests")), f"{run_dir}/requests")
    # One write for each model: a joint plan would compare the descriptions of both vectors' slots again and again.
    for key in ("lr", "nb"):
        answers = score_requests(trained, deduped, (key,)).select(*ANSWER_COLUMNS)
        answers.write.mode("append").partitionBy("algorithm_name").parquet(f"{run_dir}/answers")
    req.route_requests(deduped).filter(F.col("route") == "rejected").write.parquet(f"{run_dir}/rejected")
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{run_dir}/answers")


def predict_single_request(spark: SparkSession, base_dir: str, request_id: int | None = None) -> DataFrame:
    """One request's answer; by default the smallest routed request id."""
    deduped = req.dedupe_requests(load_table(spark, base_dir, "product_requests"))
    routed = deduped.withColumn("route", req.route_column(F.col("algorithm")))
    if request_id is None:
        request_id = routed.filter(F.col("route") != "rejected").agg(F.min("request_id")).first()[0]
    one = routed.filter(F.col("request_id") == F.lit(request_id))
    route = one.select("route").first()
    if route is None:
        raise ValueError(f"no request {request_id}")
    if route.route == "rejected":
        raise ValueError(f"request {request_id} names an unknown algorithm")
    trained = kept_models(spark, base_dir)
    return score_requests(trained, one.drop("route"), (route.route,)).select(*ANSWER_COLUMNS)


def low_confidence_predictions(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Naive Bayes answers below ``threshold``, with what a reviewer needs."""
    trained = kept_models(spark, base_dir)
    deduped = req.dedupe_requests(load_table(spark, base_dir, "product_requests"))
    answers = score_requests(trained, deduped, ("nb",), keep=("stored_manufacturer", "stored_main_text"))
    return answers.filter(F.col("probability") < threshold).select(
        "request_id", "predicted_group", "probability",
        F.col("stored_manufacturer").alias("manufacturer"), F.col("stored_main_text").alias("main_text"),
    )
