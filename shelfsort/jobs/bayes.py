"""Jobs around the term-keyed Naive Bayes classifier and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.functions.messages import prediction_message
from shelfsort.functions.text import normalise_label
from shelfsort.operators import encode, evaluate
from shelfsort.operators.bayes import classes_from_index, manufacturer_index_features
from shelfsort.operators.terms import DEFAULT_LANGUAGE, stop_words_for
from shelfsort.plans.bayes_variants import Variant, compare_variants
from shelfsort.plans.preparation import ProductData, split_products
from shelfsort.plans.term_bayes import count_features, run_term_bayes
from shelfsort.schema import DEFAULT_MAIN_TEXT, DEFAULT_MANUFACTURER, NAIVE_BAYES
from shelfsort.sources.tables import load_table
from shelfsort.workspace import materialize, new_run_dir

SPLIT_COLUMNS = ("product_group", "split")


def _run(spark: SparkSession, base_dir: str, **options):
    data = ProductData.load(spark, base_dir, language=options.pop("language", "english"))
    return run_term_bayes(data.labelled, data.words, **options)


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).predictions


def nb_model_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).model.tables()


def nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return _predictions(spark, base_dir).select("id", "product_group", "predicted_group", "prediction", "probability")


def decode_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction numbers joined to the label map (left join, map broadcast)."""
    data = ProductData.load(spark, base_dir)
    run = run_term_bayes(data.labelled, data.words)
    names = encode.label_map(data.labels).select(
        F.col("label").alias("prediction"), F.col("product_group").alias("predicted_group")
    )
    return run.predictions.select("id", "prediction").join(F.broadcast(names), "prediction", "left").select(
        "id", "prediction", "predicted_group"
    )


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.confusion(_predictions(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.accuracy(_predictions(spark, base_dir), NAIVE_BAYES)


def f1_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.f1_weighted(_predictions(spark, base_dir), NAIVE_BAYES)


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.per_class_metrics(_predictions(spark, base_dir))


def top_predictions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most confident predictions (probability desc, id asc).

    ``orderBy().limit()`` plans as a top-k: every task keeps its own best
    ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    top = _predictions(spark, base_dir).orderBy(F.col("probability").desc(), F.col("id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("probability").desc(), F.col("id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "product_group", "predicted_group", "probability")


def prediction_message_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = _predictions(spark, base_dir)
    return pred.select("id", prediction_message(F.col("predicted_group"), F.col("probability"), F.lit(NAIVE_BAYES)).alias("message"))


def publish_outcome_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register ``outcomes`` (session) and ``category_label`` (global) and query them."""
    data = ProductData.load(spark, base_dir)
    run = run_term_bayes(data.labelled, data.words)
    run.predictions.select("id", "product_group", "predicted_group", "prediction", "probability").createOrReplaceTempView("outcomes")
    encode.label_map(data.labels).createOrReplaceGlobalTempView("category_label")
    return spark.sql(
        """
        SELECT c.product_group, c.label, COALESCE(o.n, 0) AS outcomes_predicted
        FROM global_temp.category_label c
        LEFT JOIN (SELECT predicted_group, COUNT(*) AS n FROM outcomes GROUP BY predicted_group) o
          ON o.predicted_group = c.product_group
        """
    )


def nb_tfidf_weighting(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir, weighting="tfidf").predictions.select(
        "id", "product_group", "predicted_group", "probability"
    )


def compare_manufacturer_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    data, run_dir = ProductData.load(spark, base_dir), new_run_dir(spark, "manufacturer_encodings")
    index = manufacturer_index_features(data.labelled, SPLIT_COLUMNS, data.manufacturers, data.m)
    features = materialize(count_features(data.labelled, data.words, SPLIT_COLUMNS).unionByName(index), f"{run_dir}/features")
    trained, kind = F.col("trained"), F.col("kind")
    variants = [
        Variant("one_hot", data.classes, trained & (kind != "manufacturer_index")),
        Variant("index", data.classes, trained & (kind != "manufacturer")),
    ]
    compared = compare_variants(features, variants, run_dir)
    return compared.select(F.col("variant").alias("encoding"), "test_rows", "correct", "accuracy")


def fit_on_all_rows_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    data, run_dir = ProductData.load(spark, base_dir), new_run_dir(spark, "fit_on_all_rows")
    features = materialize(count_features(data.labelled, data.words, SPLIT_COLUMNS), f"{run_dir}/features")
    all_classes = classes_from_index(encode.label_index(data.labelled), counts=data.labels)
    variants = [Variant("train_only", data.classes, F.col("trained")), Variant("all_rows", all_classes, F.lit(True))]
    return compare_variants(features, variants, run_dir)


def compare_stop_word_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    data, run_dir = ProductData.load(spark, base_dir), new_run_dir(spark, "stop_word_lists")
    features = materialize(count_features(data.labelled, [], SPLIT_COLUMNS), f"{run_dir}/features")
    variants = []
    for name, language in {"english": "english", "german": "german", "both": ("english", "german"), "none": None}.items():
        words = stop_words_for(data.stop_words, language)
        removed = (F.col("kind") == "term") & F.lower("value").isin(words)
        variants.append(Variant(name, data.classes, F.col("trained") & ~removed))
    return compare_variants(features, variants, run_dir)


def documents_as_products(documents: DataFrame) -> DataFrame:
    """Product view of the documents table: language as the group."""
    return documents.select(
        F.col("doc_id").alias("id"),
        normalise_label(F.col("lang")).alias("product_group"),
        F.coalesce(F.col("text"), F.lit(DEFAULT_MAIN_TEXT)).alias("main_text"),
        F.coalesce(F.split(F.col("text"), "\n", 2).getItem(0), F.lit("")).alias("add_text"),
        F.when(F.col("source").isNull() | (F.col("source") == "src0"), F.lit(DEFAULT_MANUFACTURER))
        .otherwise(F.col("source"))
        .alias("manufacturer"),
    )


def parts_as_products(part: DataFrame) -> DataFrame:
    """Product view of the part table: part type as the group."""
    return part.select(
        F.col("p_partkey").alias("id"),
        normalise_label(F.col("p_type")).alias("product_group"),
        F.coalesce(F.col("p_name"), F.lit(DEFAULT_MAIN_TEXT)).alias("main_text"),
        F.lit("").alias("add_text"),
        F.coalesce(F.col("p_brand"), F.lit(DEFAULT_MANUFACTURER)).alias("manufacturer"),
    )


def nb_documents_language(spark: SparkSession, base_dir: str) -> DataFrame:
    words = stop_words_for(load_table(spark, base_dir, "stop_words"), DEFAULT_LANGUAGE)
    labelled = split_products(documents_as_products(load_table(spark, base_dir, "documents")))
    run = run_term_bayes(labelled, words)
    return run.predictions.select(
        F.col("id").alias("doc_id"), F.col("product_group").alias("lang"),
        F.col("predicted_group").alias("predicted_lang"), "probability",
    )


def nb_parts_type(spark: SparkSession, base_dir: str) -> DataFrame:
    words = stop_words_for(load_table(spark, base_dir, "stop_words"), DEFAULT_LANGUAGE)
    labelled = split_products(parts_as_products(load_table(spark, base_dir, "part")))
    run = run_term_bayes(labelled, words)
    return run.predictions.select(
        F.col("id").alias("p_partkey"), F.col("product_group").alias("p_type"),
        F.col("predicted_group").alias("predicted_type"), "probability",
    )
