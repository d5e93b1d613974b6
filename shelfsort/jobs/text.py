"""Jobs over the text fields: tokens, terms, counts, weights and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators import encode, terms
from shelfsort.plans.preparation import ProductData


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = ProductData.load(spark, base_dir).prepared
    return terms.add_tokens(prepared).select("id", "main_tokens", "add_tokens")


def remove_stop_words(spark: SparkSession, base_dir: str, language: str = "english") -> DataFrame:
    data = ProductData.load(spark, base_dir, language=language)
    return data.with_terms(data.prepared).select("id", "main_terms", "add_terms")


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    return terms.term_frequency(data.with_terms(data.prepared))


def hashed_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    return terms.hashed_term_frequency(data.with_terms(data.prepared))


def document_frequency_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductData.load(spark, base_dir).idf()


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    idf = data.idf().persist()
    tf = terms.term_frequency(data.with_terms(data.prepared))
    return terms.tfidf_weights(tf, idf, data.n_train)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of [main buckets | add buckets | one-hot manufacturer]."""
    data = ProductData.load(spark, base_dir)
    hashed = terms.hashed_term_frequency(data.with_terms(data.prepared))
    positions = encode.one_hot_positions(data.prepared, data.manufacturers, data.m)
    return encode.assemble_long(hashed, positions, data.m)


def training_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return terms.training_vocabulary(ProductData.load(spark, base_dir).train_tf())


def top_terms_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return terms.top_terms_per_group(ProductData.load(spark, base_dir).train_tf())


__all__ = [
    "tokenize_text",
    "remove_stop_words",
    "term_frequency",
    "hashed_term_frequency",
    "document_frequency_idf",
    "tfidf_weights",
    "assemble_features",
    "training_vocabulary",
    "top_terms_per_group",
]
