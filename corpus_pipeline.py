"""From raw documents to training batches, one written stage after another.

``STAGES`` lists the stages in order.  A stage takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the stage before it kept and ``sf_dir`` the data folder,
and returns a DataFrame; all but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfsort.llm import decontaminate, language_mixture, length_buckets, secrets, simhash
from shelfsort.sources.tables import load_table
from shelfsort.workspace import materialize, new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language; fill in missing labels."""
    model = language_mixture.fit_languages(docs, "text", "lang")
    found = language_mixture.identify_languages(docs, model, output="_language")
    kept = found.where(F.col("_language.lang") != language_mixture.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = decontaminate.find_passages(docs, load_table(spark, sf_dir, "benchmark"), output="_contamination")
    return found.where(~decontaminate.is_contaminated(F.col("_contamination"))).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts and bring their lengths up to date."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into sequences and batch them by length; each sequence comes with its text."""
    return length_buckets.pack_by_length(docs, with_text=True)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{step}")
    return docs
