"""Jobs of this package: each applies one operator to a table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfsort.llm import (
    collocations,
    decontaminate,
    language_mixture,
    length_buckets,
    repeated_passages,
    secrets,
    shards,
    simhash,
    site_quality,
    url_rules,
    vector_graph,
    warc_records,
)
from shelfsort.sources.tables import load_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = load_table(spark, folder, "documents")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_mixture.fit_languages(docs.where("not held_out"), "text", "lang")
    found = language_mixture.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), "language.shares"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, given its text, its source and the source's part in its language."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = site_quality.fit_quality(docs, load_table(spark, folder, "labels"))
    return site_quality.score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = load_table(spark, folder, "documents").select("doc_id", secrets.secrets_column("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    fixed = F.filter("found", lambda f: f["kind"] != "guess")
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.KINDS),
        F.sha2(places(fixed), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda f: f["guesses"])).alias("max_guesses_log10"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, load_table(spark, folder, "benchmark"))
    passages = F.col("contamination")["passages"]
    items = F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["item"])))
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        decontaminate.words_hit(passages).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("contamination")).alias("contaminated"),
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into sequences and batched by length with the least padding."""
    return length_buckets.pack_by_length(load_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of at most 64 MiB of text for each document."""
    return shards.assign_shards(load_table(spark, folder, "documents"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """A metadata and a plain-text record for each archived page."""
    return warc_records.derive_records(load_table(spark, folder, "pages"))


#: Which sites to crawl: a domain's English pages may be barred while a host below it is let in.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules let each page in, and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = load_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(load_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each embedding belongs to."""
    return vector_graph.near_duplicate_vectors(load_table(spark, folder, "embeddings"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the words that stay."""
    found = repeated_passages.remove_repeats(load_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language."""
    return collocations.mine_collocations(load_table(spark, folder, "documents"))
