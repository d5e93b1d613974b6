"""Tokens, terms and term statistics of the two text fields.

Every product has two token lists (main and add); the same word in both is
two different features.  Counting inside a row uses higher-order functions,
so the long tables below come from ``explode`` without a shuffle; only the
statistics over many rows (document frequency, vocabulary, top terms) are
grouped, with partial aggregation before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions.text import TOKEN_SEPARATORS, remove_words, tokenize, with_term_counts
from shelfsort.functions.vectors import sparse_parts
from shelfsort.operators.joins import lookup_join
from shelfsort.operators.ranking import rank_rows
from shelfsort.schema import NUM_BUCKETS, TEXT_FIELDS

DEFAULT_LANGUAGE = "english"


def stop_words_for(stop_words: DataFrame, languages: str | Sequence[str] | None) -> list[str]:
    """Lower-case stop words of one or more languages (a small, fixed list)."""
    if languages is None:
        return []
    if isinstance(languages, str):
        languages = [languages]
    rows = (
        stop_words.filter(F.col("language").isin(list(languages)))
        .select(F.lower("word").alias("w"))
        .distinct()
        .collect()
    )
    return sorted(r.w for r in rows)


def add_tokens(df: DataFrame) -> DataFrame:
    """Add ``main_tokens`` and ``add_tokens`` to prepared rows."""
    return df.withColumns(
        {f"{field}_tokens": tokenize(F.col(col)) for field, col in TEXT_FIELDS.items()}
    )


def add_terms(df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add ``main_terms`` and ``add_terms``: tokens without the stop words."""
    return df.withColumns(
        {
            f"{field}_terms": remove_words(tokenize(F.col(col)), words)
            for field, col in TEXT_FIELDS.items()
        }
    )


def _tagged(field: str, term_key: str, value_key: str, term_name: str):
    # Each array entry becomes struct(field, term, tf); the field name is a
    # constant captured per text field.
    return lambda e: F.struct(
        F.lit(field).alias("field"), e[term_key].alias(term_name), e[value_key].cast("long").alias("tf")
    )


def _unpack(df: DataFrame) -> DataFrame:
    """One row per entry of ``_entries``; rows with no entries vanish.

    ``inline_outer`` plus a null filter instead of ``inline``: for ``inline``
    the optimizer infers a ``size(_entries) > 0`` filter and pushes it below
    the projections, where it would rebuild the whole entry array once more.
    """
    keep = [c for c in df.columns if c != "_entries"]
    return df.select(*keep, F.inline_outer("_entries")).filter(F.col("field").isNotNull())


def term_frequency(with_terms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(id, *keep, field, term, tf)`` of the term lists."""
    counted = with_terms
    for field in TEXT_FIELDS:
        counted = with_term_counts(counted, f"{field}_terms", f"_{field}_counts")
    entries = F.concat(
        *[F.transform(F.col(f"_{field}_counts"), _tagged(field, "term", "tf", "term")) for field in TEXT_FIELDS]
    )
    return _unpack(counted.select("id", *keep, entries.alias("_entries")))


def term_occurrences(prepared: DataFrame, words: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(id, *keep, field, term)``: a row for each time a term stands in a text.

    Sums over these rows equal sums over counted terms, and nothing is sorted to count them.
    """
    parts = []
    for field, column in TEXT_FIELDS.items():
        pieces = prepared.select(
            "id", *keep, F.lit(field).alias("field"), F.explode_outer(F.split(F.lower(column), TOKEN_SEPARATORS)).alias("term")
        ).filter(F.length("term") > 0)
        parts.append(pieces.filter(~F.lower("term").isin(sorted({w.lower() for w in words}))) if words else pieces)
    return reduce(DataFrame.unionAll, parts)


def hashed_term_frequency(with_terms: DataFrame, num_buckets: int = NUM_BUCKETS, keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(id, field, bucket, tf)`` of Spark ML's ``HashingTF``.

    Uses the ML transformer itself (MurmurHash3, seed 42, on UTF-8 bytes), so
    the buckets are those of the trained pipelines; colliding terms of one
    field share a bucket and their counts add up.
    """
    hashed = with_terms
    for field in TEXT_FIELDS:
        hashed = HashingTF(
            numFeatures=num_buckets, inputCol=f"{field}_terms", outputCol=f"_{field}_vec"
        ).transform(hashed)
        hashed = hashed.withColumn(f"_{field}_parts", sparse_parts(F.col(f"_{field}_vec")))
    entries = F.concat(
        *[
            F.transform(
                F.arrays_zip(F.col(f"_{field}_parts.indices").alias("i"), F.col(f"_{field}_parts.values").alias("v")),
                _tagged(field, "i", "v", "bucket"),
            )
            for field in TEXT_FIELDS
        ]
    )
    return _unpack(hashed.select("id", *keep, entries.alias("_entries")))


def document_frequency(train_tf: DataFrame, n_train: int) -> DataFrame:
    """``(field, term, df, idf)`` over training rows: idf = ln((N+1)/(df+1))."""
    return train_tf.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df")).select(
        "field",
        "term",
        "df",
        F.log((F.lit(n_train) + 1.0) / (F.col("df") + 1.0)).alias("idf"),
    )


def tfidf_weights(tf: DataFrame, idf: DataFrame, n_train: int) -> DataFrame:
    """Term counts times idf; terms unseen in training get ln(N + 1)."""
    weighted = lookup_join(tf, idf.select("field", "term", "idf"), ["field", "term"], "left")
    unseen = math.log(n_train + 1.0)
    return weighted.select(
        "id",
        "field",
        "term",
        "tf",
        (F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen))).alias("tfidf"),
    )


def training_vocabulary(train_tf: DataFrame) -> DataFrame:
    """Training terms numbered by occurrences desc, field, term (code point)."""
    stats = train_tf.groupBy("field", "term").agg(
        F.sum("tf").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )
    ranked = rank_rows(
        stats,
        [F.col("occurrences").desc(), F.col("field").asc(), F.col("term").asc()],
        "idx",
    )
    return ranked.select("field", "term", "occurrences", "documents", F.col("idx").cast("int").alias("idx"))


def top_terms_per_group(train_tf: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` terms of each (product_group, field) by occurrences.

    The window runs over the aggregated (group, field, term) rows, one
    partition per (group, field); it keeps only the top rows per partition.
    """
    stats = train_tf.groupBy("product_group", "field", "term").agg(
        F.sum("tf").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )
    w = Window.partitionBy("product_group", "field").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (
        stats.select("*", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= top)
        .select("product_group", "field", "rank", "term", "occurrences", "documents")
    )
