"""Bucket boundaries against all choices, and batches against the token budget."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shelfsort.llm import length_buckets
from shelfsort.llm.length_buckets import _TOKEN, best_boundaries, pack_by_length


def padding(lengths, counts, bounds) -> int:
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in zip(lengths, counts))


def test_boundaries_have_the_least_padding():
    random = np.random.default_rng(1)
    for buckets in (1, 2, 3, 12):
        lengths = np.sort(random.choice(200, 9, replace=False))
        counts = random.integers(1, 50, 9)
        every = (c + (lengths[-1],) for k in range(min(buckets, 9)) for c in combinations(lengths[:-1], k))
        found = best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets
        assert padding(lengths, counts, found) == min(padding(lengths, counts, c) for c in every)


def test_every_token_is_packed_once_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "SLICE_ROWS", 7)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("").alias("text"), (F.col("id") * 37 % 900).alias("tokens"))
    rows = pack_by_length(docs, tokens=F.col("tokens"), max_tokens=256, buckets=4, batch_tokens=2048).toPandas()
    assert rows.groupby("doc_id")["n_tokens"].sum().to_dict() == {k: k * 37 % 900 for k in range(200)}
    assert (rows["start"] == rows["piece"] * 256).all() and (rows["n_tokens"] <= rows["bucket"]).all()
    for bucket, own in rows.groupby("bucket"):
        sizes = own.groupby("batch").size().sort_index()
        assert list(sizes.index) == list(range(len(sizes)))
        assert set(sizes[:-1]) <= {2048 // bucket} and sizes.iloc[-1] <= 2048 // bucket


def test_odd_rows(odd_docs, no_docs):
    rows = pack_by_length(odd_docs).toPandas()
    assert len(rows[rows["piece"] == 0]) == 11
    assert rows[rows["doc_id"].isin([3, 4, 5])]["n_tokens"].sum() == 0
    assert pack_by_length(no_docs).count() == 0


def test_sequences_carry_the_text_whole(spark, odd_docs):
    rows = pack_by_length(odd_docs, max_tokens=16, with_text=True).toPandas()
    texts = {}
    for (_, doc), own in rows.drop_duplicates(["doc_id", "piece"]).assign(key=lambda r: r["doc_id"].fillna(-1)).groupby(["key", "key"]):
        texts[doc] = "".join(own.sort_values("piece")["text"])
    assert texts == {-1 if r["doc_id"] is None else r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert all(len(_TOKEN.findall(text)) == n for text, n in zip(rows["text"], rows["n_tokens"]))


def test_null_counts_are_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, 5)], "doc_id long, tokens long")
    rows = pack_by_length(docs.withColumn("text", F.lit("")), tokens=F.col("tokens")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [0, 5]
