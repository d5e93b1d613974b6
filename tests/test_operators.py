"""Operators on small inline frames; the rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfsort.functions.split import split_of
from shelfsort.functions.text import normalise_label, tokenize
from shelfsort.operators import encode, products, terms
from shelfsort.operators.bayes import ClassInfo, fit_term_naive_bayes
from shelfsort.operators.ranking import rank_rows
from shelfsort.operators.requests import dedupe_requests, route_requests
from shelfsort.plans import registry
from shelfsort.schema import FEED_SCHEMA

T0 = datetime(2026, 1, 1)
T1 = datetime(2026, 1, 2)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_current_version_is_last_in_version_order_with_nulls_first(spark):
    rows = [
        (1, "A", "x", None, "m", None, T0, "f1"),
        (1, "B", "x", None, "m", T0, T0, "f1"),
        (1, "B", "x", None, "m", T0, T0, "f1"),  # delivered twice
        (2, "C", "y", "", None, T1, T1, "f2"),
        (2, "D", "y", "", None, T1, T1, "f2"),  # same version time: text order decides
    ]
    cur = {r.id: r for r in products.current_products(feed(spark, rows)).collect()}
    assert cur[1].product_group == "B" and cur[1].version_count == 2
    assert cur[2].product_group == "D" and cur[2].version_count == 2


def test_history_numbers_versions_and_marks_one_current(spark):
    rows = [(1, "A", "x", None, "m", T1, T1, "f2"), (1, "B", "x", None, "m", T0, T0, "f1")]
    hist = products.version_history(feed(spark, rows)).orderBy("version_no").collect()
    assert [h.product_group for h in hist] == ["B", "A"]
    assert [h.is_current for h in hist] == [False, True]
    assert hist[0].valid_to == T1 and hist[1].valid_to is None


def test_fill_defaults_and_label_normalising(spark):
    rows = [(1, " garden hoses ", None, None, None, T0, T0, "f"), (2, "   ", "", "  ", "x", T0, T0, "f")]
    got = {r.id: r for r in products.fill_defaults(feed(spark, rows)).collect()}
    assert got[1].product_group == "GARDEN HOSES"
    assert (got[1].main_text, got[1].add_text, got[1].manufacturer) == ("NO_TEXT", "", "NO_Manufacturer")
    assert got[2].product_group is None and got[2].main_text == "" and got[2].add_text == "  "


def test_tokenize_keeps_punctuation_and_drops_empty_pieces(spark):
    df = spark.createDataFrame([("Red  BIKE 3.0 a+++ GRÜN the\t>> /",), ("   ",), ("",)], "t string")
    got = [r.tok for r in df.select(tokenize(F.col("t")).alias("tok")).collect()]
    assert got == [["red", "bike", "3.0", "a+++", "grün", "the", ">>", "/"], [], []]


def test_stop_words_and_in_row_term_counts(spark):
    df = spark.createDataFrame([(1, "the bike THE bike usb", "")], "id long, main_text string, add_text string")
    with_terms = terms.add_terms(df, ["the"])
    tf = {(r.field, r.term): r.tf for r in terms.term_frequency(with_terms).collect()}
    assert tf == {("main", "bike"): 2, ("main", "usb"): 1}


def test_hashed_buckets_match_spark_ml_hashing(spark):
    df = spark.createDataFrame([(1, ["bike", "usb", "bicycle", "grün", "bike"], [])], "id long, main_terms array<string>, add_terms array<string>")
    got = {r.bucket: r.tf for r in terms.hashed_term_frequency(df).collect()}
    assert got == {21688: 2, 138893: 1, 32697: 1, 230669: 1}


def test_label_index_orders_by_count_then_code_point(spark):
    df = spark.createDataFrame([(g,) for g in ["z", "b", "b", "a", "Z"]], "product_group string")
    got = [r.product_group for r in encode.label_index(df).orderBy("label").collect()]
    assert got == ["b", "Z", "a", "z"]


def test_rank_rows_numbers_across_partitions(spark):
    df = spark.range(1000).select(F.col("id").alias("v"), (F.col("id") % 7).alias("n")).repartition(5)
    ranked = rank_rows(df, [F.col("n").desc(), F.col("v").asc()], "idx").collect()
    by_idx = sorted(ranked, key=lambda r: r.idx)
    assert [r.idx for r in by_idx] == list(range(1000))
    assert [(r.n, r.v) for r in by_idx] == sorted(((r.n, r.v) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000)
    a = {r.id: r.s for r in df.select("id", split_of(F.col("id")).alias("s")).collect()}
    b = {r.id: r.s for r in df.repartition(7).select("id", split_of(F.col("id")).alias("s")).collect()}
    assert a == b and 0.6 < sum(v == "train" for v in a.values()) / 2000 < 0.8


def test_term_naive_bayes_ties_go_to_the_smaller_label(spark):
    train = spark.createDataFrame(
        [(1, "A", "term", "main", "x", 1.0), (2, "B", "term", "main", "x", 1.0)],
        "id long, product_group string, kind string, field string, value string, x double",
    )
    classes = [ClassInfo(0, "A", 1), ClassInfo(1, "B", 1)]
    model = fit_term_naive_bayes(train, classes)
    test = spark.createDataFrame([(9, "A", "term", "main", "x", 1.0)], train.schema)
    row = model.score(test).first()
    assert row.predicted_group == "A" and row.prediction == 0.0
    assert row.probability == pytest.approx(0.5)


def test_requests_keep_the_earliest_receipt_and_route_names(spark):
    rows = [
        (7, T0, T1, " LR ", "t", None, "m"),
        (7, T0, T0, " LR ", "t", None, "m"),
        (8, T0, T0, "svm", "t", None, "m"),
        (9, T0, T0, None, "t", None, "m"),
        (10, T0, T0, "2", "t", None, "m"),
    ]
    df = spark.createDataFrame(
        rows, "request_id long, sent_at timestamp_ntz, received_at timestamp_ntz, algorithm string, "
              "main_text string, add_text string, manufacturer string")
    deduped = dedupe_requests(df)
    first = {r.request_id: r for r in deduped.collect()}
    assert first[7].received_at == T0 and first[7].receipts == 2
    routes = {r.request_id: r.route for r in route_requests(deduped).collect()}
    assert routes == {7: "lr", 8: "rejected", 9: "rejected", 10: "nb"}


def test_unknown_algorithm_name_is_an_error():
    with pytest.raises(ValueError):
        registry.resolve("svm")
    assert registry.resolve(" 1 ") == "lr" and registry.resolve("NB") == "nb"


def test_normalise_label_empty_becomes_null(spark):
    df = spark.createDataFrame([(" tents ",), ("",), (None,)], "g string")
    assert [r.n for r in df.select(normalise_label(F.col("g")).alias("n")).collect()] == ["TENTS", None, None]


def test_approximate_manufacturers_are_close(spark, data_root):
    from shelfsort.functions.text import normalise_label
    from shelfsort.operators.products import approx_distinct_manufacturers

    for folder in ("sf0.01", "sf0.1"):
        feed = spark.read.parquet(str(data_root / folder / "products.parquet"))
        exact = feed.groupBy(normalise_label(F.col("product_group")).alias("g")).agg(F.count_distinct("manufacturer").alias("n"))
        want = {r["g"]: r["n"] for r in exact.collect()}
        for row in approx_distinct_manufacturers(feed).collect():
            n = want[row["product_group"]]
            assert abs(row["approx_manufacturers"] - n) <= (n * 0.05 if n >= 1000 else 2)
