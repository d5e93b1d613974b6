"""Feature options and registered estimators, on small product feeds made up for these tests."""

from __future__ import annotations

from math import log

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsort.functions.vectors import sparse_parts
from shelfsort.operators.requests import route_column
from shelfsort.plans.models import feature_pipeline, load_model, train_models
from shelfsort.plans.registry import SlotPicker, used_slots
from shelfsort.schema import PRODUCT_COLUMNS

COLUMNS = "id long, product_group string, main_text string, add_text string, manufacturer string"


def _values(spark, rows, **options):
    """The values of each row's used slots, those of the text fields and those of the manufacturer."""
    frame = spark.createDataFrame(rows, COLUMNS)
    found = feature_pipeline(["the"], num_buckets=4096, **options).fit(frame).transform(frame)
    parts = found.select("id", sparse_parts(F.col("features")).alias("f")).orderBy("id").collect()
    return [
        (
            sorted(v for k, v in zip(r["f"]["indices"], r["f"]["values"]) if k < 8192),
            [(k - 8192, v) for k, v in zip(r["f"]["indices"], r["f"]["values"]) if k >= 8192],
        )
        for r in parts
    ]


def test_terms_are_weighted_by_document_frequency(spark):
    rows = [(1, "A", "red tent tent", "", "x"), (2, "A", "red the", "", "x"), (3, "B", "blue", "", "y")]
    red, rare = log(4 / 3), log(4 / 2)
    weighted = [texts for texts, _ in _values(spark, rows, weighting="tfidf")]
    assert weighted == [pytest.approx(v) for v in ([red, 2 * rare], [red], [rare])]
    assert [texts for texts, _ in _values(spark, rows)] == [[1, 2], [1], [1]]


def test_hashed_manufacturers_take_one_slot_each(spark):
    rows = [(1, "A", "a", "", "x"), (2, "A", "a", "", "x"), (3, "B", "b", "", "X "), (4, "B", "b", "", "")]
    slots = [manufacturer for _, manufacturer in _values(spark, rows, manufacturer_encoding="hashed")]
    assert all(len(s) == 1 and s[0][1] == 1 for s in slots)
    assert slots[0] == slots[1] and len({s[0][0] for s in slots}) == 3


def test_unknown_options_are_refused():
    for option in ({"weighting": "bm25"}, {"manufacturer_encoding": "embedding"}):
        with pytest.raises(ValueError):
            feature_pipeline([], **option)


@pytest.fixture(scope="module")
def products(spark):
    words = {"TENTS": "zelt plane hering", "HOSES": "schlauch wasser garten", "LAMPS": "lampe licht birne"}
    rows = []
    for k in range(300):
        group = list(words)[k % 7 % 3]
        own = words[group].split()
        rows.append((k, group, f"{own[k % 3]} {own[(k + 1) % 3]} neu {k % 11}", None if k % 5 else "set", f"m{k % 13}"))
    rows.append((1000, None, "zelt", None, None))
    return spark.createDataFrame(rows, COLUMNS).select(*PRODUCT_COLUMNS)


@pytest.mark.parametrize("name, options", [("svm", {}), ("mlp", {}), ("nb", {"weighting": "tfidf", "manufacturer_encoding": "hashed"})])
def test_estimator_trains_saves_and_answers(spark, products, tmp_path, name, options):
    trained = train_models(spark, products, [], str(tmp_path), (name,), num_buckets=256, **options)
    metrics = {r["metric"]: r["value"] for r in trained.metrics.collect()}
    assert metrics["accuracy"] > 0.9 and metrics["train_rows"] + metrics["test_rows"] == 300

    answers = load_model(trained.model_path(name)).transform(trained.test_rows)
    rows = answers.select("id", "group_name", vector_to_array("probability").alias("p")).collect()
    assert all(len(r["p"]) == 3 and sum(r["p"]) == pytest.approx(1) and min(r["p"]) >= 0 for r in rows)
    joined = {r["id"]: (r["predicted_group"], r["probability"]) for r in trained.predictions[name].collect()}
    # The reloaded model alone names the same groups as the label map does.
    assert {r["id"]: (r["group_name"], max(r["p"])) for r in rows} == joined


def test_only_the_two_serving_models_answer_requests(spark):
    names = spark.createDataFrame([("1",), (" LR ",), ("nb",), ("svm",), ("mlp",), ("3",), (None,)], "a string")
    assert [r[0] for r in names.select(route_column(F.col("a"))).collect()] == ["lr", "lr", "nb"] + 4 * ["rejected"]


def test_used_slots_are_taken_from_long_vectors(spark, tmp_path):
    size, schema = 500_000, StructType().add("id", "long").add("features", VectorUDT())
    rows = [(1, Vectors.sparse(size, {7: 2.0, 400_000: 1.0})), (2, Vectors.sparse(size, {9: 3.0})), (3, Vectors.sparse(size, {}))]
    used_slots(spark.createDataFrame(rows, schema)).save(f"{tmp_path}/picker")
    picker = SlotPicker.load(f"{tmp_path}/picker")
    others = [(4, Vectors.sparse(size, {8: 5.0, 9: 1.0, 499_999: 6.0})), (5, Vectors.dense([0.0] * 9 + [4.0]))]
    taken = picker.transform(spark.createDataFrame(rows + others, schema)).orderBy("id").collect()
    assert [list(r["used_features"].toArray()) for r in taken] == [[2, 0, 1], [0, 3, 0], [0, 0, 0], [0, 1, 0], [0, 4, 0]]
