"""Product jobs against plain Python, on a small feed made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import md5
from math import log
from types import SimpleNamespace

import pytest

from shelfsort.jobs import bayes, feed, requests, review, text
from shelfsort.schema import FEED_SCHEMA, PRODUCT_COLUMNS

T0, T1 = datetime(2026, 1, 1), datetime(2026, 1, 2)
STOP_WORDS = {"the", "and"}
ODD_ROWS = [
    (1, "TENTS", "Red  TENT the 3.0", "cat__a", "Acme", T0, T0, "f1"),
    (1, " tents ", "Blue TENT, The", "", "acme ", T1, T1, "f2"),
    (2, None, 'Quote "x"; y \\', None, None, T0, T0, "f1"),
    (2, None, 'Quote "x"; y \\', None, None, T0, T0, "f1"),
    (3, "HOSES", "  ", None, " ", T0, T0, "f1"),
    (4, "HOSES", None, "GRÜN\tß >>", "Acme", None, T0, "f1"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A data folder, its prepared products and which of them train."""
    folder = str(tmp_path_factory.mktemp("shop"))
    plain = [
        (k, "TENTS" if k % 3 else "HOSES", f"item {k % 5} and {'tent' if k % 3 else 'hose'} A+++", "shop item", f"M{k % 4}", T0, T0, "f1")
        for k in range(5, 45)
    ]
    spark.createDataFrame(ODD_ROWS + plain, FEED_SCHEMA).write.parquet(f"{folder}/products.parquet")
    words = [("english", word) for word in STOP_WORDS] + [("german", "item")]
    spark.createDataFrame(words, "language string, word string").write.parquet(f"{folder}/stop_words.parquet")
    asked = [(1, T0, T0, "nb", "tent submarine submarine the", None, "M1"), (2, T0, T0, "lr", None, "ITEM", None)]
    spark.createDataFrame(
        asked,
        "request_id long, sent_at timestamp_ntz, received_at timestamp_ntz, algorithm string, "
        "main_text string, add_text string, manufacturer string",
    ).write.parquet(f"{folder}/product_requests.parquet")

    current = [row[:5] for row in [ODD_ROWS[1], ODD_ROWS[2], *ODD_ROWS[4:], *plain]]
    split = {row["id"]: row["split"] for row in feed.split_train_test(spark, folder).collect()}
    prepared = {
        key: SimpleNamespace(
            group=group and group.strip().upper(),
            terms={"main": terms("NO_TEXT" if main is None else main), "add": terms(add or "")},
            manufacturer="NO_Manufacturer" if manufacturer is None else manufacturer,
            trains=split.get(key) == "train",
        )
        for key, group, main, add, manufacturer in current
    }
    return SimpleNamespace(folder=folder, current=current, products=prepared, train=[p for p in prepared.values() if p.trains])


def tokens(value: str) -> list[str]:
    return [piece for piece in re.split(r"[ \t\n\r\f\v]+", value.lower()) if piece]


def terms(value: str) -> list[str]:
    return [token for token in tokens(value) if token not in STOP_WORDS]


def test_validation_counts_rows_under_every_reason(spark, shop):
    found = {r["reason"]: (r["rows"], r["ids"]) for r in feed.validate_products(spark, shop.folder).collect()}
    assert found == {
        "missing_label": (2, 1),
        "missing_main_text": (2, 2),
        "missing_manufacturer": (3, 2),
        "repeated_row": (1, 1),
        "superseded": (1, 1),
    }


def test_renamed_columns_hold_the_same_products(spark, shop):
    rows = feed.rename_to_product_schema(spark, shop.folder).select("origin", *PRODUCT_COLUMNS).collect()
    assert Counter(map(tuple, rows)) == Counter((origin, *row) for origin in ("header", "positional") for row in shop.current)


def test_training_file_gives_back_what_was_written(spark, shop):
    def filled(row):
        return tuple(row[:1]) + tuple(value or "" for value in row[1:])

    rows = feed.training_csv_roundtrip(spark, shop.folder).select(*PRODUCT_COLUMNS).collect()
    assert sorted(map(filled, rows)) == sorted(map(filled, shop.current))


def test_manufacturer_positions_are_those_of_training_rows(spark, shop):
    order = {r["manufacturer"]: int(r["idx"]) for r in feed.manufacturer_index(spark, shop.folder).collect()}
    assert set(order) == {p.manufacturer for p in shop.train}
    rows = feed.one_hot_manufacturer(spark, shop.folder).collect()
    assert {r["id"]: (r["size"], r["position"]) for r in rows} == {
        key: (len(order), order.get(p.manufacturer)) for key, p in shop.products.items()
    }


def test_label_map_numbers_each_group_once(spark, shop):
    rows = feed.label_map(spark, shop.folder).collect()
    assert {r["product_group"] for r in rows} == {p.group for p in shop.train}
    assert sorted(r["label"] for r in rows) == list(range(len(rows)))
    assert sorted(spark.table("global_temp.category_label").select("product_group", "label").collect()) == sorted(
        (r["product_group"], r["label"]) for r in rows
    )


def test_tokens_and_terms(spark, shop):
    split = {r["id"]: (r["main_tokens"], r["add_tokens"]) for r in text.tokenize_text(spark, shop.folder).collect()}
    assert split == {row[0]: (tokens("NO_TEXT" if row[2] is None else row[2]), tokens(row[3] or "")) for row in shop.current}
    left = {r["id"]: (r["main_terms"], r["add_terms"]) for r in text.remove_stop_words(spark, shop.folder).collect()}
    assert left == {key: (p.terms["main"], p.terms["add"]) for key, p in shop.products.items()}


def test_vocabulary_counts_training_rows_only(spark, shop):
    occurrences, documents = Counter(), Counter()
    for product in shop.train:
        for field, found in product.terms.items():
            occurrences.update((field, term) for term in found)
            documents.update((field, term) for term in set(found))
    order = sorted(occurrences, key=lambda key: (-occurrences[key], key))
    rows = text.training_vocabulary(spark, shop.folder).select("field", "term", "occurrences", "documents", "idx").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[4]) == [
        (*key, occurrences[key], documents[key], k) for k, key in enumerate(order)
    ]


def test_unseen_terms_of_requests(spark, shop):
    rows = requests.out_of_vocabulary_rate(spark, shop.folder).collect()
    found = {r["request_id"]: (r["main_terms"], r["main_unseen"], r["add_terms"], r["add_unseen"]) for r in rows}
    known = {term for p in shop.train for term in p.terms["main"]}
    assert found == {1: (3, 2, 0, 0), 2: (1, int("no_text" not in known), 1, 0)}


def test_naive_bayes_tables_hold_smoothed_shares(spark, shop):
    groups, counts = Counter(p.group for p in shop.train), defaultdict(Counter)
    for product in shop.train:
        counts[product.group]["manufacturer", None, product.manufacturer] += 1
        counts[product.group].update(("term", field, term) for field, found in product.terms.items() for term in found)
    vocabulary = set().union(*counts.values())
    want = {(group, "prior", None, None): log(n + 1) - log(len(shop.train) + len(groups)) for group, n in groups.items()}
    for group, own in counts.items():
        total = log(own.total() + len(vocabulary))
        want |= {(group, *feature): log(own[feature] + 1) - total for feature in vocabulary}
    rows = bayes.nb_model_tables(spark, shop.folder).collect()
    found = {(r["product_group"], r["kind"], r["field"], r["value"]): r["log_prob"] for r in rows}
    assert len(rows) == len(found) and found == pytest.approx(want)


def test_published_views_count_predictions(spark, shop):
    rows = bayes.publish_outcome_views(spark, shop.folder).collect()
    predicted = Counter(r["predicted_group"] for r in bayes.nb_predict(spark, shop.folder).collect())
    assert {r["product_group"]: r["outcomes_predicted"] for r in rows} == {p.group: predicted[p.group] for p in shop.train}
    assert spark.table("outcomes").count() == predicted.total()


def _plain_scores(rows: list[dict], features: Counter) -> dict[str, float]:
    """Log-probability of each group for ``features``, learned from ``rows``, terms and manufacturers alike."""
    sums, n = defaultdict(Counter), Counter()
    for row in rows:
        n[row["product_group"]] += 1
        sums[row["product_group"]].update(_features(row))
    vocabulary = set().union(*sums.values())
    return {
        group: log(n[group] + 1) - log(len(rows) + len(n))
        + sum(x * (log(sums[group][f] + 1) - log(sums[group].total() + len(vocabulary))) for f, x in features.items() if f in vocabulary)
        for group in n
    }


def _features(row: dict) -> Counter:
    found = Counter(("main", t) for t in terms(row["main_text"]))
    found.update(("add", t) for t in terms(row["add_text"]))
    found["manufacturer", row["manufacturer"]] += 1
    return found


def test_mislabelled_products_are_judged_by_the_other_folds(spark, shop):
    rows = [r.asDict() for r in feed.fill_defaults(spark, shop.folder).collect() if r["product_group"]]
    want = {}
    for row in rows:
        fold = int(md5(str(row["id"]).encode()).hexdigest()[:8], 16) // 10 % 5
        others = [r for r in rows if int(md5(str(r["id"]).encode()).hexdigest()[:8], 16) // 10 % 5 != fold]
        scores = _plain_scores(others, _features(row))
        best = max(scores, key=scores.get)
        if best != row["product_group"]:
            want[row["id"]] = (row["product_group"], best, pytest.approx(scores[best] - scores[row["product_group"]]))
    found = {r["id"]: tuple(r)[1:] for r in review.find_mislabelled_products(spark, shop.folder).collect()}
    assert found == want and want


def test_reasons_add_up_to_the_distance_between_groups(spark, shop):
    train = [r.asDict() for r in feed.split_train_test(spark, shop.folder).collect() if r["split"] == "train"]
    products = {r["id"]: r.asDict() for r in feed.fill_defaults(spark, shop.folder).collect()}
    rows = [products[r["id"]] for r in train]
    reasons = review.explain_request_answers(spark, shop.folder).collect()
    request = {"main_text": "tent submarine submarine the", "add_text": "", "manufacturer": "M1"}
    scores = _plain_scores(rows, _features(request))
    first, second = sorted(scores, key=scores.get)[::-1][:2]
    own = [r for r in reasons if r["request_id"] == 1]
    assert {(r["field"], r["value"], r["occurrences"]) for r in own} == {("main", "tent", 1), ("manufacturer", "M1", 1)}
    assert {(r["predicted_group"], r["runner_up"]) for r in own} == {(first, second)}
    n = Counter(r["product_group"] for r in rows)
    priors = log(n[first] + 1) - log(n[second] + 1)
    assert sum(r["weight"] for r in own) + priors == pytest.approx(scores[first] - scores[second])


def test_calibration_is_the_nearest_rising_function(spark):
    answers = [(0.5, 1.0), (0.6, 0.0), (0.6, 1.0), (0.8, 0.0), (0.9, 1.0), (0.9, 1.0)]
    model = review.fit_calibration(spark.createDataFrame(answers, "score double, right double"))
    scores = spark.createDataFrame([(0.1,), (0.5,), (0.8,), (0.85,), (1.0,)], "score double")
    # The first four answers violate the order and share their mean; between known scores the line is straight.
    assert [r["calibrated"] for r in model.transform(scores).orderBy("score").collect()] == pytest.approx([0.5, 0.5, 0.5, 0.75, 1.0])
