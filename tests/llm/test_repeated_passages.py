"""Removed words against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfsort.llm import repeated_passages
from shelfsort.llm.repeated_passages import remove_repeats


def plain(docs: list[tuple], window: int) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s : s + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {k for s in range(len(own) - window + 1) if first[tuple(own[s : s + window])] < i for k in range(s, s + window)}
        kept[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return kept


@pytest.mark.parametrize("window, compiled", [(12, 100_000), (50, 3)])
def test_kept_words_match_a_plain_comparison(spark, monkeypatch, window, compiled):
    monkeypatch.setattr(repeated_passages, "COMPILED", compiled)
    draw = random.Random(window)
    words = ["a", "b", "C", "é", "漢字", "\x1c", "long-word", "x,"]
    texts = [draw.choices(words, k=draw.randrange(200)) for _ in range(60)]
    for _ in range(60):  # passages of earlier texts, cut anywhere, some over and over
        source = draw.choice(texts)
        cut = sorted(draw.randrange(len(source) + 1) for _ in "ab")
        texts.append(draw.choices(words, k=20) + source[slice(*cut)] + draw.choices(words, k=5) + source[slice(*cut)])
    docs = [(k, draw.choice([" ", "\n", "\t "]).join(t)) for k, t in enumerate(texts)]
    docs += [(200 + k, docs[k % 3 + 70][1]) for k in range(20)] + [(300, "a " * 500), (301, "a " * 300), (302, None), (303, "")]
    draw.shuffle(docs)
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=window)
    rows = found.select("doc_id", "repeats.n_words", "repeats.n_removed", "repeats.kept").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == plain(docs, window)
    lengths = found.select("repeats.n_removed", F.expr("aggregate(repeats.removed, 0L, (n, s) -> n + s.end - s.start)")).collect()
    assert all(n == total for n, total in lengths)


def test_odd_rows(odd_docs, no_docs):
    found = remove_repeats(odd_docs, output="n", window=10)
    assert found.columns == [*(c for c in odd_docs.columns if c != "n"), "n"] and found.count() == 11
    removed = {r["doc_id"]: r["n"]["n_removed"] for r in found.collect()}
    # The second document repeats the first; rows that share an id don't repeat each other.
    assert removed == {None: 0, 1: 0, 2: 21, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0}
    assert remove_repeats(no_docs).count() == 0
