"""Benchmark passages against a search of every window at every place."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfsort.llm import decontaminate
from shelfsort.llm.decontaminate import find_passages, is_contaminated, words_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, set[str]]:
    own, hit, found = words(text), set(), set()
    for item, content in items:
        parts = words(content)
        size = min(13, len(parts))
        for window in {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == window:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), found


@pytest.mark.parametrize("block_bytes", [8 << 20, 400])
def test_hits_match_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    random.seed(3)
    vocabulary = ["a", "b", "é", "x1", "longerword", "überlangeswort", "extraordinarily"]
    items = [(k, " ".join(random.choices(vocabulary, k=n))) for k, n in enumerate([1, 3, 5, 12, 13, 14, 30, 40])]
    items[0] = (0, "Single")
    items += [(8, items[7][1]), (9, None), (10, ""), (11, "?!")]
    texts = [None, "", "a, B!", "SINGLE word", items[3][1], items[6][1].upper(), items[7][1][7:] + " tail"]
    for _ in range(20):
        item = random.choice(items[:8])[1].split()
        cut = random.randrange(len(item))
        texts.append("-".join(random.choices(vocabulary, k=20) + item[cut:] + item[:cut] + random.choices(vocabulary, k=5)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "contamination.*", words_hit(F.col("contamination.passages")).alias("hit")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row["n_words"], row["hit"], {p["item"] for p in row["passages"]}) == plain(texts[row["doc_id"]], items)


def test_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog and then it sleeps in")], "item_id long, text string")
    assert find_passages(odd_docs, none).where(is_contaminated(F.col("contamination"))).count() == 0
    found = find_passages(odd_docs, one, output="n").where(is_contaminated(F.col("n")))
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 1, 2]
    assert find_passages(no_docs, one).count() == 0


def test_repeated_words_take_linear_time(spark):
    repeated = "again " * 20_000
    items = spark.createDataFrame([(1, repeated)], "item_id long, text string")
    docs = spark.createDataFrame([(1, repeated), (2, "again " * 12)], "doc_id long, text string")
    found = find_passages(docs, items).orderBy("doc_id").select(words_hit(F.col("contamination.passages"))).collect()
    assert [r[0] for r in found] == [20_000, 0]
