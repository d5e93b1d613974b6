"""Near-duplicate documents against plain fingerprints and a full comparison of pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from shelfsort.llm import simhash


def plain_fingerprint(text: str) -> int:
    low = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("text", ["", "  ", "One", "one TWO", "a b c d", "ÄÖ ä ö x y z", "to be or not to be or not to be"])
def test_fingerprint_matches_its_definition(text, monkeypatch):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [2, 64])
def test_links_connect_what_a_full_comparison_connects(spark, tmp_path, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << random.randrange(64) for _ in range(random.choice([0, 1, 2, 4]))) & (1 << 64) - 1 for c in centres for _ in range(25)}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), str(tmp_path)).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    root = {p: p for p in signed}
    for a, b in links:
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    want = plain_components(prints)
    pairs = {(w, root[p]) for w, p in zip(want, signed)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({r for _, r in pairs})


def test_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert found[2]["component_id"] == 1
    assert {found[k]["component_id"] for k in (3, 4, 5)} == {3}
    assert found[4]["fingerprint"] == "0" * 16
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 6, 7, 8, 9]
    assert simhash.keep_one_each(no_docs).count() == 0


def test_one_row_stays_of_near_copies_that_share_an_id(spark):
    words = [f"word{k}" for k in range(201)]
    near = " ".join(words), " ".join([*words, "more"])
    a, b = (simhash.fingerprint(text.encode()) for text in near)
    assert 0 < (a ^ b).bit_count() <= simhash.MAX_BITS
    docs = spark.createDataFrame([(i, text) for i in (5, None, 5) for text in near], "doc_id long, text string")
    assert [r["doc_id"] for r in simhash.keep_one_each(docs).collect()] == [5]
