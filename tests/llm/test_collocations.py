"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfsort.llm import collocations
from shelfsort.llm.collocations import mine_collocations


def plain(rows, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {
            p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * phrases[p[i:j]]
        }
        own = []
        for p in phrases.keys() - held:
            score, _, left, right = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            own.append((-score, -n[p], " ".join(p).encode(), left, right))
        found += [(lang, k, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top, frontier", [(5, 500_000), (40, 7), (10_000, 500_000)])
def test_phrases_match_a_plain_count(spark, monkeypatch, top, frontier):
    monkeypatch.setattr(collocations, "FRONTIER", frontier)
    draw = random.Random(top)
    words = ["New", "York", "city", "hall", "the", "of", "é", "Ä", "x\x00y", "a-b"]
    rows = [(" ".join(draw.choices(words, range(10, 0, -1), k=60)), draw.choice(["en", "de", None])) for _ in range(60)]
    rows += [("New York city hall, New\tYork;city  hall\nof the", "en")] * 30 + [(None, "en"), ("", "fr"), (" .,", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, mine_collocations(docs, least=4, top=top).collect())) == plain(rows, 4, top)


def test_odd_rows(odd_docs, no_docs):
    found = mine_collocations(odd_docs)
    assert {r["lang"] for r in found.collect()} == {"de"}
    assert mine_collocations(no_docs).count() == 0
