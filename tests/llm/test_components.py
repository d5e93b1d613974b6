"""Connected components of chains, stars and repeated links."""

from __future__ import annotations

from shelfsort.llm.components import connected_components


def test_components(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(400, 600)]
    links = [*chain, *chain, *star, (-5, 7), (7, 7), (9, 9), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: 100 for k in range(101, 161)} | {k: 400 for k in range(401, 600)} | {7: -5}
    assert {k: v for k, v in found.items() if k != v} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
