"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfsort.llm import vector_graph
from shelfsort.llm.vector_graph import Graph, near_duplicate_vectors


def families(seed: int, n: int, size: int = 24) -> np.ndarray:
    random = np.random.default_rng(seed)
    centres = random.normal(size=(n // 6, size))
    return centres[random.integers(0, len(centres), n)] + random.normal(size=(n, size)) * random.choice([0.02, 0.12, 1], (n, 1))


def test_search_finds_the_matches():
    vectors = families(1, 3000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = np.unpackbits(Graph(vectors).matches(vectors, 0.98), axis=1, count=3000).astype(bool)
    true = vectors @ vectors.T >= 0.98
    assert not (found & ~true).any()
    assert found.sum() >= 0.99 * true.sum()


def test_beams_widen_for_visitors_that_rarely_match(monkeypatch):
    monkeypatch.setattr(vector_graph, "BEAM", 2)
    vectors, visitors = np.random.default_rng(3).normal(size=(2, 4000, 128))
    rare = np.arange(4000) % 10 == 5
    rare[np.linspace(0, 3999, vector_graph.AUDITED).astype(int)] = False
    visitors[rare] = vectors[rare] + 0.01 * visitors[rare]
    vectors, visitors = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, visitors))
    found = np.unpackbits(Graph(vectors).matches(visitors, 0.98), axis=1)
    assert found.sum() >= 0.99 * (visitors @ vectors.T >= 0.98).sum()


@pytest.mark.parametrize("blind", [None, 0, 1])
def test_a_pair_counts_for_both_sides_whoever_finds_it(monkeypatch, blind):
    shards = [
        pd.DataFrame({"id": [5, 6, 7], "copies": [1, 1, 4], "vector": [[1.0, 0.0], [0.0, 1.0], [1.0, 0.02]], "shards": 2}),
        pd.DataFrame({"id": [1, 8], "copies": [3, 1], "vector": [[1.0, 0.01], [-1.0, 0.0]], "shards": 2}),
    ]
    search = Graph.matches

    def matches(graph, queries, least):
        found = search(graph, queries, least)
        return found * 0 if blind is not None and len(graph.exact) == len(shards[blind]) else found

    monkeypatch.setattr(Graph, "matches", matches)
    graphs = pd.concat([vector_graph._build(("a", k), shard) for k, shard in enumerate(shards)])
    found = vector_graph._visit(0.98)(graphs).sort_values("id")
    assert found.to_numpy().tolist() == [[1, 5, 1], [5, 3, 1], [6, 0, 6], [7, 3, 1], [8, 0, 8]]


def test_few_cells_are_searched_and_no_match_lies_in_another():
    vectors = families(5, 6000, 64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = pd.DataFrame({"family": "a", "vector": [*vectors]})
    dealt = next(vector_graph._deal({"a": vectors[::100]}, 0.98)(iter([rows])))
    searched = np.zeros((6000, 60), bool)
    searched[np.repeat(np.arange(6000), dealt["near"].map(len)), np.concatenate([*dealt["near"]])] = True
    assert searched.sum(axis=1).mean() < 60 / 4
    cell = dealt["cell"].to_numpy()
    one, other = np.nonzero(vectors @ vectors.T >= 0.98)
    assert (cell[one] != cell[other]).any()
    assert ((cell[one] == cell[other]) | searched[one, cell[other]] | searched[other, cell[one]]).all()


def test_bits_are_transposed():
    for rows, columns in [(1, 1), (300, 7), (9, 700), (256, 256)]:
        matrix = np.random.default_rng(rows).random((rows, columns)) < 0.3
        turned = vector_graph._transposed(np.packbits(matrix, axis=1), columns)
        assert (turned == np.packbits(matrix.T, axis=1)).all()


@pytest.mark.parametrize("shard_rows", [20_000, 150, 30])
def test_links_and_components(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", shard_rows)
    vectors = families(2, 600)
    vectors[500:520] = vectors[3]
    labels = [k % 2 for k in range(600)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(600 + k, v, 0) for k, v in enumerate(odd)] + [(610, vectors[3].tolist(), None), (611, vectors[3].tolist()[:5], 1)]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    component = np.arange(600)
    for _ in range(600):
        component = np.minimum(component, np.where(near, component, 600).min(axis=1))
    assert [found[k]["n_links"] for k in range(600)] == near.sum(axis=1).tolist()
    assert [found[k]["component_id"] for k in range(600)] == component.tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in found if k >= 600)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
