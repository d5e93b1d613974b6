"""Hard negatives against a full scan, and intervals against true scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsort.llm import hard_negatives
from shelfsort.llm.hard_negatives import mine_hard_negatives

ROWS = "vec_id long, label int, embedding array<double>, score long"


def plain(rows) -> list[tuple]:
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in rows]
    found = []
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, label, v in rows if i != anchor)
        for p, positive, label in [s for s in scored if s[2] == own][:5]:
            fits = [(-s, i) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found += [(anchor, positive, k, i, -p, s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, part", [(3, 8192), (70, 40)])
def test_negatives_match_a_full_scan(spark, monkeypatch, size, part):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", part)
    random = np.random.default_rng(size)
    centres = random.normal(size=(4, size))
    rows = [(k, k % 4, (centres[k % 3] + random.normal(size=size)).tolist(), 1) for k in range(300)]
    rows += [(300 + k, k % 2, rows[k % 2][2], 1) for k in range(60)]  # many equal vectors
    odd = [(1000, None, rows[0][2], 1), (1010, 1, None, 1), (1020, 1, [None] * size, 1), (1030, 1, [float("nan")] * size, 1)]
    odd += [(1040, 1, [float("inf")] * size, 1), (1050, 1, [1e300] * size, 1), (1060, 1, [], 1), (1070, 1, [1.0], 1), (None, 1, rows[0][2], 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_scores_lie_in_their_intervals():
    import pandas as pd

    vectors = np.random.default_rng(0).integers(-500, 500, (200, 48))
    frame = pd.DataFrame({"id": range(200), "vector": list(vectors)})
    coded = hard_negatives.Coded(next(hard_negatives._encode_rows(iter([frame]))))
    estimate, error = coded.intervals(slice(0, 200), coded)
    scores = vectors @ vectors.T
    assert (np.abs(estimate - scores) <= error).all()
    assert error.mean() < 0.3 * np.diag(scores).mean()


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).count() == 0
