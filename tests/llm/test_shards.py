"""Shards against splitting one bucket after another."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from shelfsort.llm.shards import assign_shards


def split(rows: list[tuple[str, int]], limit: int, prefix: str = "") -> dict[str, int]:
    """Rows of ``(hash bits, bytes)`` per bucket; a full bucket is split on one more bit."""
    if not rows:
        return {}
    if sum(size for _, size in rows) <= limit or len({bits for bits, _ in rows}) == 1:
        return {prefix: len(rows)}
    at = len(prefix)
    return split([r for r in rows if r[0][at] == "0"], limit, prefix + "0") | split(
        [r for r in rows if r[0][at] == "1"], limit, prefix + "1"
    )


def test_only_full_buckets_split(spark):
    random.seed(2)
    texts = [(k, "x" * random.choice([0, 1, 5, 40])) for k in range(400)] + [(400, "y" * 5000)] + [(401, "z" * 90)] * 3
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    hashes = {r["doc_id"]: r["h"] & (1 << 64) - 1 for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    for limit in (100, 700, 10**6):
        want = split([(f"{hashes[k]:064b}", len(text)) for k, text in texts], limit)
        found, sizes = defaultdict(int), defaultdict(int)
        rows = assign_shards(docs, max_bytes=limit).collect()
        for row in rows:
            home = next(prefix for prefix in want if row["shard"].startswith(prefix))
            assert f"{hashes[row['doc_id']]:064b}".startswith(home) and len(row["shard"]) == row["depth"]
            # Only the repeated id is split further than its hash goes.
            assert row["shard"] == home or row["doc_id"] == 401
            assert row["shard_bytes"] <= limit or row["shard_rows"] == 1
            found[home] += 1
            sizes[row["shard"]] = row["shard_bytes"]
        assert found == want
        assert sum(sizes.values()) == sum(len(text) for _, text in texts)


def test_rows_of_one_id_are_split(spark):
    rows = [(7, f"{k:04}" * 5) for k in range(600)] + [(None, "x" * 30)] * 300 + [(7, "y" * 900), (8, "z")]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), max_bytes=500).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(k for k, _ in rows)
    shards = {r["shard"]: (r["shard_rows"], r["shard_bytes"]) for r in found}
    assert {shard: n for shard, (n, _) in shards.items()} == Counter(r["shard"] for r in found)
    assert sorted(size for _, size in shards.values())[-2] <= 500 and (1, 900) in shards.values()
    assert sum(size for _, size in shards.values()) == sum(len(text) for _, text in rows)
    assert not any(b.startswith(a) for a, b in pairwise(sorted(shards)))


def test_odd_rows(odd_docs, no_docs):
    assert assign_shards(odd_docs, max_bytes=1000).count() == 11
    assert assign_shards(no_docs).count() == 0
