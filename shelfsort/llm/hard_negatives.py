"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is rotated and kept as a few one-bit codes, each with its alignment: the
length by which the code is scaled to lie nearest to what earlier codes left over.
Counting the bits in which two codes differ estimates the inner product of their
vectors.  By Cauchy-Schwarz, the error is at most the product of what the codes leave
over and the length of the other vector, so each estimate comes with an interval that
surely holds the score.  Only rows whose interval may reach the best are scored, in
whole numbers.

Anchors meet all rows in blocks: a block of anchors and a part of the rows in each
task, which returns no more rows than an anchor can use.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfsort.workspace import materialize, new_run_dir

#: One-bit codes of each vector.  Every further one leaves about 0.6 of the error.
CODES = 5
#: Rows and anchors that meet in one task, and anchors compared at a time.
PART_ROWS, BLOCK_ANCHORS, TOGETHER = 8192, 8192, 64
#: Squared length from which scores could leave 64 bits.
TOO_LONG = 2.0**62

_CODED = "id long, label string, vector array<long>, codes binary, alignments array<double>, rest double, anchor boolean"


def rotate(vectors: np.ndarray) -> np.ndarray:
    """A fixed rotation that spreads each vector over all of its places, padded to a power of two."""
    size = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for seed in range(2):
        turned *= np.random.default_rng(seed).choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes as 64-bit words, their alignments, and the length of what they leave over."""
    rest, codes, alignments = rotate(vectors.astype(np.float64)), [], []
    for _ in range(CODES):
        positive = rest >= 0
        codes.append(np.packbits(positive, axis=1).view(np.uint64))
        alignments.append(np.abs(rest).mean(axis=1))
        rest = rest - np.where(positive, 1.0, -1.0) * alignments[-1][:, None]
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def _encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, same in rows.groupby(rows["vector"].map(len)):
            codes, alignments, rest = encode(np.stack(same["vector"].to_numpy()))
            yield same.assign(codes=[c.tobytes() for c in codes], alignments=list(alignments), rest=rest)


class Coded:
    """Vectors with their codes, as arrays."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.vectors = np.stack(rows["vector"].to_numpy())
        self.alignments = np.stack(rows["alignments"].to_numpy())
        self.codes = np.stack([np.frombuffer(c, np.uint64) for c in rows["codes"]]).reshape(len(rows), CODES, -1)
        self.rest = rows["rest"].to_numpy()
        self.length = np.linalg.norm(self.vectors.astype(np.float64), axis=1)

    def where(self, chosen: np.ndarray) -> Coded:
        """The ``chosen`` vectors only."""
        part = copy(self)
        for name, values in vars(self).items():
            setattr(part, name, values[chosen])
        return part

    def intervals(self, some: slice, other: Coded) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of ``some`` vectors with all ``other`` ones, and how far off they may be."""
        bits = 64 * self.codes.shape[2]
        estimate = np.zeros((len(self.rest[some]), len(other.rest)))
        for i in range(CODES):
            for j in range(CODES):
                differ = np.bitwise_count(self.codes[some, None, i] ^ other.codes[None, :, j]).sum(axis=2, dtype=np.int64)
                estimate += self.alignments[some, i, None] * other.alignments[:, j] * (bits - 2 * differ)
        # The coded part of a vector is no longer than the vector and what is left over together.
        own, rest = self.length[some, None], self.rest[some, None]
        return estimate, rest * other.length + (own + rest) * other.rest + 1e-9 * own * other.length + 1


def _best(vector, rows: Coded, allowed, estimate, error, least, most, count) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the first ``count`` allowed rows that score from ``least`` to ``most``."""
    at = np.flatnonzero(allowed & (estimate + error >= least) & (estimate - error <= most))
    if len(at) > 4 * count:
        # The likeliest rows are scored first; if enough are in range, the others must be able to reach them.
        likely = at[estimate[at] <= most]
        likely = likely[np.argsort(-estimate[likely])[: 4 * count]]
        scores = rows.vectors[likely] @ vector
        scores = np.sort(scores[(scores >= least) & (scores <= most)])[::-1]
        if len(scores) >= count:
            at = at[estimate[at] + error[at] >= scores[count - 1]]
    scores = rows.vectors[at] @ vector
    fits = (scores >= least) & (scores <= most)
    at, scores = at[fits], scores[fits]
    order = np.lexsort((rows.ids[at], -scores))[:count]
    return at[order], scores[order]


def _meet(same_label: bool, count: int):
    def meet(searches: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(searches) and len(part):
            ranges = dict(iter(searches.groupby("id")[["search", "least", "most"]]))
            every, labels = Coded(part), part["label"].to_numpy()
            for label, anchors in searches.drop_duplicates("id").groupby("label"):
                coded, rows = Coded(anchors), every.where((labels == label) == same_label)
                for start in range(0, len(anchors), TOGETHER):
                    estimates, errors = coded.intervals(slice(start, start + TOGETHER), rows)
                    for k, (estimate, error) in enumerate(zip(estimates, errors), start):
                        own = coded.ids[k]
                        for search, least, most in ranges[own].to_numpy():
                            at, scores = _best(coded.vectors[k], rows, rows.ids != own, estimate, error, least, most, count)
                            found.append(pd.DataFrame({"anchor_id": own, "search": search, "id": rows.ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "search": [], "id": [], "score": []}, dtype="int64")

    return meet


def _search(searches: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``(anchor_id, search, id, score, rank)``: the first ``count`` rows for each anchor and ``search``."""
    sizes = rows.groupBy("size").agg(
        F.ceil(F.count("*") / PART_ROWS).alias("parts"), F.ceil(F.count_if("anchor") / BLOCK_ANCHORS).alias("blocks")
    )
    sizes = sizes.where("blocks > 0")  # one row for each length of vectors

    def deal(frame: DataFrame, own: str, other: str) -> DataFrame:
        counts = F.broadcast(sizes.select("size", *(F.col(c).alias(c) for c in ("parts", "blocks"))))
        dealt = frame.join(counts, "size").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).groupBy("size", "part", "block")

    met = deal(searches, "block", "part").cogroup(deal(rows, "part", "block"))
    found = met.applyInPandas(_meet(same_label, count), "anchor_id long, search long, id long, score long")
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best-scoring negatives for each anchor and each of its positives.

    ``anchors`` tells which rows of ``vectors`` are anchors.  Components are multiplied
    by ``scale`` and rounded down; a row's score is its inner product with the anchor.
    An anchor's positives are the first rows of its label, its own id aside.  Negatives
    have another label and score between the two ``percent`` of the positive.  Higher
    scores come first, equal ones by id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or a label take no
    part, nor do vectors that are null, empty, not finite throughout, or so long that
    scores would leave 64 bits.  Vectors of different sizes don't meet.  Repeated rows
    are ranked each; of those with an anchor's id, the one with the smallest label and
    vector is the anchor.  Other columns are ignored.
    """
    folder = new_run_dir(vectors.sparkSession, "hard_negatives")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.transform(F.col(vector_column).cast("array<double>"), lambda x: x * scale).alias("scaled"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and size(scaled) > 0")
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)  # null or not a number if a component is
    rows = rows.where(~F.isnan(length) & (length < TOO_LONG)).select("id", "label", F.transform("scaled", lambda x: F.floor(x)).alias("vector"), "anchor")
    coded = rows.withColumns({"codes": F.lit(b""), "alignments": F.array(F.lit(0.0)), "rest": F.lit(0.0)}).mapInPandas(_encode_rows, _CODED)
    coded = materialize(coded.withColumn("size", F.size("vector")), f"{folder}/codes")

    first = F.min(F.struct("label", "vector", "codes", "alignments", "rest", "size")).alias("row")
    asked = materialize(coded.where("anchor").groupBy("id").agg(first).select("id", "row.*"), f"{folder}/anchors")
    anything = asked.withColumns({"search": F.lit(0).cast("long"), "least": F.lit(-(2**62)), "most": F.lit(2**62)})
    found = materialize(
        _search(anything, coded, True, positives).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.ceil(F.col("score").cast("decimal(20,0)") * percent[0] / 100).cast("long").alias("least"),
            F.floor(F.col("score").cast("decimal(20,0)") * percent[1] / 100).cast("long").alias("most"),
        ),
        f"{folder}/positives",
    )
    ranges = found.where("least <= most").select(F.col("anchor_id").alias("id"), F.col("positive_score").alias("search"), "least", "most").distinct()
    nearly = _search(asked.join(ranges, "id"), coded, False, negatives)
    return found.withColumn("search", F.col("positive_score")).join(nearly, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
