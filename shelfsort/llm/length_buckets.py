"""Training batches of similar lengths, with the least padding.

Texts are cut into sequences of at most ``max_tokens``.  The histogram of
sequence lengths, which therefore has at most ``max_tokens + 1`` entries, goes
through a dynamic programme that places the bucket boundaries where total
padding is smallest.  Inside a bucket, batches hold as many sequences as the
token budget allows once each is padded to the boundary.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfsort.workspace import materialize, new_run_dir

#: Rows of a bucket that one task numbers.
SLICE_ROWS = 10_000


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text, as a stand-in for a tokenizer's count."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


_TOKEN = regex.compile(r"[\p{L}\p{N}]+|[^ \t\n\x0b\f\r\p{L}\p{N}]")


def cut_text(text: str, n: int, most: int) -> list[str]:
    """``text`` of ``n`` tokens in pieces of ``most``, blanks included: joined, they give the text again."""
    if n <= most:
        return [text]
    cuts = [0, *(token.start() for token in islice(_TOKEN.finditer(text), most, n, most)), len(text)]
    return [text[start:end] for start, end in zip(cuts, cuts[1:])]


def _pieces(text: str, n: Column, most: int) -> Column:
    def cut(texts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([cut_text(t.as_py() or "", c.as_py(), most) for t, c in zip(texts, counts)], pa.list_(pa.string()))

    return F.arrow_udf(cut, "array<string>")(F.col(text), n)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending.  Every length lies in a bucket.
    """
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    best = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        choice, cost = np.zeros(len(best), int), best.copy()
        for end in range(1, len(best)):
            padding = best[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            choice[end] = padding.argmin()
            cost[end] = padding[choice[end]]
        choices.append(choice)
        best = cost
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = choice[end]
    return bounds[::-1]


def pack_by_length(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    max_tokens: int = 2048,
    buckets: int = 8,
    batch_tokens: int = 65_536,
    with_text: bool = False,
) -> DataFrame:
    """One row for each sequence: ``(id, piece, start, n_tokens, bucket, batch)``.

    ``tokens`` is a column of token counts; without it words and punctuation are
    counted.  ``start`` is the sequence's first token in its text and ``bucket``
    the length it is padded to.  Batches are numbered from 0 in each bucket, and
    all but the last are full.  Null and empty texts are sequences of no tokens, as
    are rows with a null count.  Repeated rows are packed each; other columns are ignored.

    ``with_text`` adds each sequence's ``text``.  It needs texts counted here, not ``tokens``.
    """
    if with_text and tokens is not None:
        raise ValueError("texts are cut by the tokens counted here")
    folder = new_run_dir(docs.sparkSession, "packing")
    counted = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(count_tokens(F.col(text_column)) if tokens is None else tokens, F.lit(0)).cast("long").alias("n"),
        *([F.col(text_column).alias("whole")] if with_text else []),
    )
    own_text = []
    if with_text:
        counted = counted.withColumn("texts", _pieces("whole", F.col("n"), max_tokens)).drop("whole")
        own_text = [F.coalesce(F.get("texts", F.col("piece").cast("int")), F.lit("")).alias("text")]
    last = F.greatest(F.lit(0), F.ceil(F.col("n") / max_tokens) - 1)
    sequences = materialize(
        counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
            "id",
            "piece",
            (F.col("piece") * max_tokens).alias("start"),
            F.least(F.lit(max_tokens), F.col("n") - F.col("piece") * max_tokens).alias("n_tokens"),
            *own_text,
        ),
        f"{folder}/sequences",
    )
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    bounds = best_boundaries(lengths, counts, buckets) or [0]

    place = np.searchsorted(bounds, lengths)
    slices = [max(1, -(-int(counts[place == k].sum()) // SLICE_ROWS)) for k in range(len(bounds))]
    rooms = [max(1, batch_tokens // max(1, bound)) for bound in bounds]
    k = F.array_position(F.transform(F.lit(bounds), lambda b: b >= F.col("n_tokens")), True).cast("int")
    mixed = sequences.select(
        "*", k.alias("k"), F.xxhash64("id", "piece").alias("order")
    ).withColumn("slice", F.pmod("order", F.element_at(F.lit(slices), F.col("k"))))

    sizes = mixed.groupBy("k", "slice").agg(F.count("*").alias("size"))
    before = Window.partitionBy("k").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("k", "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("k", "slice").orderBy("order", "id", "piece")) - 1
    return (
        mixed.withColumn("number", number)
        .join(offsets, ["k", "slice"])
        .select(
            F.col("id").alias(id_column),
            "piece",
            "start",
            "n_tokens",
            F.element_at(F.lit(bounds), F.col("k")).alias("bucket"),
            F.floor((F.col("offset") + F.col("number")) / F.element_at(F.lit(rooms), F.col("k"))).alias("batch"),
            *(["text"] if with_text else []),
        )
    )
