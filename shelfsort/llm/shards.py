"""Shards of bounded size by extendible hashing.

Shards are the buckets of a directory indexed by the leading bits of a row's
hash.  A bucket over the limit is split on one more bit, and only that bucket,
so shard sizes follow the data and adding rows splits few shards.  Sizes are
summed once per directory cell; the splits are then worked out on the cells.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, functions as F

from shelfsort.workspace import materialize, new_run_dir

#: Bits beyond those that shards of equal size would need.
SPARE_BITS = 3


def _prefix(bits: Column | int) -> Column:
    """The leading ``bits`` (0 to 64) of the hash as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", "hash", 64 - bits))


def assign_shards(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_bytes: int = 64 << 20
) -> DataFrame:
    """``(id, shard, depth, shard_rows, shard_bytes)`` for every row of ``docs``.

    ``shard`` is the bucket's hash prefix in binary, ``depth`` bits long (empty
    if one shard holds all).  A shard's texts take at most ``max_bytes``, unless
    it is a single row.  Where rows of one id are too large together, the bits
    after those that part them from other ids come from a hash of the text, and
    for equal texts from one of the row's place.  Null texts take no bytes; null
    ids share a hash.
    """
    folder = new_run_dir(docs.sparkSession, "shards")
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    hashes = F.array(F.xxhash64(id_column), F.xxhash64(text_column), F.xxhash64(F.monotonically_increasing_id()))
    rest = materialize(
        docs.select(F.col(id_column).alias("id"), hashes.alias("hashes"), size.alias("bytes"), F.lit("").alias("stem")),
        f"{folder}/rows",
    )
    shards = None
    for level in range(3):
        placed, crowded = _split(rest.withColumn("hash", F.col("hashes")[level]), max_bytes, f"{folder}/{level}")
        for more in placed:
            shards = more if shards is None else shards.unionAll(more)
        if not crowded:
            break
        rest = crowded[0]
        for more in crowded[1:]:
            rest = rest.unionAll(more)
        rest = materialize(rest, f"{folder}/{level}/crowded")
    return shards.select(
        F.col("id").alias(id_column), "shard", F.length("shard").alias("depth"), "shard_rows", "shard_bytes"
    )


def _split(rest: DataFrame, max_bytes: int, folder: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each ``stem`` of the rows by ``hash``: rows with their shards, and rows that need another hash.

    The latter are several rows with one hash that are over the limit together;
    their new stem is the shard that they would share.
    """
    total = rest.groupBy("stem").agg(F.sum("bytes").alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    above, depth = -1, min(64, max(0, ceil(log2(max(1, total / max_bytes)))) + SPARE_BITS)
    bits = F.when(F.col("bucket.depth") == 0, F.lit("")).otherwise(F.expr("lpad(bin(bucket.prefix), bucket.depth, '0')"))
    shard = F.concat("stem", bits)
    crowd = (F.col("bucket.shard_bytes") > max_bytes) & (F.col("bucket.shard_rows") > 1)
    placed, crowded = [], []
    while True:
        celled = rest.withColumn("cell", _prefix(depth))
        cells = celled.groupBy("stem", "cell").agg(
            F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(above + 1), F.lit(depth)))).withColumn(
            "prefix",
            F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(
                F.call_function("shiftrightunsigned", "cell", depth - F.col("depth"))
            ),
        )
        buckets = levels.groupBy("stem", "depth", "prefix").agg(
            F.sum("n").alias("shard_rows"),
            F.sum("bytes").alias("shard_bytes"),
            (F.min("low") == F.max("high")).alias("whole"),
        )
        first = F.min_by(
            F.struct("depth", "prefix", "shard_rows", "shard_bytes"),
            F.when((F.col("shard_bytes") <= max_bytes) | F.col("whole"), F.col("depth")),
        )
        directory = materialize(
            levels.select("stem", "cell", "depth", "prefix")
            .join(buckets, ["stem", "depth", "prefix"])
            .groupBy("stem", "cell")
            .agg(first.alias("bucket")),
            f"{folder}/directory-{depth}",
        )
        found = celled.join(directory.where(~crowd), ["stem", "cell"])
        placed.append(found.select("id", shard.alias("shard"), "bucket.shard_rows", "bucket.shard_bytes"))
        over = directory.where(crowd)
        if not over.isEmpty():
            crowded.append(celled.join(over, ["stem", "cell"]).select("id", "hashes", "bytes", shard.alias("stem")))
        full = directory.where("bucket is null").select("stem", "cell")
        if depth == 64 or full.isEmpty():
            return placed, crowded
        rest = celled.join(full, ["stem", "cell"], "left_semi").drop("cell")
        above, depth = depth, min(64, depth + 8)
