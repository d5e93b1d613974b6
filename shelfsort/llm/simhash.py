"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A fingerprint is cut into two halves.  If two fingerprints differ in at most
two bits, one half differs in at most one, so the pair agrees on that half
with one bit position left out.  Every fingerprint is indexed under its 64
halves with one wildcard position, equal index keys are joined, and the whole
fingerprints of each candidate pair are compared.

Keys shared by very many fingerprints (a large family of near copies) are not
joined pair by pair.  Their fingerprints are grouped around every value one
bit away instead: any two members of such a group are within two bits, a group
has at most 65 members, and each pair within two bits meets in one.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shelfsort.llm.components import connected_components
from shelfsort.workspace import materialize, new_run_dir

MAX_BITS = 2
#: Index keys with more fingerprints than this are handled group by group.
CROWDED = 64
HASH_SEED = 42
#: Shingles hashed at a time, so that memory stays bounded for any text.
BLOCK = 200_000

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
_BYTE_SLOT = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A-Z are lowered and words end at ASCII blanks.  A bit is set if it is set
    in over half of the shingle hashes, repeats included.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros((8, 8))
    for at in range(0, last, BLOCK):
        block = words[at : min(at + BLOCK, last) + shingle_words - 1]
        shingles = zip(*(block[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
        slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT
        ones += np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones > last, axis=1, bitorder="little").tobytes(), "little")


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as signed longs; null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(compute, "long")(F.col(text))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that links of at most two bits lead to, the row's own included.  Null
    texts count as empty, and all empty texts belong together.  Repeated rows
    stay; null ids never name a component unless all its ids are null.  Other
    columns of ``docs`` are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle_words).alias("print")),
        f"{folder}/prints",
    )
    first = materialize(prints.groupBy("print").agg(F.min("id").alias("first_id")), f"{folder}/distinct")
    groups = connected_components(link_fingerprints(first.select("print"), folder))
    rooted = first.join(groups, first["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Null ids come last.  Rows that share the smallest id are parted by a hash of
    their texts, so that exactly one row of each group stays.
    """
    # All fields may be null, as they may once written: struct types that differ in this would cost another shuffle.
    row = F.struct(
        F.when(F.col(id_column).isNull(), True).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.when(F.col(text_column).isNotNull(), F.xxhash64(text_column)).alias("digest"),
    )
    found = near_duplicates(docs.select(row.alias("row"), text_column), "row", text_column)
    kept = found.where("row = component_id").select("row").distinct()
    # Repeats are merged before the shuffle, which the join then shares.
    rows = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")).dropDuplicates(["row"])
    return rows.join(kept, "row", "left_semi").select("doc.*")


def link_fingerprints(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct ``prints`` within two bits.

    Every link returned holds.  Of a crowded family only enough links are
    returned to keep it connected.
    """
    half = "(shiftrightunsigned(print, 32 * (i div 32)) & 4294967295)"
    keys = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).select(
        "print",
        F.expr(f"shiftleft(cast(i as bigint), 32) | ({half} & ~shiftleft(1L, i % 32))").alias("key"),
    )
    shared = materialize(
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
        .where("n > 1"),
        f"{folder}/shared",
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    lone = shared.where("n = 2").select("a", "b").where(near)

    members = materialize(keys.join(shared.where("n > 2").select("key", "n"), "key"), f"{folder}/members")
    few = members.where(F.col("n") <= CROWDED)
    joined = (
        few.select("key", F.col("print").alias("a"))
        .join(few.select("key", F.col("print").alias("b")), "key")
        .where("a < b")
        .where(near)
        .select("a", "b")
    )
    around = F.expr("transform(sequence(0, 64), i -> if(i = 64, print, print ^ shiftleft(1L, i)))")
    crowded = (
        members.where(F.col("n") > CROWDED)
        .select("print")
        .distinct()
        .select("print", F.explode(around).alias("centre"))
        .groupBy("centre")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
        .where("a <> b")
    )
    return lone.unionAll(joined).unionAll(crowded)
