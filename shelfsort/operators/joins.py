"""Joins of a large fact frame to a table with one row per key.

Feature rows meet per-term or per-manufacturer tables (vocabulary, model
weights, indexes).  Such tables are small next to the facts but are not
bounded: a vocabulary grows with the data.  The table is broadcast only when
its row count is below a limit; otherwise both sides shuffle, with every key
of the fact side spread over several salt buckets so that one hot key (a
manufacturer holding a tenth of all rows, a term in every text) never lands
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest per-key table that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 500_000

# Heavy rows of a larger table that are shipped, and the largest table with a column for each class that is shipped whole.
MAX_HEAVY_ROWS = 100_000

# Buckets that one key of the fact side is spread over when shuffling.
SALT_BUCKETS = 16


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``facts`` to ``table`` (unique on ``on``), inner or left.

    ``table_rows`` may pass a known row count; otherwise the table is counted,
    so pass a persisted or written table to avoid computing it twice.
    """
    if how not in ("inner", "left", "left_anti", "left_semi"):
        raise ValueError(f"lookup_join supports inner, left, left_anti and left_semi, not {how}")
    on = list(on)
    rows = table.count() if table_rows is None else table_rows
    if rows <= max_broadcast_rows:
        return facts.join(F.broadcast(table), on, how)
    salt = "_lookup_salt"
    salted_facts = facts.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)))
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_facts.join(copies, on + [salt], how).drop(salt)


def split_join(facts: DataFrame, table: DataFrame, on: Sequence[str], weight: Column, max_broadcast_rows: int) -> DataFrame:
    """Left join of ``facts`` to a large ``table`` (unique on ``on``) whose heavy rows most facts meet.

    The rows of most ``weight`` are broadcast, so facts that meet one stay where they are.
    Only the others are shuffled, and no table row is copied.  ``facts`` are read twice, so
    pass a written table.
    """
    step = F.floor(weight * 4)
    counts = table.groupBy(step.alias("step")).count().orderBy(F.desc_nulls_last("step")).collect()
    least, rows = None, 0
    for row in counts:
        rows += row["count"]
        if rows > max_broadcast_rows or row["step"] is None:
            break
        least = row["step"]
    if least is None:
        return facts.join(table.hint("merge"), on, "left")
    heavy = F.coalesce(step >= least, F.lit(False))
    common = F.broadcast(table.filter(heavy))
    met = facts.join(common, on, "inner")
    others = facts.join(F.broadcast(table.filter(heavy).select(*on)), on, "left_anti")
    # Written in columns, the other table rows can look small enough to be broadcast too; as hashed rows they are not.
    return met.unionByName(others.join(table.filter(~heavy).hint("merge"), on, "left"))
