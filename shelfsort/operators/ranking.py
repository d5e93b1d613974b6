"""Numbering rows in a global order without gathering them in one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
partition.  That is fine for a handful of product groups but not for a
vocabulary or a manufacturer list that grows with the data.  ``rank_rows``
sorts with Spark's range-partitioned sort, fixes the result with a reliable
checkpoint, counts the rows of every partition (one small row each) and adds
each partition's offset to the row's position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.workspace import workspace_root


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (a total order)."""
    workspace_root(df.sparkSession)  # makes sure the checkpoint folder is set
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid, mid = "_rank_pid", "_rank_mid"
    placed = ordered.select("*", F.spark_partition_id().alias(pid), F.monotonically_increasing_id().alias(mid))
    sizes = placed.groupBy(pid).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = sizes.select(
        pid,
        F.coalesce(
            F.sum("_rank_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rank_off"),
    )
    # One row per partition: always small enough to broadcast.
    numbered = placed.join(F.broadcast(offsets), pid)
    position = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    return numbered.select(
        *[F.col(c) for c in df.columns], (F.col("_rank_off") + position).alias(name)
    )


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Same numbering for tables known to be tiny (one row per class label)."""
    return df.select("*", (F.row_number().over(Window.orderBy(*order)) - 1).alias(name))
