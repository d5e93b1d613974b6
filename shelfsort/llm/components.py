"""Connected components of a link table, by alternating star contraction.

Every step is a grouped minimum and a join of the links with these minima.  A
node with very many links is pre-aggregated before it is shuffled.  Minima are
written before they are joined: Spark then knows their size, sends few to all
tasks, and with many splits the links of a crowded node (adaptive execution
splits only joins whose sides come straight from a shuffle).  A lost executor
costs the step in hand, not the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfsort.workspace import materialize, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node are not listed; links with a null end are ignored.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{folder}/0",
    )
    state, step = _state(edges), 0
    while state[0]:
        step += 1
        edges = _link_smaller(_link_larger(edges, f"{folder}/{step}/larger"), f"{folder}/{step}/smaller")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A row count and an order-free checksum: equal for equal link sets."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _link_larger(edges: DataFrame, folder: str) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest neighbour."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(edges.select("v", "u"))
    nearest = both.groupBy("x").agg(F.min("y").alias("y")).select(F.col("x").alias("v"), F.least("x", "y").alias("m"))
    nearest = materialize(nearest, f"{folder}/nearest")
    return materialize(edges.join(nearest, "v").select("u", F.col("m").alias("v")), f"{folder}/links")


def _link_smaller(edges: DataFrame, folder: str) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    nearest = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), f"{folder}/nearest")
    others = edges.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return materialize(nearest.select("u", F.col("m").alias("v")).unionAll(others).distinct(), f"{folder}/links")
