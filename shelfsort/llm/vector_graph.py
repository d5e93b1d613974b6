"""Near-duplicate vectors through navigable small-world graphs, one per shard.

The vectors of a label are dealt into cells, each around a centre that is one of
them, and crowded cells into shards of bounded size.  A hierarchical graph is built
for each shard: sparse upper layers lead a search towards its target, the bottom
layer links every vector with diverse neighbours.  Every vector then searches the
shards of its own cell, and those of other cells only if it lies so near their
border that a match can be behind it.  So work doesn't grow with the square of a
label's size.  A search keeps a beam of the best vectors seen; beams are widened
while they hold nothing but matches, and while a sample compared with a full scan
of the shard shows that near vectors were missed.  Two shards of a cell search each
other in one task, so a pair counts for both of its vectors, whichever of them finds
the other.  Found pairs are kept as bits: a family of near copies that fills both
shards takes 50 MB.

Equal vectors count as one with a multiplicity, so copies never crowd a graph.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shelfsort.llm.components import connected_components
from shelfsort.workspace import materialize, new_run_dir

#: Vectors in a graph; with 768 dimensions these take 60 MB.
SHARD_ROWS = 20_000
NEIGHBOURS = 12
#: Vectors that a search keeps while a graph is built, and at first when it is queried.
BUILD_BEAM, BEAM = 32, 64
#: Searches run side by side.
TOGETHER = 256
#: Searches of each shard that are compared with a full scan, and the share they must find of their matches.
AUDITED, MIN_RECALL = 256, 0.99
#: A label with fewer centres is one cell: its few shards all search each other.
LEAST_CENTRES = 4


class Graph:
    """A layered neighbour graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        """Link ``vectors``, unless the ``layers`` of an earlier graph over them are given."""
        self.exact = vectors
        self.vectors = vectors.astype(np.float32)
        self.layers = layers or []
        if not layers:
            self._build()

    def _build(self) -> None:
        sizes = [len(self.vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        for size in reversed(sizes):
            self.layers.insert(0, np.full((size, 2 * NEIGHBOURS), -1, np.int32))
            for start in range(0, size, TOGETHER):
                self._insert(np.arange(start, min(start + TOGETHER, size)))

    def _insert(self, new: np.ndarray) -> None:
        """Link ``new`` vectors with the bottom layer so far and with each other."""
        layer, own = self.layers[0], self.vectors[new]
        near = own @ own.T
        np.fill_diagonal(near, -np.inf)
        candidates = new[np.argsort(-near, axis=1)[:, : min(NEIGHBOURS, len(new) - 1)]]
        if new[0]:
            found, _ = self._search(own, BUILD_BEAM, int(new[0]))
            candidates = np.hstack([found, candidates])
        links = self._select(new, candidates, NEIGHBOURS)
        layer[new, :NEIGHBOURS] = links

        target, source = links.ravel(), np.repeat(new, links.shape[1])
        target, source = target[target >= 0], source[target >= 0]
        known = (layer[target] == source[:, None]).any(axis=1)
        target, source = target[~known], source[~known]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        while len(target):
            nodes, first, n = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, n)
            now = place < NEIGHBOURS
            more = np.full((len(nodes), NEIGHBOURS), -1)
            more[np.repeat(np.arange(len(nodes)), n)[now], place[now]] = source[now]
            layer[nodes] = self._select(nodes, np.hstack([layer[nodes], more]), 2 * NEIGHBOURS)
            target, source = target[~now], source[~now]

    def _select(self, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` candidates each: first those nearer to the node than to one chosen before."""
        width = candidates.shape[1]
        others = self.vectors[candidates]
        near = np.einsum("nd,ncd->nc", self.vectors[nodes], others)
        near[candidates < 0] = -np.inf
        order = np.argsort(-near, axis=1)
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        others = self.vectors[candidates]
        between = others @ others.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for k in range(width):
            shaded = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
            chosen[:, k] = (candidates[:, k] >= 0) & ~shaded
        rank = np.argsort(np.where(chosen, 0, width) + np.arange(width) + 2 * width * (candidates < 0), axis=1)
        picked = np.take_along_axis(candidates, rank[:, :most], 1)
        return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)

    def _search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors seen by each query, with cosines; -1 where there are fewer."""
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            if size is None or len(layer) <= size:
                entry = self._walk(queries, layer, entry, 4)[0][:, :1]
        return self._walk(queries, self.layers[0], entry, beam)

    def _walk(self, queries, layer, entry, beam) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last column stands for "no neighbour"
        seen[:, -1] = True
        seen[rows, entry[:, 0]] = True
        ids = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        fresh = np.zeros((len(queries), beam), bool)
        ids[:, 0], fresh[:, 0] = entry[:, 0], True
        near[:, 0] = np.einsum("nd,nd->n", queries, self.vectors[entry[:, 0]])
        while len(rows := np.flatnonzero(fresh.any(axis=1))):
            best = np.where(fresh[rows], near[rows], -np.inf).argmax(axis=1)
            fresh[rows, best] = False
            around = layer[ids[rows, best]]
            new = ~seen[rows[:, None], around]
            seen[rows[:, None], around] = True
            cosines = np.einsum("nd,ncd->nc", queries[rows], self.vectors[around])
            all_near = np.hstack([near[rows], np.where(new, cosines, -np.inf)])
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[rows] = np.take_along_axis(all_near, keep, 1)
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], np.where(new, around, -1)]), keep, 1)
            fresh[rows] = np.take_along_axis(np.hstack([fresh[rows], new]), keep, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def matches(self, queries: np.ndarray, least: float) -> np.ndarray:
        """Which vectors each query has a cosine of at least ``least`` with, in double precision: a row of packed bits each."""
        size = len(self.exact)
        audited = queries[np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))]
        # Few visitors from another shard match anything here; vectors that just match one show whether searches arrive.
        audited = np.concatenate([audited, self._just_matching(least)])
        true = (audited @ self.exact.T >= least).sum(axis=1)
        audited, true = audited[true > 0], true[true > 0]
        floor = np.full(len(audited), least)
        beam = min(BEAM, size)
        while beam < size:
            found = np.unpackbits(self._range(audited, floor, beam), axis=1).sum(axis=1)
            if (found / true).mean() >= MIN_RECALL:
                break
            # A beam reads the neighbours of all that it holds: from some width on, a full scan reads no more.
            beam = 2 * beam if 4 * beam * NEIGHBOURS < size else size
        return self._range(queries, np.full(len(queries), least), beam)

    def _just_matching(self, least: float) -> np.ndarray:
        """Made-up vectors, each with a cosine of little more than ``least`` with one in the graph."""
        near = self.exact[np.unique(np.linspace(0, len(self.exact) - 1, AUDITED).astype(int))]
        aside = np.random.default_rng(7).normal(size=near.shape)
        aside -= (aside * near).sum(axis=1, keepdims=True) * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        cosine = min(least + 1e-6, 1)
        return cosine * near + np.sqrt(1 - cosine**2) * aside

    def _range(self, queries, least, beam) -> np.ndarray:
        """Like ``matches``, with a ``least`` cosine for each query and a first width of the beam."""
        bits = [np.zeros((0, -(-len(self.exact) // 8)), np.uint8)]
        for start in range(0, len(queries), TOGETHER):
            rows, width = np.arange(start, min(start + TOGETHER, len(queries))), beam
            found = np.zeros((len(rows), len(self.exact)), bool)
            while len(rows):
                if width > 4 * beam or width >= len(self.exact):  # very many matches: scan the shard
                    found[rows - start] = queries[rows] @ self.exact.T >= least[rows, None]
                    break
                ids, near = self._search(queries[rows].astype(np.float32), width)
                nearly = least[rows, None] - 1e-4
                full = near[:, -1] >= nearly[:, 0]
                row, place = np.nonzero((near >= nearly) & ~full[:, None])
                node = ids[row, place]
                right = np.einsum("nd,nd->n", queries[rows[row]], self.exact[node]) >= least[rows[row]]
                found[rows[row][right] - start, node[right]] = True
                rows, width = rows[full], 4 * width
            bits.append(np.packbits(found, axis=1))
        return np.concatenate(bits)


def _transposed(bits: np.ndarray, columns: int) -> np.ndarray:
    """The transpose of a matrix of packed bits with so many ``columns``."""
    parts = (np.unpackbits(bits[:, k : k + 32], axis=1) for k in range(0, bits.shape[1], 32))
    return np.concatenate([np.packbits(part.T, axis=1) for part in parts])[:columns]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _build(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("id", ignore_index=True)
    order = np.random.default_rng(7).permutation(len(shard))
    shard = shard.iloc[order]
    vectors = _unit(shard["vector"])
    near = shard["near"].tolist() if "near" in shard else []
    graph = pickle.dumps((shard["id"].to_numpy(), shard["copies"].to_numpy(), vectors, Graph(vectors).layers, near))
    return pd.DataFrame({"family": [key[0]], "shard": [key[1]], "shards": [shard["shards"].iloc[0]], "graph": [graph]})


def _visit(least: float):
    def visit(graphs: pd.DataFrame) -> pd.DataFrame:
        """Links between the vectors of two shards, or inside one; ``tied_to`` is the smallest id that they lead to."""
        shards = [pickle.loads(graph) for graph in graphs["graph"]]
        (ids, copies, vectors, layers, _), (other_ids, other_copies, other_vectors, other_layers, _) = shards[0], shards[-1]
        found = Graph(other_vectors, other_layers).matches(vectors, least)
        if len(shards) == 1:
            found |= _transposed(found, len(ids))
            own = np.arange(len(ids))
            found[own, own // 8] |= (128 >> own % 8).astype(np.uint8)
        else:
            found |= _transposed(Graph(vectors, layers).matches(other_vectors, least), len(ids))
        links, other_links, group, other_group = _summary(found, copies, other_copies)
        if len(shards) == 1:
            answers = pd.DataFrame({"id": ids, "links": links - copies, "group": group})
        else:
            answers = pd.DataFrame(
                {
                    "id": np.concatenate([ids, other_ids]),
                    "links": np.concatenate([links, other_links]),
                    "group": np.concatenate([group, other_group]),
                }
            )
        answers["tied_to"] = answers.groupby("group")["id"].transform("min")
        return answers[["id", "links", "tied_to"]]

    return visit


def _deal(centres: dict[str, np.ndarray], least: float):
    """Adds each vector's ``cell``, that of the nearest centre, and the cells ``near`` enough to search.

    Two matching vectors are at most ``reach`` apart.  If they lie on two sides of a border,
    one of them is within half of that of the border.
    """
    reach = np.sqrt(max(2 - 2 * least, 0)) + 1e-6

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for family, rows in batch.groupby("family"):
                if family not in centres:
                    yield rows.assign(cell=0, near=[[]] * len(rows))
                    continue
                points = centres[family]
                near = _unit(rows["vector"]) @ points.T
                cell = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
                close = near.max(axis=1)[:, None] - near <= reach / 2 * apart[cell] + 1e-7
                close[np.arange(len(rows)), cell] = False
                yield rows.assign(cell=cell, near=[np.flatnonzero(row) for row in close])

    return deal


def _cross(least: float):
    def cross(visitors: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        """Links between a shard and vectors of other cells, as ``_visit`` gives them."""
        if visitors.empty or graphs.empty:
            return pd.DataFrame({"id": [], "links": [], "tied_to": []}, dtype="int64")
        ids, copies, vectors, layers, near = pickle.loads(graphs["graph"].iloc[0])
        found = Graph(vectors, layers).matches(_unit(visitors["vector"]), least)
        # Where both vectors of a pair visit each other's cell, the pair counts in the cell of the smaller number.
        cell, homes = visitors["target"].iloc[0], visitors["cell"].to_numpy()
        own, searched = np.repeat(np.arange(len(ids)), [len(cells) for cells in near]), np.concatenate([*near, []])
        for home in np.unique(homes[homes < cell]):
            once = np.ones(len(ids), bool)
            once[own[searched == home]] = False
            found[homes == home] &= np.packbits(once)
        links, own_links, group, own_group = _summary(found, visitors["copies"].to_numpy(), copies)
        answers = pd.DataFrame(
            {
                "id": np.concatenate([visitors["id"], ids]),
                "links": np.concatenate([links, own_links]),
                "group": np.concatenate([group, own_group]),
            }
        )
        answers = answers[answers["links"] > 0]
        return answers.assign(tied_to=answers.groupby("group")["id"].transform("min"))[["id", "links", "tied_to"]]

    return cross


def _summary(found: np.ndarray, copies: np.ndarray, other_copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links of each row and column of the packed bits ``found``, copies counted, and the groups that they form."""
    rows, columns = len(copies), len(other_copies)
    links, other_links = np.zeros(rows, np.int64), np.zeros(columns, np.int64)
    group, other_group = columns + np.arange(rows), np.arange(columns)
    first = np.full(rows, -1)
    for row in np.flatnonzero(found.any(axis=1)):
        nodes = np.flatnonzero(np.unpackbits(found[row], count=columns))
        links[row] = other_copies[nodes].sum()
        other_links[nodes] += copies[row]
        first[row] = nodes[0]
        joined = other_group[nodes]
        if (joined != joined[0]).any():
            other_group[np.isin(other_group, joined)] = joined[0]
    group[first >= 0] = other_group[first[first >= 0]]
    return links, other_links, group, other_group


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least_cosine: float = 0.98,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link if their labels are equal and their cosine is at least
    ``least_cosine``.  ``n_links`` counts a row's links, ``component_id`` is the
    smallest id that links lead to, and one row of each component is kept.  A
    null label, and a vector that is null, empty, zero or not finite throughout,
    links with nothing, as do vectors of different sizes.  Repeated rows count as
    links of each other.  Other columns are ignored.
    """
    folder = new_run_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False)
    )
    family = F.concat_ws(":", F.size("vector"), "label")
    member = rows.where(usable).select("id", "vector", family.alias("family"))
    classes = member.groupBy("family", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # One vector in so many is a centre, whatever the size of its label.
    chosen = member.where(F.pmod(F.xxhash64("id"), F.lit(SHARD_ROWS)) == 0).select("family", "vector").distinct().toPandas()
    centres = {family: _unit(points) for family, points in chosen.groupby("family")["vector"] if len(points) >= LEAST_CENTRES}
    in_cells = classes.withColumnRenamed("first", "id").mapInPandas(
        _deal(centres, least_cosine), "family string, vector array<double>, id long, copies long, cell int, near array<int>"
    )
    in_cells = materialize(in_cells, f"{folder}/cells")
    sizes = in_cells.groupBy("family", "cell").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    sizes = materialize(sizes, f"{folder}/sizes")
    dealt = in_cells.join(F.broadcast(sizes), ["family", "cell"]).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), "shards").cast("int"))
    place = F.concat_ws("/", "family", "cell")
    graphs = materialize(
        dealt.withColumn("place", place)
        .groupBy("place", "shard")
        .applyInPandas(_build, "family string, shard int, shards int, graph binary"),
        f"{folder}/graphs",
    )
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    inside = (
        graphs.withColumn("other", every)
        .groupBy("family", F.least("shard", "other"), F.greatest("shard", "other"))
        .applyInPandas(_visit(least_cosine), "id long, links long, tied_to long")
    )
    inside = materialize(inside, f"{folder}/inside")
    visitors = in_cells.select("family", "cell", "id", "copies", "vector", F.explode("near").alias("target"))
    # A shard's visitors come in parts that are no larger than a shard.
    parts = materialize(
        visitors.groupBy("family", F.col("target").alias("cell")).agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts")),
        f"{folder}/parts",
    ).join(sizes, ["family", "cell"]).select("family", F.col("cell").alias("target"), place.alias("place"), "shards", "parts")
    calls = visitors.join(F.broadcast(parts), ["family", "target"]).select(
        "place", "target", "cell", "id", "copies", "vector", every.alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(2)), "parts").cast("int").alias("part"),
    )
    hosts = graphs.withColumnRenamed("family", "place").join(F.broadcast(parts.select("place", "parts")), "place").select(
        "place", "shard", "graph", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    keys = ["place", "shard", "part"]
    across = calls.groupBy(*keys).cogroup(hosts.groupBy(*keys)).applyInPandas(_cross(least_cosine), "id long, links long, tied_to long")
    visits = inside.unionAll(materialize(across, f"{folder}/across"))
    groups = connected_components(visits.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    found = (
        visits.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(groups, F.col("id") == F.col("node"), "left")
        .join(in_cells, "id")
        .select("family", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = member.join(found, ["family", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
