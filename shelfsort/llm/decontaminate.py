"""Benchmark passages inside documents, by a prefix-filtered set join.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of a
shorter item.  A document that holds a window holds all of its shingles, so one
shingle per window is a sufficient join prefix; the rarest in the documents
gives the fewest candidates.  Documents are read twice: to count the benchmark's
shingles, then to join their own shingles with the prefix index.  A candidate
must leave room for the window before and after the shingle within the document
(positional and length bound), and its words are compared one by one.

The index goes to the documents, not the other way round: it is built from
blocks of the benchmark of bounded size, one scan for each block, so neither the
benchmark nor a frequent passage can outgrow a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfsort.llm.buffers import pieces
from shelfsort.workspace import materialize, new_run_dir

WINDOW = 13
SHINGLE = 5
#: Bytes of benchmark text indexed at a time.
BLOCK_BYTES = 8 << 20
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20

# Digits, letters with A-Z lowered, and bytes of other scripts make up words.
_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_FILTER_BITS = np.uint64(44)


class Words:
    """The words of some texts: where they are, their hashes, and each text's range."""

    def __init__(self, texts: list[bytes]):
        self.data = _FOLD[np.frombuffer(b"\0".join([b"", *texts, bytes(8)]), np.uint8)]
        edges = np.flatnonzero(np.diff(self.data != 0)) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        cuts = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.ranges = np.searchsorted(self.starts, cuts)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Words are hashed eight bytes at a time, all words together."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        length = self.ends - self.starts
        hashes = _scramble(eight[self.starts] & _LOW_BYTES[np.minimum(length, 8)])
        done, longer = 8, np.flatnonzero(length > 8)
        while len(longer):
            left = length[longer] - done
            more = eight[self.starts[longer] + done] & _LOW_BYTES[np.minimum(left, 8)]
            hashes[longer] = _scramble(hashes[longer] + more)
            done, longer = done + 8, longer[left > 8]
        return hashes

    def shingles(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words, texts run together."""
        count = max(0, len(self.hashes) - size + 1)
        mixed = self.hashes[:count].copy()
        for k in range(1, size):
            mixed = mixed * _STEP + self.hashes[k : count + k]
        return _scramble(mixed)

    def words(self, first: int, last: int) -> list[bytes]:
        return [self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last])]


def _scramble(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ (x >> np.uint64(29))) * _STEP


@dataclass(frozen=True)
class Lookup:
    """Sorted shingle hashes behind a bit table that turns most others away."""

    keys: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(keys: np.ndarray) -> Lookup:
        bits = np.zeros(1 << 64 - int(_FILTER_BITS), bool)
        bits[keys >> _FILTER_BITS] = True
        return Lookup(np.unique(keys), bits)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are keys, and which keys they are."""
        at = np.flatnonzero(self.bits[hashes >> _FILTER_BITS])
        key = np.searchsorted(self.keys, hashes[at]).clip(max=len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


class Windows:
    """The windows of a block of benchmark items, with their candidate shingles."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.ids = [item for item, _ in items]
        words = Words([text for _, text in items])
        self.words = words.words(0, len(words.starts))
        first, last = words.ranges[:-1], words.ranges[1:]
        size = last - first
        n = np.where(size >= WINDOW, size - WINDOW + 1, np.minimum(size, 1))
        self.item = np.repeat(np.arange(len(items)), n)
        self.start = np.arange(len(self.item)) - np.repeat(np.cumsum(n) - n - first, n)
        self.length = np.minimum(size, WINDOW)[self.item]
        # An item that repeats itself has each different window once, or every place would meet all of its repeats.
        whole = {int(s): words.shingles(int(s)) for s in np.unique(self.length)}
        content = np.array([whole[n][at] for n, at in zip(self.length.tolist(), self.start.tolist())], np.uint64)
        first = np.sort(np.unique(np.stack([self.item.astype(np.uint64), content]), axis=1, return_index=True)[1])
        self.item, self.start, self.length = self.item[first], self.start[first], self.length[first]
        self.shingle = np.minimum(self.length, SHINGLE)
        self.hashes = {int(s): words.shingles(int(s)) for s in np.unique(self.shingle)}

    def lookups(self) -> dict[int, Lookup]:
        """All shingles of the windows, by shingle size."""
        found = {}
        for size, hashes in self.hashes.items():
            own = self.shingle == size
            inside = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(inside, self.start[own], 1)
            np.add.at(inside, self.start[own] + self.length[own] - size + 1, -1)
            found[size] = Lookup.of(hashes[np.cumsum(inside)[:-1] > 0])
        return found

    def prefixes(self, counts: dict[int, np.ndarray], lookups: dict[int, Lookup]) -> PrefixIndex:
        """The rarest shingle of each window, given each key's count."""
        offset = np.zeros(len(self.start), np.int64)
        for length in np.unique(self.length):
            own, size = self.length == length, int(min(length, SHINGLE))
            at = self.start[own][:, None] + np.arange(length - size + 1)
            key = np.searchsorted(lookups[size].keys, self.hashes[size][at])
            offset[own] = counts[size][key].argmin(axis=1)
        parts = {}
        for size, hashes in self.hashes.items():
            own = np.flatnonzero(self.shingle == size)
            prefix = hashes[self.start[own] + offset[own]]
            order = np.argsort(prefix, kind="stable")
            lookup = Lookup.of(prefix)
            parts[size] = (lookup, own[order], np.searchsorted(prefix[order], np.append(lookup.keys, lookup.keys[-1:])))
            parts[size][2][-1] = len(own)
        return PrefixIndex(self.ids, self.words, self.item, self.start, self.length, offset, parts)


@dataclass(frozen=True)
class PrefixIndex:
    """Windows by prefix shingle: ``parts[size]`` has the keys, the windows in key order and each key's first."""

    ids: list[str]
    words: list[bytes]
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    offset: np.ndarray
    parts: dict[int, tuple[Lookup, np.ndarray, np.ndarray]]

    def passages(self, texts: list[bytes]) -> list[dict]:
        """For each text its number of words, and where windows of which items occur."""
        words = Words(texts)
        spans: dict[tuple[int, int], list[list[int]]] = {}
        for text, start, window in sorted(self._candidates(words)):
            length, own = int(self.length[window]), int(self.start[window])
            if words.words(start, start + length) == self.words[own : own + length]:
                found = spans.setdefault((text, int(self.item[window])), [[start, start]])
                if start > found[-1][1]:
                    found.append([start, start])
                found[-1][1] = max(found[-1][1], start + length)
        out = [{"n_words": int(n), "passages": []} for n in np.diff(words.ranges)]
        for (text, item), found in spans.items():
            first = int(words.ranges[text])
            out[text]["passages"] += [
                {"item": self.ids[item], "start": s - first, "end": e - first} for s, e in found if e > s
            ]
        return out

    def _candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """``(text, first word, window)`` where a prefix shingle fits with room for its window."""
        found = set()
        for size, (lookup, windows, firsts) in self.parts.items():
            at, key = lookup.find(words.shingles(size))
            n = firsts[key + 1] - firsts[key]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - firsts[key], n)
            at, window = np.repeat(at, n), windows[place]
            text = np.searchsorted(words.ranges, at, side="right") - 1
            start = at - self.offset[window]
            fits = (start >= words.ranges[text]) & (start + self.length[window] <= words.ranges[text + 1])
            found.update(zip(text[fits].tolist(), start[fits].tolist(), window[fits].tolist()))
        return found


def _count_shingles(docs: DataFrame, text: str, lookups: dict[int, Lookup]) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in all documents."""

    def count(batches):
        for batch in batches:
            for piece in pieces(batch.column(0)):
                words = Words(piece)
                for size, lookup in lookups.items():
                    key, n = np.unique(lookup.find(words.shingles(size))[1], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(key), pa.int64()), "key": key, "n": n})

    rows = docs.select(text).mapInArrow(count, "size long, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n"))
    counts = {size: np.zeros(len(lookup.keys), np.int64) for size, lookup in lookups.items()}
    for size, own in rows.toPandas().groupby("size"):
        counts[size][own["key"]] = own["n"]
    return counts


def _scan(index: PrefixIndex):
    passage = pa.struct({"item": pa.string(), "start": pa.int64(), "end": pa.int64()})
    kind = pa.struct({"n_words": pa.int64(), "passages": pa.list_(passage)})

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([found for piece in pieces(texts) for found in index.passages(piece)], kind)

    return F.arrow_udf(scan, "n_words long, passages array<struct<item:string,start:long,end:long>>")


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words`` and ``passages``.

    ``passages`` has an ``item`` (its id as text), and the ``start`` and ``end``
    of a run of document words that windows of the item cover, ends exclusive.
    Null and empty texts have no words and no passages; repeated rows are each
    judged.  A column of the name ``output`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        "text is not null"
    ).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    folder = new_run_dir(docs.sparkSession, "decontaminate")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        windows = Windows([(row["id"], row["text"].encode()) for row in block])
        lookups = windows.lookups()
        index = windows.prefixes(_count_shingles(docs, text, lookups) if lookups else {}, lookups)

        found = _scan(index)(F.col(text))
        if k:
            both = F.concat(F.col(output)["passages"], found["passages"])
            found = F.struct(F.col(output)["n_words"].alias("n_words"), both.alias("passages"))
        docs = docs.withColumn(output, found)
        if blocks > 1:
            docs = materialize(docs, f"{folder}/{k}")
    return docs


def words_hit(passages: Column) -> Column:
    """The number of words that lie in any of the ``passages``."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["upto"]))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["upto"], span["end"]).alias("upto"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, zero, add, lambda state: state["n"])


def is_contaminated(found: Column) -> Column:
    """Whether passages make up at least one word in ``ONE_IN`` of a document."""
    hit = words_hit(found["passages"])
    return (hit > 0) & (hit * ONE_IN >= found["n_words"])
