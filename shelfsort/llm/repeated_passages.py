"""Passages that an earlier document holds already, word for word.

A passage is a window of ``WINDOW`` consecutive words.  Of the phrases of ``PHRASE``
words in a window, the one with the smallest hash stands for it, so documents that
share a window share that phrase.  Phrases that stand for windows in several documents
are compiled into Aho-Corasick automata, one for each block of documents and of the
phrases that these hold, and every document is streamed through its automaton.  The
windows around each occurrence are then compared across all documents by 128-bit hashes.

For the automata, each word is one character, chosen by its hash.  Exact copies of a
document are told by their hash beforehand, so large groups of them cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from shelfsort.operators.joins import lookup_join
from shelfsort.workspace import materialize, new_run_dir

WINDOW, PHRASE = 50, 10
#: Phrases in an automaton, which takes about 50 bytes for each of their words.
COMPILED = 100_000

_STEPS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEY = ["place", "print"]


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int, step: np.uint64) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = max(0, len(hashes) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(size):
        mixed = mixed * step + hashes[k : k + count]
    mixed ^= mixed >> np.uint64(31)
    return mixed * step


def _letters(hashes: np.ndarray) -> str:
    """One character for each word; surrogates are passed over."""
    codes = (hashes % np.uint64(0x10000 - 0x800)).astype(np.uint16)
    return np.where(codes < 0xD800, codes, codes + np.uint16(0x800)).astype("<u2").tobytes().decode("utf-16-le")


def _extreme(values: np.ndarray, width: int, of) -> np.ndarray:
    """``of`` (minimum or maximum) each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = of(values[:-done], values[done:]), 2 * done
    left = width - done
    return of(values[:-left], values[left:]) if left else values


def standing_phrases(words: list[bytes], window: int) -> list[str]:
    """The phrases that stand for the windows of a text, as characters, each once."""
    if len(words) < window:
        return []
    hashes, width = _hashes(words), window - PHRASE + 1
    phrases = _runs(hashes, PHRASE, _STEPS[0])
    least = _extreme(phrases, width, np.minimum)
    # A phrase stands for a window if it is the least of one: the greatest least value around it is its own.
    around = _extreme(np.pad(least, width - 1), width, np.maximum)
    letters = _letters(hashes)
    return list({letters[at : at + PHRASE] for at in np.flatnonzero(around == phrases).tolist()})


def _phrases_column(text: str, window: int):
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([standing_phrases(_words(t), window) for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(find, "array<string>")(F.col(text))


def _automata(phrases: pa.Array) -> Iterator[tuple[range, ahocorasick.Automaton]]:
    """Blocks of documents, each with an automaton of all their phrases."""
    start, held = 0, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for end, own in enumerate(phrases, 1):
        for phrase in own.as_py():
            held.add_word(phrase)
        if len(held) >= COMPILED or end == len(phrases):
            held.make_automaton()
            yield range(start, end), held
            start, held = end, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)


def _windows_column(text: str, phrases: str, window: int):
    kind = pa.list_(pa.struct({"start": pa.int32(), "h1": pa.int64(), "h2": pa.int64()}))

    def locate(texts: pa.Array, phrases: pa.Array) -> pa.Array:
        found = []
        for block, automaton in _automata(phrases):
            for row in block:
                hashes = _hashes(_words(texts[row]))
                count = len(hashes) - window + 1
                near = np.zeros(count + 1, np.int64)
                for end, _ in automaton.iter(_letters(hashes)):
                    near[min(max(0, end + 1 - window), count)] += 1
                    near[min(end + 2 - PHRASE, count)] -= 1
                starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                h1, h2 = (_runs(hashes, window, step)[starts].view(np.int64).tolist() for step in _STEPS)
                found.append([{"start": s, "h1": a, "h2": b} for s, a, b in zip(starts.tolist(), h1, h2)])
        return pa.array(found, kind)

    return F.arrow_udf(locate, "array<struct<start:int,h1:long,h2:long>>")(F.col(text), F.col(phrases))


def _without_repeats(window: int):
    """Arrow function of a text and the starts of its repeated windows; a start of -1 stands for all of them."""
    spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    kind = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "removed": spans, "kept": pa.string()})

    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(texts, starts):
            words, removed = _words(text), []
            own = own.as_py() or []
            if own[:1] == [-1]:
                own = range(0, len(words) - window + 1)
            for start in own:
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = start + window
                else:
                    removed.append({"start": start, "end": start + window})
            kept, done = [], 0
            for span in removed:
                kept += words[done : span["start"]]
                done = span["end"]
            kept += words[done:]
            found.append({"n_words": len(words), "n_removed": len(words) - len(kept), "removed": removed, "kept": b" ".join(kept).decode()})
        return pa.array(found, kind)

    return F.arrow_udf(remove, "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept string")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, output: str = "repeats"
) -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words``, ``n_removed``, ``removed`` and ``kept``.

    Words end at ASCII blanks.  Each word that lies in a run of ``window`` words (at
    least ``PHRASE``) which also starts in a document of a smaller id is removed.
    ``removed`` lists the stretches of words taken out, ends exclusive; ``kept`` has
    the others, joined by blanks.  Documents are compared as they come in.

    Null and empty texts have no words.  A row without an id comes after all others.
    Rows that share an id never count as earlier than each other.  A column of the
    name ``output`` is replaced.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("place")
    texts = docs.select(place, F.xxhash64(text_column).alias("print"), F.col(text_column).alias("text")).where("text is not null")

    prints = materialize(texts.select("place", "print", F.xxhash64(F.lit(1), "text").alias("print2")), f"{folder}/prints")
    same = ["print", "print2"]
    earliest = materialize(prints.groupBy(same).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last"), f"{folder}/copied")
    copies = materialize(prints.join(earliest, same).where("place > first").select(_KEY).distinct(), f"{folder}/copies")
    originals = lookup_join(texts, copies, _KEY, "left_anti")

    phrases = materialize(originals.select(*_KEY, F.explode(_phrases_column("text", window)).alias("phrase")), f"{folder}/phrases")
    several = phrases.groupBy("phrase").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("phrase")
    shared = phrases.join(materialize(several, f"{folder}/several"), "phrase")
    shared = materialize(shared.groupBy(_KEY).agg(F.collect_set("phrase").alias("phrases")), f"{folder}/shared")

    holders = lookup_join(originals, shared.select(_KEY), _KEY, "left_semi").join(shared, _KEY)
    windows = holders.select(*_KEY, F.inline(_windows_column("text", "phrases", window)))
    windows = materialize(windows, f"{folder}/windows")
    hashes = ["h1", "h2"]
    firsts = windows.groupBy(hashes).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").drop("last")
    later = windows.join(materialize(firsts, f"{folder}/firsts"), hashes).where("place > first")
    starts = later.groupBy(_KEY).agg(F.array_sort(F.collect_set("start")).alias("starts"))
    starts = materialize(starts.unionAll(copies.withColumn("starts", F.array(F.lit(-1)))), f"{folder}/starts")

    row = F.struct(*(F.col(c) for c in docs.columns if c != output)).alias("row")
    found = lookup_join(docs.select(row, place, F.xxhash64(text_column).alias("print")), starts, _KEY, "left")
    return found.select("row.*", _without_repeats(window)(F.col(f"row.{text_column}"), F.col("starts")).alias(output))
