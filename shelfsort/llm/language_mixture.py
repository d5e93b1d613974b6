"""Languages of a text and their shares, by expectation-maximisation.

Byte-trigram frequencies are learned per language from a bounded sample of
labelled texts.  A text is read as stretches of ``STRETCH`` bytes, each written
in one language of the text's mixture.  Expectation-maximisation estimates the
shares; the number of languages is the one with the best log-likelihood after a
penalty for each further language.  The most frequent language is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfsort.llm.buffers import pieces

UNKNOWN = "und"
SLOTS = 1 << 16
STRETCH = 64
STEPS = 10
#: Log-likelihood that each further language must gain, times log(stretches + 1).
PENALTY = 4.0
SMOOTHING = 0.5

# Letters a-z and bytes of other scripts count as they are, A-Z are lowered, all else is a blank.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[slot, k]`` is the log-probability of a trigram slot in ``languages[k]``."""

    languages: list[str]
    weights: np.ndarray


def trigram_slots(data: bytes) -> np.ndarray:
    """The slot of each byte trigram; trigrams of blanks alone get slot 0."""
    b = _FOLD[np.frombuffer(data, np.uint8)]
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    slots = (codes * np.uint32(2654435761)) >> np.uint32(16)
    slots[codes == 0x202020] = 0
    return slots


def fit_languages(labelled: DataFrame, text: str, lang: str, rows_per_language: int = 1000) -> LanguageModel:
    """Learn from about ``rows_per_language`` different whole texts of each language.

    The sample is chosen by a hash of the text, so the same rows give the same
    model under any partitioning.  Copies of a text count once.  Rows with a null text or language teach
    nothing.  The model is at most ``SLOTS`` numbers per language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().withColumn("hash", F.xxhash64("text"))
    sizes = {row["lang"]: row["count"] for row in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)))
    chosen = F.pmod("hash", F.lit(1_000_000)) < F.try_element_at(shares, F.col("lang")) * 1_000_000
    different = rows.where(chosen if sizes else F.lit(False)).dropDuplicates(["lang", "hash"])
    sample = different.select("lang", F.lower("text").alias("text"))

    def count(batches):
        for batch in batches:
            texts, langs = batch.column("text"), np.array(batch.column("lang").to_pylist(), object)
            for name in set(langs):
                found = np.zeros(SLOTS, np.int64)
                for piece in pieces(texts.filter(pa.array(langs == name))):
                    found += np.bincount(trigram_slots(b"  ".join([b"", *piece, b""])), minlength=SLOTS)
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([name] * len(used), pa.string()), "slot": pa.array(used), "n": pa.array(found[used])}
                )

    counts = (
        sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(counts["lang"].unique())
    n = np.full((SLOTS, len(languages)), SMOOTHING)
    n[counts["slot"], pd.Index(languages).get_indexer(counts["lang"])] += counts["n"]
    weights = np.log(n / n.sum(axis=0)) if languages else n
    weights[0] = 0
    return LanguageModel(languages, weights.astype(np.float32))


def mixtures(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Shares of the chosen languages, one row per text and one column per language."""
    joined = b"  ".join([*texts, b""])
    lengths = np.array([len(t) + 2 for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    n = -(-(lengths - 2) // STRETCH).clip(max=-1)
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    owner = np.repeat(np.arange(len(texts)), n)
    cuts = starts[owner] + STRETCH * (np.arange(len(owner)) - first[owner])
    slots = trigram_slots(joined + b"  ")
    fit = np.add.reduceat(model.weights[slots], cuts, axis=0)

    shares, best = _estimate(fit, first, owner, n, np.ones((len(texts), len(model.languages)), bool))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best -= PENALTY * (len(model.languages) - 1) * np.log(n + 1)
    for size in range(len(model.languages) - 1, 0, -1):
        fewer, gain = _estimate(fit, first, owner, n, rank < size)
        gain -= PENALTY * (size - 1) * np.log(n + 1)
        better = gain >= best
        shares[better], best[better] = fewer[better], gain[better]
    return shares


def _estimate(fit, first, owner, n, allowed) -> tuple[np.ndarray, np.ndarray]:
    """Shares and log-likelihood of the mixture of the ``allowed`` languages."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS if allowed.sum(axis=1).max() > 1 else 1):
        with np.errstate(divide="ignore"):
            joint = fit + np.log(shares)[owner]
        top = joint.max(axis=1, keepdims=True)
        np.exp(joint - top, out=joint)
        total = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / total, first, axis=0) / n[:, None]
    return shares, np.add.reduceat((top + np.log(total))[:, 0], first)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """``docs`` with a struct column ``output``: ``lang``, ``score`` and ``shares``.

    ``lang`` is the language with the largest share, ``score`` that share (0 to
    1) and ``shares`` a map of the languages found.  A text that is null or has
    no letter, or an empty model, gives ``und`` with score 0.  A column of the
    name ``output`` is replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts):
            if not model.languages:
                out += [{"lang": UNKNOWN, "score": 0.0, "shares": []}] * len(piece)
                continue
            for row in mixtures(model, piece):
                found = [(model.languages[k], float(row[k])) for k in np.argsort(-row, kind="stable") if row[k] > 0]
                out.append({"lang": found[0][0], "score": min(1.0, found[0][1]), "shares": found})
        return pa.array(out, kind)

    kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "shares": pa.map_(pa.string(), pa.float64())})
    # Not deterministic as far as the optimiser knows: it would run the function again for a filter on its result.
    found = F.arrow_udf(predict, "lang string, score double, shares map<string,double>").asNondeterministic()(F.lower(text))
    nothing = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.expr("cast(map() as map<string,double>)").alias("shares")
    )
    return docs.withColumn(output, F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(nothing))
