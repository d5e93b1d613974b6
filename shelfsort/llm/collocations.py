"""Phrases whose words belong together, the most tightly bound ones per language.

Words and pairs are counted throughout.  Longer phrases are grown from shorter
ones, the most promising first.  A phrase is no more frequent than its prefix, so
the prefix's count bounds the score of everything that begins with it.  Only
prefixes whose bound reaches a floor are extended.  The floor starts at the score
of the pair ranked ``AHEAD * top`` and is lowered for languages in which fewer than
``top`` phrases reach it and survive; for the others, nothing below it can matter.

Each growth step is one scan of the texts with the prefixes at hand.  These come in
blocks of bounded size, one scan for each block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfsort.workspace import materialize, new_run_dir

#: The score of a phrase whose parts occur nowhere else.
FULL_SCORE = 1_000_000
#: The first floor lies at the pair of this many times the rank asked for; each further one at ``WIDER`` times that.
AHEAD, WIDER = 2, 8
#: Prefixes sent to the texts at a time, and different phrases that a task counts before it passes them on.
FRONTIER, HELD = 500_000, 150_000

_END = b"\n"  # parts the pieces of a text; no word holds it
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 9 * _END)


def words_of(text: bytes) -> list[bytes]:
    """Words with A-Z lowered; a line feed stands where punctuation or a line end parts two pieces."""
    return list(filter(None, text.translate(_LOWER).replace(_END, b" \n ").split(b" ")))


def _count(docs: DataFrame, grams) -> DataFrame:
    """``(lang, phrase, n)``: how often ``grams(lang, words)`` gives each phrase."""

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            phrases = pa.array(list(own), pa.binary()).cast("string")
            found = pa.RecordBatch.from_pydict(
                {"lang": pa.repeat(lang, len(own)), "phrase": phrases, "n": pa.array(list(own.values()), pa.int64())}
            )
            yield found.filter(pc.invert(pc.match_substring(phrases, "\n")))

    def count(batches):
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = words_of(text.as_buffer().to_pybytes())
                for start in range(0, len(words), HELD):  # neighbouring stretches share the words of a phrase across the cut
                    for phrases in grams(lang, words, start, start + HELD):
                        counts[lang].update(phrases)
                    if sum(map(len, counts.values())) > HELD:
                        yield from rows(counts)
                        counts.clear()
        yield from rows(counts)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words_and_pairs(lang: str, words: list[bytes], start: int, end: int):
    own = words[start:end]
    yield own
    yield map(b" ".join, zip(own, words[start + 1 : end + 1]))
    yield {b"": len(own) - own.count(_END)}  # all words of the language


def _grow(docs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """Frequent phrases that a word makes of those ``wanted``: ``(lang, phrase, before)`` rows.

    The word comes before the phrase if ``before`` is true, else after it.
    """
    wanted = materialize(wanted.distinct(), f"{new_run_dir(docs.sparkSession, 'collocations')}/frontier")
    blocks = wanted.count() // FRONTIER + 1
    grown = [_count(docs, _extensions(wanted.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == k))) for k in range(blocks)]
    return reduce(DataFrame.unionAll, grown).where(F.col("n") >= least).distinct()


def _extensions(wanted: DataFrame):
    known: dict[str, dict[int, tuple[set[bytes], set[bytes]]]] = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for row in wanted.toLocalIterator():
        phrase = row["phrase"].encode()
        known[row["lang"]][phrase.count(b" ") + 1][row["before"]].add(phrase)
    known = {lang: dict(sizes) for lang, sizes in known.items()}

    def grams(lang: str, words: list[bytes], start: int, end: int):
        for size, (first, last) in known.get(lang, {}).items():
            own = words[start : end + size]
            parts = list(map(b" ".join, zip(*(own[k:] for k in range(size)))))
            yield [a + b" " + word for a, b, word in zip(parts, parts[1:], own[size:]) if a in first or b in last]

    return grams


def _after(phrases: DataFrame) -> DataFrame:
    return phrases.select("lang", "phrase", F.lit(False).alias("before"))


def _before(phrases: DataFrame) -> DataFrame:
    return phrases.select("lang", "phrase", F.lit(True).alias("before"))


def _ratio(a: Column, total: Column) -> Column:
    """``2 * FULL_SCORE * a / total``, rounded down; the product may exceed 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2 * FULL_SCORE), total.cast("decimal(21,0)"))


def _score(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score, bound)`` of phrases whose parts are all in ``counts``.

    ``bound`` is the most that a longer phrase with this beginning can score.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", (F.size("words") - 1).alias("cuts"),
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).withColumn("score", _ratio(F.col("a"), F.col("l") + F.col("r")))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return (
        scored.groupBy("lang", "phrase", "a", "cuts")
        .agg(lowest, F.count("*").alias("known"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"))
        .where("known = cuts")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", _ratio(F.col("a"), F.col("first") + F.col("a")).alias("bound"))
    )


def _floors(scored: DataFrame, rank: int) -> DataFrame:
    """``(lang, floor)``: the score at ``rank``, or 0 where there are fewer."""
    levels = scored.groupBy("lang", "score").agg(F.count("*").alias("n"))  # at most FULL_SCORE + 1 for each language
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return levels.withColumn("reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("score"))), F.lit(0)).alias("floor")
    )


def _survivors(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one that is a word longer.

    A phrase of several more words that holds one that often implies one that is a word longer and does so too.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    holders = longer.select("lang", F.explode(F.transform(inner, lambda w: F.array_join(w, " "))).alias("phrase"), "n")
    most = holders.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    rarely = F.col("held").isNull() | (F.col("held").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80)
    return scored.join(most, ["lang", "phrase"], "left").where(rarely).drop("held")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by score.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of the two parts of its weakest cut), ``n`` (all words of the language)
    and ``score``: ``2 * FULL_SCORE * a / (l + r)``, rounded down.  Phrases lie within
    a piece of text free of punctuation and occur ``least`` times or more; one that
    is part of a longer phrase in four fifths of its places is left out.  Equal scores
    go by ``a``, then by phrase.

    A null language counts as ``und``.  Null and empty texts have no words, repeated
    rows count each time, and other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    counts = materialize(_count(docs, _words_and_pairs).where((F.col("n") >= least) | (F.col("phrase") == "")), f"{folder}/pairs")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase <> ''")
    pairs = counts.where(F.contains("phrase", F.lit(" ")))
    scored = materialize(_score(pairs, counts), f"{folder}/scored_pairs")

    settled, rank, step = [], AHEAD * top, 0
    while True:
        floors = materialize(_floors(scored, rank), f"{folder}/{step}/floors")
        found = materialize(_settle(docs, counts, scored.join(F.broadcast(floors), "lang"), least, f"{folder}/{step}"), f"{folder}/{step}/found")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        done = floors.join(enough, "lang", "left").where((F.col("found") >= top) | (F.col("floor") == 0)).select("lang")
        done = materialize(done, f"{folder}/{step}/settled")
        settled.append(found.join(F.broadcast(done), "lang", "left_semi"))
        scored = scored.join(F.broadcast(done), "lang", "left_anti")
        if scored.isEmpty():
            break
        docs, rank, step = docs.join(F.broadcast(done), "lang", "left_anti"), WIDER * rank, step + 1

    best = reduce(DataFrame.unionAll, settled)
    best = best.join(F.broadcast(_floors(best, top)), "lang").where("score >= floor")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def _settle(docs: DataFrame, counts: DataFrame, pairs: DataFrame, least: int, folder: str) -> DataFrame:
    """All phrases that survive with a score of at least their language's ``floor``."""
    floors = pairs.select("lang", "floor").distinct()
    promising, good = pairs.where("bound >= floor"), pairs.where("score >= floor")
    threes = materialize(_grow(docs, _after(promising).unionAll(_before(good)), least), f"{folder}/threes")

    scored_threes = materialize(_score(threes, counts).join(F.broadcast(floors), "lang"), f"{folder}/scored_threes")
    promising_threes, good_threes = scored_threes.where("bound >= floor"), scored_threes.where("score >= floor")
    # The last three words of a phrase of four may be a phrase that was not promising itself.
    tails = promising_threes.select("lang", F.substring_index("phrase", " ", -2).alias("phrase"))
    tails = tails.join(promising, ["lang", "phrase"], "left_anti")
    grown = materialize(_grow(docs, _after(promising_threes).unionAll(_before(good_threes)).unionAll(_after(tails)), least), f"{folder}/fours")
    fours, parts = grown.where(F.size(F.split("phrase", " ")) == 4), counts.unionAll(threes.unionAll(grown).distinct())
    good_fours = _score(fours, parts).join(F.broadcast(floors), "lang").where("score >= floor")

    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return (
        _survivors(good.select(columns), threes)
        .unionAll(_survivors(good_threes.select(columns), fours))
        .unionAll(good_fours.select(columns))
    )
