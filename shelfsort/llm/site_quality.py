"""Quality of documents from their texts and from the company they keep.

A logistic classifier, fitted on a bounded sample of labelled documents, gives
the evidence of each text.  Hierarchical empirical Bayes adds what is known of
its site: mean evidence is summed by path and host, a host's mean is shrunk
towards the mean of all documents and a path's towards its host's, the more the
fewer documents it has.  How much, follows from how far sites differ beyond what the
spread of documents within sites explains.  The site's log-odds, relative to all
documents, are added to the text's; a text's own evidence is left out of its site's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from shelfsort.workspace import materialize, new_run_dir

#: Labelled documents that the classifier is fitted on, at most about.
SAMPLE_ROWS = 20_000
#: Evidence is kept this far from 0 and 1.
MARGIN = 1e-6


def text_features(text: str) -> list[float]:
    """Shares that tell prose from repetition, shouting, tables and lists."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    blocks = [words[at : at + 100] for at in range(0, len(words), 100)]
    return [
        float(np.log1p(len(words))),
        sum(len(set(block)) for block in blocks) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(map(str.isupper, words)) / n,
        (text.count("!") + text.count("?")) / n,
        sum(text.count(mark) for mark in "|{}<>=#*_\\") / n,
        sum(map(text.count, "0123456789")) / chars,
        len(text) / n / 10,
    ]


def _features(text: str) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return array_to_vector(F.arrow_udf(compute, "array<double>")(F.col(text)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> LogisticRegressionModel:
    """Fit on about ``SAMPLE_ROWS`` documents with a 0/1 ``quality`` in ``labels``, chosen by a hash of their ids."""
    labels = labels.select(id_column, F.col("quality").cast("double").alias("label")).dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's ids are bounded by SAMPLE_ROWS; sending them round spares a shuffle of all texts.
    sample = docs.select(id_column, text).join(F.broadcast(chosen), id_column).select(_features(text).alias("features"), "label")
    folder = new_run_dir(docs.sparkSession, "quality")
    return LogisticRegression(regParam=0.001).fit(materialize(sample, f"{folder}/sample"))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), p))
    return F.ln(p / (1 - p))


def strength(groups: DataFrame, prior: str) -> float:
    """Documents that the prior mean is worth, by the method of moments.

    ``groups`` has ``n``, ``total`` and ``squares`` of the evidence of each group.  The
    variance within groups, divided by that of the groups' true means, is the answer.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("total") ** 2 / F.col("n") - 2 * F.col(prior) * F.col("total") + F.col(prior) ** 2 * F.col("n")).alias("between"),
        F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("within"),
    ).first()
    if not row["n"] or row["n"] == row["groups"]:
        return 1.0
    within = max(row["within"], 0.0) / (row["n"] - row["groups"])
    means = (row["between"] - within * row["groups"]) / row["n"]
    return float(min(1e6, max(1e-3, within / max(means, 1e-9))))


def score_quality(
    docs: DataFrame,
    model: LogisticRegressionModel,
    host: Column,
    path: Column,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(id, evidence, host_quality, path_quality, quality, kept)`` for every row.

    ``evidence`` is the text's own probability of good quality, the next two are
    the shrunken means of its site, ``quality`` combines them and ``kept`` says
    whether it is at least one half.  Null hosts or paths form a site of their
    own, null texts count as empty, repeated rows are each judged and counted.
    """
    features = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        _features(text).alias(model.getFeaturesCol()),
    )
    judged = model.transform(features).select(
        "id", "host", "path", vector_to_array(model.getProbabilityCol())[1].alias("evidence")
    )
    folder = new_run_dir(docs.sparkSession, "quality")
    judged = materialize(judged, f"{folder}/evidence")

    paths = materialize(
        judged.groupBy("host", "path").agg(
            F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")
        ),
        f"{folder}/paths",
    )
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).withColumn("prior", F.lit(overall))
    weight = strength(hosts, "prior")
    hosts = hosts.select("host", ((F.col("total") + weight * overall) / (F.col("n") + weight)).alias("host_quality"))
    paths = paths.join(hosts, "host")
    weight = strength(paths, "host_quality")
    sites = paths.select(
        "host",
        "path",
        "host_quality",
        "n",
        "total",
        ((F.col("total") + weight * F.col("host_quality")) / (F.col("n") + weight)).alias("path_quality"),
    )
    others = (F.col("total") - F.col("evidence") + weight * F.col("host_quality")) / (F.col("n") - 1 + weight)
    odds = _log_odds(F.col("evidence")) + _log_odds(others) - _log_odds(F.lit(overall))
    return (
        judged.join(sites, ["host", "path"])
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(
            F.col("id").alias(id_column), "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= 0.5).alias("kept")
        )
    )
