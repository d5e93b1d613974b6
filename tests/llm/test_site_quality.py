"""Quality on held-out labels, shrinkage of sparse sites, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from shelfsort.llm.site_quality import fit_quality, score_quality, strength


def test_held_out_labels_and_shrinkage(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 2 = 0"))
    bad = labels.where("quality = 0").select("doc_id", F.lit(1).alias("bad"))
    # A site with three documents, all of them poor, and one with many.
    by_id = Window.partitionBy("bad").orderBy("doc_id")
    sites = docs.join(bad, "doc_id", "left").withColumn("poor", F.row_number().over(by_id) <= 3)
    host = F.when(F.col("bad").isNotNull() & F.col("poor"), "small").otherwise("large")
    scored = score_quality(sites, model, host=host, path=F.lit("/")).cache()
    truth = scored.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert truth.agg(F.avg((F.col("kept").cast("int") == labels["quality"]).cast("int"))).first()[0] > 0.97
    means = [r[0] for r in scored.select(F.round("host_quality", 9)).distinct().orderBy(F.round("host_quality", 9)).collect()]
    overall = scored.agg(F.avg("evidence")).first()[0]
    assert len(means) == 2 and 0.05 < means[0] < overall and abs(means[1] - overall) < 0.01


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (6, 0), (7, 1), (2, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(odd_docs, labels)
    scored = score_quality(odd_docs, model, host=F.col("source"), path=F.col("lang"))
    assert scored.where("quality between 0 and 1").count() == 11
    assert score_quality(no_docs, model, host=F.col("source"), path=F.col("lang")).count() == 0


def test_shrunken_means_are_nearer_the_truth(spark):
    random = np.random.default_rng(3)
    truth = np.where(np.arange(2000) % 2, 0.3, 0.7)
    evidence = truth[:, None] + random.uniform(-0.2, 0.2, (2000, 4))
    rows = [(4, float(e.sum()), float((e**2).sum()), 0.5) for e in evidence]
    weight = strength(spark.createDataFrame(rows, "n long, total double, squares double, prior double"), "prior")

    raw, within = evidence.mean(axis=1), evidence.var(axis=1, ddof=1).mean()
    assert weight == pytest.approx(within / (((raw - 0.5) ** 2).mean() - within / 4))
    shrunk = (evidence.sum(axis=1) + weight * 0.5) / (4 + weight)
    error = [((means - truth) ** 2).mean() for means in (shrunk, raw, np.full(2000, 0.5))]
    assert error[0] < min(error[1:])
