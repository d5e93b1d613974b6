"""Languages on held-out texts, mixed texts and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort.llm import jobs
from shelfsort.llm.language_mixture import fit_languages, identify_languages


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixed_text_has_both_languages(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = fit_languages(docs, "text", "lang")
    long = docs.where("length(text) > 3000")
    german = long.where("lang = 'de'").orderBy("doc_id").first()["text"][:3000]
    french = long.where("lang = 'fr'").orderBy("doc_id").first()["text"][:1500]
    row = identify_languages(spark.createDataFrame([(german + "\n" + french,)], "text string"), model).first()["language"]
    assert row["lang"] == "de" and set(row["shares"]) == {"de", "fr"}
    assert 0.55 < row["score"] < 0.8


def test_copies_teach_once(spark):
    texts = [("the mill by the river", "en"), ("a walk in the woods", "en"), ("die alte Mühle am Fluss", "de"), ("ein Weg im Wald", "de")]
    once = spark.createDataFrame(texts, "text string, lang string")
    copied = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    want, found = fit_languages(once, "text", "lang"), fit_languages(copied, "text", "lang", rows_per_language=10)
    assert found.languages == want.languages == ["de", "en"]
    assert (found.weights == want.weights).all()


def test_odd_rows(odd_docs, no_docs):
    model = fit_languages(odd_docs, "text", "lang")
    found = identify_languages(odd_docs, model, output="lang").select("doc_id", "lang.lang", "lang.score").collect()
    answers = {r["doc_id"]: r["lang"] for r in found}
    assert len(found) == 11 and all(0 <= r["score"] <= 1 for r in found)
    assert {k for k, v in answers.items() if v == "und"} == {3, 4, 5, 6}
    assert answers[7] == "de" and answers[1] == answers[2] == "en"
    empty = fit_languages(no_docs, "text", "lang")
    assert {r["language"]["lang"] for r in identify_languages(odd_docs, empty).collect()} == {"und"}
    assert identify_languages(no_docs, model).count() == 0
