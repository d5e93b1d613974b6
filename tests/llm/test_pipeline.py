"""The stages on odd rows, one after another."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, odd_docs, data_root, tmp_path):
    docs, folder = odd_docs, str(data_root / "sf0.001")
    kept = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.dtypes == odd_docs.dtypes
        result.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept["language"] == {None, 1, 2, 7, 8, 9}
    assert kept["near duplicates"] == kept["decontamination"] == kept["secrets"] == kept["packing"] == {None, 1, 7, 8, 9}


def test_empty_table_passes_through(spark, no_docs, data_root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, str(data_root / "sf0.001")).count() == 0
