"""Merging is idempotent and resumable; streams end where batch jobs do."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort.jobs import feed
from shelfsort.operators.products import current_products
from shelfsort.operators.requests import dedupe_requests
from shelfsort.plans.current_table import CurrentProductsTable, load_files_in_order
from shelfsort.schema import REQUEST_SCHEMA
from shelfsort.sources.tables import load_table, stream_table


def _same(a, b):
    return sorted(a.collect(), key=str) == sorted(b.select(*a.columns).collect(), key=str)


def test_merge_twice_changes_nothing(spark, sf0001, tmp_path):
    feed_rows = load_table(spark, sf0001, "products")
    table = CurrentProductsTable(spark, f"{tmp_path}/current")
    table.merge(feed_rows, "all")
    once = table.read().collect()
    table.merge(feed_rows, "all-again")
    assert sorted(once, key=str) == sorted(table.read().collect(), key=str)


def test_stopped_load_resumes_to_the_batch_result(spark, sf0001, tmp_path):
    feed_rows = load_table(spark, sf0001, "products")
    first = [r[0] for r in feed_rows.select("feed_file").distinct().orderBy("feed_file").limit(12).collect()]
    last = feed_rows.agg(F.max("feed_file")).first()[0]
    rows = feed_rows.filter(F.col("feed_file").isin([*first, last]))
    table = CurrentProductsTable(spark, f"{tmp_path}/current")
    load_files_in_order(table, rows.filter(F.col("feed_file").isin(first[:7])))  # a load that stopped after seven files
    assert table.merged_sources() == set(first[:7])
    before = {f for f in (tmp_path / "current").rglob("*.parquet")}
    resumed = load_files_in_order(table, rows)
    assert before <= {f for f in (tmp_path / "current").rglob("*.parquet")}
    assert table.merged_sources() == {*first, last}
    assert _same(resumed, current_products(rows))


def _copy_file(source, folder):
    """Let one more part file arrive in the folder of a table."""
    folder.mkdir(exist_ok=True)
    (folder / source.name).write_bytes(source.read_bytes())


def _arrivals(spark, folder, batches, stream_job):
    """Run ``stream_job`` anew after each of ``batches`` has arrived in ``folder``."""
    for rows in batches:
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/product_requests.parquet")
        stream_job(stream_table(spark, str(folder), "product_requests", REQUEST_SCHEMA))


def _receipts(spark):
    """Made up for the test: retries that carry other values than the first receipt."""
    day = "2026-03-0{} 10:00:00.{}"
    rows = [
        (1, day.format(1, 5), day.format(2, 25), "lr", "ZELT ROT", None, "A"),
        (1, day.format(1, 5), day.format(2, 3), "nb", "ZELT BLAU", "X", None),
        (2, day.format(1, 1), day.format(1, 2), "3", None, None, None),
        (2, day.format(1, 1), day.format(3, 1), "nb", "SPATEN", None, "B"),
        (3, day.format(1, 1), day.format(1, 1), None, "", "", ""),
        (3, day.format(1, 1), day.format(1, 1), None, "", "", ""),
        (4, day.format(4, 1), day.format(4, 2), " NB ", "SPATEN", None, "B"),
    ]
    columns = "request_id long, sent_at string, received_at string, algorithm string, main_text string, add_text string, manufacturer string"
    frame = spark.createDataFrame(rows, columns)
    return frame.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("sent_at", "received_at")})
