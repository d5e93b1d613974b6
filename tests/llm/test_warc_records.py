"""Derived records: their contents, and a round trip through WARC files."""

from __future__ import annotations

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from shelfsort.llm.warc_records import derive_records, digest, read_html, write_warc

PAGE = """<!DOCTYPE html><html lang="en"><head><title>Tom &amp; Co</title><style>p{}</style><script>var t="</p>";</script>
</head><body><!-- <p>no</p> --><h1>Hello</h1><p>One <b>two</b>&nbsp;3 < 4</p><a href='/x?a=1&amp;b=2'>link</a></body></html>"""


def test_reading_a_page():
    assert read_html(PAGE) == ("Hello\nOne two 3 < 4\nlink", "Tom & Co", "en", ["/x?a=1&b=2"])
    assert read_html("a<script>never closed <p>") == ("a", "", "", [])
    assert read_html("<" * 200_000 + "a")[0].endswith("a")


def read_warc(folder: Path) -> list[tuple[dict, bytes]]:
    """Records of all files, by their declared lengths."""
    records = []
    for file in folder.glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            assert version == "WARC/1.1"
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert data[size : size + 4] == b"\r\n\r\n"
            records.append((headers, data[:size]))
            data = data[size + 4 :]
    return records


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a.b/c", PAGE), (2, None, None), (3, "http://x/\r\nWARC-Type: fake", "é\r\n\r\nü"), (3, "http://x/\r\nWARC-Type: fake", "é\r\n\r\nü"), (None, "", "")]
    responses = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("headers", F.lit(1))
    records = derive_records(responses, headers=F.lit("Server: s\r\nX-Y: z"), record_id=F.when(F.col("page_id") == 1, "<urn:uuid:given>"))
    write_warc(records, f"{tmp_path}/warc")
    found = read_warc(tmp_path / "warc")
    assert len(found) == 10 and sum(h["WARC-Type"] == "metadata" for h, _ in found) == 5
    written = sorted((sorted(h.items()), b) for h, b in found)
    assert sorted((sorted(r["headers"].items()), r["block"].encode()) for r in records.collect()) == written
    for headers, block in found:
        assert headers["WARC-Block-Digest"] == digest(block)
    first = {h["WARC-Type"]: b.decode() for h, b in found if h["WARC-Refers-To"] == "<urn:uuid:given>"}
    assert first["conversion"].startswith("Hello") and f"source-payload-digest: {digest(PAGE.encode())}" in first["metadata"]
    assert "source-header: Server: s" in first["metadata"]


def test_no_pages(spark):
    assert derive_records(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_quoted_values_and_whole_attribute_names():
    assert read_html('<a title="a > b" href="/x">go</a>') == ("go", "", "", ["/x"])
    assert read_html('<a data-href="/no" HREF=/yes>go</a><a title="href=/no">on</a>') == ("goon", "", "", ["/yes"])
    assert read_html("<p title=it's>text</p><a href=\"/open>x</a>")[0] == "text\nx"
    assert read_html("<" + "a" * 1_000_000)[0] == "<" + "a" * 1_000_000
