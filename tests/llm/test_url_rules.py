"""URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import re

from shelfsort.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es", "block"),
    ("a.b.net", "", "allow"),
    ("org", "/x", "allow"),
    ("org", "/x", "block"),
    (None, "/", "block"),
]
URLS = [
    "http://example.com/en/1", "https://www.EXAMPLE.com/en/?q", "http://x.www.example.com/en/", "http://notexample.com/en/",
    "http://example.com", "http://example.com/EN/", "http://q.net/español#x", "http://net/es", "ftp://a.b.net", "http://x.a.b.net/es/",
    "http://a.org/x/y://z", "http://a.org:80/x", "no scheme", "://com/", "", None, "http:///en/", "http://example.com/en/1", "x" * 100_000,
]


def plain(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = host.lower()
    fits = [
        (len(h + p), h.lower() + p, verdict)
        for h, p, verdict in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts(spark):
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(URLS)], "page_id long, url string, rule string")
    rows = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == plain(URLS[row["page_id"]])


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://example.com/en/")], "page_id long, url string")
    assert judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0
