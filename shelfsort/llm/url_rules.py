"""Allow and block rules for URLs, matched by hashed host and path expressions.

A URL is expanded into its host suffixes joined with its path prefixes, for
those suffix sizes and prefix lengths that rules have.  Each expression is
looked up by a short prefix of its SHA-256 digest; the full digest confirms it.
The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Hexadecimal digits of the digest that the lookup compares first.
SHORT = 8
#: The verdict for a URL that no rule fits.
DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Of equal rules, ``block`` wins; rules with a null are ignored.
    ``rule`` is null where none fits.  Columns of these names are replaced, all
    others and repeated rows are kept.
    """
    host, path = url_host_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    ).dropna()
    # Numbers of labels and characters, not rules: as many as a URL can be long.
    shape = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("chars")
    ).first()
    if not shape["labels"]:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(DEFAULT)})

    suffixes = F.transform(
        F.filter(F.lit(sorted(shape["labels"])), lambda n: n <= F.size(F.split("host", r"\."))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(F.lit(sorted(shape["chars"])), lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n)
    )
    expressions = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    listed = rules.select(F.concat("rule_host", "rule_path").alias("rule"), "verdict").select(
        "rule", "verdict", F.sha2("rule", 256).alias("rule_digest"), F.substring(F.sha2("rule", 256), 1, SHORT).alias("short")
    )
    decided = (
        expressions.join(listed, "short")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT)))
