"""Compare a Spark result with a DuckDB reference result, order-free."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["products", "stop_words", "product_requests", "holdout_lines", "documents", "part"]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if False else v
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str, digits: int = 6):
    cols, expected = duck(base_dir, sql)
    got = spark_df.select(*cols).collect()
    e = normalise(expected, digits)
    g = normalise([tuple(r) for r in got], digits)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
