"""Deterministic train/test assignment by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, buckets: int = 10) -> Column:
    """First 8 hex digits of md5(key as decimal text), as a number, mod buckets."""
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(buckets))


def split_of(key: Column, train_buckets: int = 7, buckets: int = 10) -> Column:
    """'train' for keys whose md5 bucket is below ``train_buckets``, else 'test'.

    Depends on the key alone, so the split is the same under any
    partitioning, row order or engine.
    """
    return F.when(md5_bucket(key, buckets) < train_buckets, F.lit("train")).otherwise(
        F.lit("test")
    )
