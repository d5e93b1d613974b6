"""Product feed: current versions, history, preparation and profiling.

The feed delivers every corrected version of an article again, sometimes
late and sometimes twice.  ``current_products`` keeps the version that sorts
last by ``VERSION_ORDER``; every later step starts from those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions.text import fold_name, is_blank, normalise_label
from shelfsort.schema import (
    DEFAULT_ADD_TEXT,
    DEFAULT_MAIN_TEXT,
    DEFAULT_MANUFACTURER,
    FEED_COLUMNS,
    PRODUCT_COLUMNS,
    VERSION_ORDER,
)


def _version_key() -> F.Column:
    # Struct comparison is field by field with nulls first, as the version
    # order asks; the struct holds every column except id, so its maximum is
    # the whole current row.
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def current_products(feed: DataFrame) -> DataFrame:
    """One row per id: its current version plus ``version_count``.

    One shuffle by id; the distinct-row count and the maximum then run in the
    same stage because hash partitioning by id already clusters every
    (id, row) group.
    """
    by_id = feed.select(*FEED_COLUMNS).repartition("id")
    distinct_rows = by_id.distinct()
    latest = distinct_rows.groupBy("id").agg(
        F.max(_version_key()).alias("v"), F.count(F.lit(1)).alias("version_count")
    )
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in FEED_COLUMNS[1:]], "version_count")


def version_history(feed: DataFrame) -> DataFrame:
    """Every distinct version with its number and validity interval."""
    distinct_rows = feed.select(*FEED_COLUMNS).repartition("id").distinct()
    w = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    numbered = distinct_rows.select(
        "*",
        F.row_number().over(w).alias("version_no"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).alias("_next"),
    )
    return numbered.select(
        "id",
        "version_no",
        "product_group",
        "main_text",
        "add_text",
        "manufacturer",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        "loaded_at",
        "feed_file",
        F.col("_next").isNull().alias("is_current"),
    )


def fill_defaults(products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise the label and fill missing fields with the defaults.

    ``keep`` names extra columns to carry along unchanged.
    """
    return products.select(
        "id",
        normalise_label(F.col("product_group")).alias("product_group"),
        F.coalesce(F.col("main_text"), F.lit(DEFAULT_MAIN_TEXT)).alias("main_text"),
        F.coalesce(F.col("add_text"), F.lit(DEFAULT_ADD_TEXT)).alias("add_text"),
        F.coalesce(F.col("manufacturer"), F.lit(DEFAULT_MANUFACTURER)).alias("manufacturer"),
        *keep,
    )


def null_profile(feed: DataFrame, columns=("product_group", "main_text", "add_text", "manufacturer")) -> DataFrame:
    """Nulls and blank values per column, all counted in one pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(is_blank(F.col(c))).alias(f"{c}__blanks"))
    wide = feed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__blanks").alias("blanks"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows), "total_rows")


def exclude_value(products: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` is known and differs from ``value`` (exact)."""
    return products.filter(F.col(column) != F.lit(value))


def distinct_manufacturers(feed: DataFrame) -> DataFrame:
    """Distinct manufacturers as stored and after folding case and blanks."""
    return feed.agg(
        F.count_distinct("manufacturer").alias("raw_distinct"),
        F.count_distinct(fold_name(F.col("manufacturer"))).alias("folded_distinct"),
        F.count("manufacturer").alias("rows_with_manufacturer"),
    )


def approx_distinct_manufacturers(feed: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Estimate of distinct manufacturers per product group from theta sketches.

    A sketch keeps the smallest ``2 ** log2_entries`` hashes of a group: the count
    is exact up to that many manufacturers and within about 3 % beyond.
    """
    labelled = feed.select(
        normalise_label(F.col("product_group")).alias("product_group"), "manufacturer"
    ).filter(F.col("product_group").isNotNull())
    return labelled.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("manufacturer", log2_entries)), F.lit(0)).alias(
            "approx_manufacturers"
        ),
    )


def validation_reasons(feed: DataFrame) -> DataFrame:
    """Rows per quarantine reason, with the distinct ids among them.

    Reasons: missing_label, missing_main_text, missing_manufacturer,
    repeated_row (copies beyond the first) and superseded (distinct rows
    that are not the current version of their id, each counted once).  The
    missing_* reasons count every stored copy.
    """
    counted = feed.select(*FEED_COLUMNS).repartition("id").groupBy(*FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    w = Window.partitionBy("id")
    flagged = counted.select(
        "*",
        (F.max(_version_key()).over(w) != _version_key()).alias("superseded"),
    )
    missing_label = normalise_label(F.col("product_group")).isNull()
    missing_main = F.col("main_text").isNull() | is_blank(F.col("main_text"))
    missing_man = F.col("manufacturer").isNull() | is_blank(F.col("manufacturer"))

    def reason(name: str, cond: F.Column, weight: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("reason"), F.when(cond, weight).otherwise(0).alias("rows"), cond.alias("hit"))

    per_row = flagged.select(
        "id",
        F.explode(
            F.array(
                reason("missing_label", missing_label, F.col("copies")),
                reason("missing_main_text", missing_main, F.col("copies")),
                reason("missing_manufacturer", missing_man, F.col("copies")),
                reason("repeated_row", F.col("copies") > 1, F.col("copies") - 1),
                reason("superseded", F.col("superseded"), F.lit(1)),
            )
        ).alias("r"),
    )
    return per_row.groupBy(F.col("r.reason").alias("reason")).agg(
        F.sum("r.rows").cast("bigint").alias("rows"),
        F.count_distinct(F.when(F.col("r.hit"), F.col("id"))).alias("ids"),
    )


def quarantine_missing_label(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current rows into (usable, quarantined with reason)."""
    missing = normalise_label(F.col("product_group")).isNull()
    usable = current.filter(~missing)
    quarantined = current.filter(missing).withColumn("reason", F.lit("missing_label"))
    return usable, quarantined


__all__ = [
    "PRODUCT_COLUMNS",
    "current_products",
    "version_history",
    "fill_defaults",
    "null_profile",
    "exclude_value",
    "distinct_manufacturers",
    "approx_distinct_manufacturers",
    "validation_reasons",
    "quarantine_missing_label",
]
