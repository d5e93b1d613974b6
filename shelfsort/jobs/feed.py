"""Jobs over the product feed: current rows, history, checks and profiles.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that keep tables write them under a fresh run folder in the
workspace (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.operators import encode, products
from shelfsort.plans.current_table import CurrentProductsTable, load_files_in_order
from shelfsort.plans.preparation import ProductData
from shelfsort.schema import PRODUCT_COLUMNS, TRAINING_FILE_SCHEMA
from shelfsort.sources.tables import load_table
from shelfsort.workspace import new_run_dir

CURRENT_COLUMNS = [
    "id", "product_group", "main_text", "add_text", "manufacturer",
    "updated_at", "loaded_at", "feed_file", "version_count",
]


def upsert_latest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every delivered version into one current row per id.

    The merge writes the current-products table in the workspace; merging
    the same feed again adds nothing, so reruns are harmless.
    """
    feed = load_table(spark, base_dir, "products")
    table = CurrentProductsTable(spark, new_run_dir(spark, "current_products"))
    table.merge(feed, "products")
    return table.read().select(*CURRENT_COLUMNS)


def product_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version with validity interval; written to the workspace."""
    history = products.version_history(load_table(spark, base_dir, "products"))
    path = f"{new_run_dir(spark, 'product_history')}/history"
    history.write.parquet(path)
    return spark.read.parquet(path)


def incremental_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed file by file (ascending feed_file) into a target table."""
    feed = load_table(spark, base_dir, "products")
    table = CurrentProductsTable(spark, new_run_dir(spark, "feed_load"))
    return load_files_in_order(table, feed).select(*CURRENT_COLUMNS)


def validate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and ids per quarantine reason; quarantines current rows without label."""
    feed = load_table(spark, base_dir, "products")
    run_dir = new_run_dir(spark, "validate_products")
    _, quarantined = products.quarantine_missing_label(products.current_products(feed))
    quarantined.write.parquet(f"{run_dir}/quarantine")
    reasons = products.validation_reasons(feed)
    names = spark.createDataFrame(
        [(r,) for r in ["missing_label", "missing_main_text", "missing_manufacturer", "repeated_row", "superseded"]],
        "reason string",
    )
    return names.join(F.broadcast(reasons), "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
    )


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.null_profile(load_table(spark, base_dir, "products"))


def distinct_manufacturers(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.distinct_manufacturers(load_table(spark, base_dir, "products"))


def approx_distinct_manufacturers(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.approx_distinct_manufacturers(load_table(spark, base_dir, "products"))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductData.load(spark, base_dir).prepared


def exclude_add_text_value(spark: SparkSession, base_dir: str, v: str = "fake") -> DataFrame:
    current = ProductData.load(spark, base_dir).current
    return products.exclude_value(current, "add_text", v).select("id", "add_text")


def rename_to_product_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename V1..V5 and _c0.._c4 frames by position and stack them."""
    current = ProductData.load(spark, base_dir).current.select(*PRODUCT_COLUMNS)
    header = current.toDF(*[f"V{i + 1}" for i in range(5)])
    positional = current.toDF(*[f"_c{i}" for i in range(5)])
    return to_product_schema(header).withColumn("origin", F.lit("header")).unionByName(
        to_product_schema(positional).withColumn("origin", F.lit("positional"))
    ).select("origin", *PRODUCT_COLUMNS)


def to_product_schema(df: DataFrame) -> DataFrame:
    """Name the first five columns id, product_group, main_text, add_text, manufacturer."""
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns[:5], PRODUCT_COLUMNS)])


CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_training_file(current: DataFrame, path: str, header: bool = True) -> None:
    """Write products as ``;`` files, with the header V1..V5 or without one.

    Files without a header leave both null and the empty string empty.
    """
    rows = current.select(*[F.col(c).alias(f"V{i + 1}") for i, c in enumerate(PRODUCT_COLUMNS)])
    writer = rows.write.options(**CSV_OPTIONS).option("header", str(header).lower())
    (writer if header else writer.option("emptyValue", "")).csv(path)


def read_training_file(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a ``;`` product file with the explicit schema (no inference pass)."""
    raw = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower()).schema(TRAINING_FILE_SCHEMA).csv(path)
    return to_product_schema(raw)


def training_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    current = ProductData.load(spark, base_dir).current
    path = f"{new_run_dir(spark, 'training_file')}/products_csv"
    write_training_file(current, path)
    return read_training_file(spark, path)


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductData.load(spark, base_dir).labelled.select("id", "split")


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = ProductData.load(spark, base_dir).labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    return both.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def class_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = ProductData.load(spark, base_dir).labelled.groupBy("split", "product_group").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Over the (split, group) counts: a few rows per split.
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", "product_group", "rows", (F.col("rows") / total).alias("share"))


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductData.load(spark, base_dir).labels


def label_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label dimension, also published as global view ``category_label``."""
    mapping = encode.label_map(ProductData.load(spark, base_dir).labels)
    mapping.createOrReplaceGlobalTempView("category_label")
    return spark.table("global_temp.category_label")


def manufacturer_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductData.load(spark, base_dir).manufacturers


def one_hot_manufacturer(spark: SparkSession, base_dir: str) -> DataFrame:
    data = ProductData.load(spark, base_dir)
    return encode.one_hot_positions(data.prepared, data.manufacturers, data.m)


def manufacturer_group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each manufacturer points to one group in training rows.

    Counts per (manufacturer, group) first (partial aggregation absorbs a
    manufacturer holding a large share of rows), then one row per
    manufacturer; the top group is the minimum of (-count, group), i.e. the
    largest count with ties to the smaller group name.
    """
    train = ProductData.load(spark, base_dir).train
    pairs = train.groupBy("manufacturer", "product_group").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("manufacturer").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("groups"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product_group").alias("g"))).alias("best"),
    )
    return per.select(
        "manufacturer",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("groups").cast("bigint").alias("groups"),
        F.col("best.g").alias("top_group"),
        ((-F.col("best.neg_n")) / F.col("rows")).alias("top_share"),
    )
