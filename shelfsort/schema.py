"""Column names, schemas and defaults shared by every job.

Times are stored without time zone (``timestamp_ntz``, UTC wall clock).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business names of a product record, in file order (V1..V5 / _c0.._c4).
PRODUCT_COLUMNS = ["id", "product_group", "main_text", "add_text", "manufacturer"]

# Columns of the delivered feed, beyond the product columns.
FEED_COLUMNS = PRODUCT_COLUMNS + ["updated_at", "loaded_at", "feed_file"]

# Order that decides which delivered version of an id is current: the row
# that sorts last by these columns (nulls first) wins.
VERSION_ORDER = [
    "updated_at",
    "loaded_at",
    "feed_file",
    "product_group",
    "main_text",
    "add_text",
    "manufacturer",
]

# Defaults for missing values before featurising.
DEFAULT_MAIN_TEXT = "NO_TEXT"
DEFAULT_ADD_TEXT = ""
DEFAULT_MANUFACTURER = "NO_Manufacturer"

# Hashed term features: buckets per text field.
NUM_BUCKETS = 262144

# Text fields and their names in long-form feature tables.
TEXT_FIELDS = {"main": "main_text", "add": "add_text"}

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("main_text", T.StringType()),
        T.StructField("add_text", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    PRODUCT_SCHEMA.fields
    + [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("feed_file", T.StringType()),
    ]
)

# Schema of the semicolon training file, header V1..V5.
TRAINING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("V1", T.LongType()),
        T.StructField("V2", T.StringType()),
        T.StructField("V3", T.StringType()),
        T.StructField("V4", T.StringType()),
        T.StructField("V5", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("main_text", T.StringType()),
        T.StructField("add_text", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

HOLDOUT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("algorithm", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Display names of the two built-in algorithms.
LOGISTIC_REGRESSION = "Logistic Regression"
NAIVE_BAYES = "Naive Bayes"
