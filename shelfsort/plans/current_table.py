"""A current-products table that feed files and stream batches are merged into.

Layout under the table folder (any Hadoop file system):

* ``history/``  the delivered rows, appended by each merge;
* ``log/``  one row per merged source (file name or stream batch).

A merge appends its own rows and reads or rewrites no others, so it costs what
it delivers however large the table is.  The current row of each id is picked
when the table is read, from its distinct versions: the result depends neither
on the order of merges nor on rows or whole sources being merged twice.  A merge
that stops before its log row is written is simply merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.operators.products import current_products
from shelfsort.schema import FEED_COLUMNS, FEED_SCHEMA
from shelfsort.sources.tables import path_exists
from shelfsort.workspace import new_run_dir

_LOG_SCHEMA = "source string, merged_at timestamp"

CURRENT_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("version_count", T.LongType())])


class CurrentProductsTable:
    """The current-products table kept at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merged_sources(self) -> set[str]:
        if not path_exists(self.spark, f"{self.path}/log"):
            return set()
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/log")
        return {r.source for r in log.select("source").distinct().collect()}

    def read(self) -> DataFrame:
        """The current row of every id."""
        if not path_exists(self.spark, f"{self.path}/history"):
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return current_products(self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.path}/history"))

    def merge(self, batch: DataFrame, source: str) -> None:
        """Merge ``batch`` (feed rows) and record its ``source``."""
        batch.select(*FEED_COLUMNS).write.mode("append").parquet(f"{self.path}/history")
        self.spark.range(1, numPartitions=1).select(
            F.lit(source).alias("source"), F.current_timestamp().alias("merged_at")
        ).write.mode("append").parquet(f"{self.path}/log")


def load_files_in_order(table: CurrentProductsTable, feed: DataFrame) -> DataFrame:
    """Merge the feed one file at a time, in ascending ``feed_file`` order.

    Files in the table's log are skipped, so a stopped load resumes where it
    ended.  The feed is first laid out by file, so each merge reads only its own.
    """
    done = table.merged_sources()
    files = [r.feed_file for r in feed.select("feed_file").distinct().orderBy("feed_file").collect()]
    pending = [f for f in files if f not in done]
    if pending:
        staged = new_run_dir(table.spark, "feed_files")
        feed.filter(F.col("feed_file").isin(pending)).repartition("feed_file").write.partitionBy("feed_file").parquet(staged)
        by_file = table.spark.read.schema(FEED_SCHEMA).parquet(staged)
        for name in pending:
            table.merge(by_file.filter(F.col("feed_file") == name), name)
    return table.read()
