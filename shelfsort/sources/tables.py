"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system of ``path``."""
    return _file_system(spark, path)[0].exists(_file_system(spark, path)[1])


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` as a stream of its Parquet files, those that arrive later included.

    A file stream reads a folder: the table itself where it is one, else the
    folder that holds the table's single file.
    """
    path = table_path(base_dir, name)
    files, target = _file_system(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
