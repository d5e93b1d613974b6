"""Where jobs keep their tables, models and checkpoints.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder of its own, so a
job never overwrites or removes anything it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A session without that setting uses a folder in its warehouse, which all
    executors share as well.
    """
    sc = spark.sparkContext
    root, current = spark.conf.get("spark.checkpoint.dir", None), sc.getCheckpointDir() or ""
    if not root and current and not current.rpartition("/")[0].endswith("/_work"):
        root = current
    if not root:  # also if set below by an earlier call: Spark then names a random folder inside
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the workspace for one run of a job."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/{label}/{stamp}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame reading it.

    Cuts the lineage so later actions (and retries after a lost executor)
    start from the written table instead of recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
