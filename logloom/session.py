"""Where jobs keep what they write.

Every table a job materialises lives below the session's checkpoint directory,
which on a cluster is a shared, reliable folder (``spark.checkpoint.dir``).  Only
when the session has none -- a local run or a test -- do we create a fresh
private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "logloom"


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    It lives under the folder the cluster names in ``spark.checkpoint.dir``
    (not the per-application subfolder Spark creates there), so snapshots and
    progress records survive from one run to the next.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{_SUBDIR}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set to a private one only when unset."""
    work_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def table_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one named table, below :func:`work_dir`."""
    return "/".join([work_dir(spark), *parts])


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's staging data."""
    return table_dir(spark, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")


def source_path(data_dir: str, table: str) -> str:
    """Path of one source table (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
