"""Session-level settings the jobs read: where shared checkpoints and job tables live."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode with no folder configured, a fresh temporary folder is set for the
    session; on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="taxkin-checkpoint-")
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
