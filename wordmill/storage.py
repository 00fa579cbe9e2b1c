"""Where jobs keep state: under the shared folder the cluster names for checkpoints.

``spark.checkpoint.dir`` must point at storage every executor can reach (HDFS,
an object store, a shared mount).  Jobs that need durable state default to a
folder below it; callers can always pass an explicit location instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit state location")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A location for job state named ``name`` below the checkpoint directory."""
    return f"{checkpoint_root(spark)}/wordmill/{name}"
