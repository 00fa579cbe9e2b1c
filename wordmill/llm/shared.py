"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@cache
def _own_root() -> str:
    return tempfile.mkdtemp(prefix="wordmill-")


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.  Without one, a session on a single machine gets a fresh folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext._jsc.isLocal():
        raise RuntimeError("spark.checkpoint.dir is not set; it must name storage that all executors share")
    return (root or _own_root()).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The folder is new, and is deleted when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/wordmill/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


# A side of a join is sent to every task only up to this size.
BROADCAST_BYTES = 64 << 20


def join_lookup(big: DataFrame, small: DataFrame, on: str | Column, width: Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with a stored table that is usually small, without moving ``big`` where that is so.

    ``width`` gives a row's size in bytes.  Up to ``BROADCAST_BYTES`` in all,
    ``small`` is broadcast; beyond that both sides are shuffled.
    """
    size = small.agg(F.sum(width + 16)).first()[0] or 0
    return big.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)
