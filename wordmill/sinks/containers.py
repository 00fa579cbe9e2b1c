"""Packing many small files into a few large container files, and back.

Storage and listings suffer from millions of small files.  A container is a
Parquet file that holds whole files as rows, with their path, modification time
and untouched bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINER_BYTES = 128 << 20
PACKED = ["path", "modification_time", "content"]


def pack_files(files: DataFrame, location: str, container_bytes: int = CONTAINER_BYTES) -> None:
    """Write the ``files`` that have content to containers of about ``container_bytes`` in a new folder."""
    stored = files.where(F.col("content").isNotNull()).select(*PACKED)
    total = stored.agg(F.sum(F.octet_length("content").cast("bigint"))).first()[0] or 0
    stored.repartition(1 + total // container_bytes, "path").write.mode("errorifexists").parquet(location)


def unpack_files(spark: SparkSession, location: str) -> DataFrame:
    """The packed files: (path, modification_time, content)."""
    return spark.read.parquet(location).select(*PACKED)
