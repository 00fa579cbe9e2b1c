"""Small file-system queries on the Spark driver, through Hadoop's FileSystem API.

Going through Hadoop means the same calls work for local paths, HDFS and
object stores that Spark itself can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI string of a path (scheme and authority filled in)."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a directory; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file (used to mark a finished step)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def to_uri(spark: SparkSession, path: str) -> str:
    """The URI string Spark reports for a qualified path (as in ``_metadata.file_path``)."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(qualify(spark, path)).toUri().toString()
