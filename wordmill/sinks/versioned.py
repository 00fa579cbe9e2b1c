"""A Parquet table kept as numbered versions, switched atomically.

Every update writes a new version into its own directory
``<table>/v<00000001>`` and then a ``_COMMITTED`` marker.  Readers take the
highest committed version, so a job that dies half-way leaves the table as it
was, and a rerun simply writes the next version.  Old versions are kept, and
must be: a newer one may refer to rows that an older one holds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from wordmill.sinks.fs import child_names, exists, write_marker

_VERSION = re.compile(r"^v(\d{8})$")
COMMITTED = "_COMMITTED"


def _written(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all version folders, newest first, committed or not."""
    found = map(_VERSION.match, child_names(spark, table))
    return sorted((int(m.group(1)) for m in found if m), reverse=True)


def _is_committed(spark: SparkSession, table: str, version: int) -> bool:
    return exists(spark, f"{version_dir(table, version)}/{COMMITTED}")


def committed_versions(spark: SparkSession, table: str, after: int = 0) -> list[int]:
    """Committed versions above ``after``, oldest first."""
    return [v for v in reversed(_written(spark, table)) if v > after and _is_committed(spark, table, v)]


def version_dir(table: str, version: int) -> str:
    return f"{table}/v{version:08d}"


def current_version(spark: SparkSession, table: str) -> int | None:
    return next((v for v in _written(spark, table) if _is_committed(spark, table, v)), None)


def read_part(spark: SparkSession, table: str, part: str, version: int | None = None) -> DataFrame | None:
    """One part of the committed version (latest by default); None for a new table."""
    version = current_version(spark, table) if version is None else version
    if version is None:
        return None
    return spark.read.parquet(f"{version_dir(table, version)}/{part}")


def commit(spark: SparkSession, table: str, parts: dict[str, DataFrame]) -> int:
    """Write all parts as the next version, then mark it committed; returns the version.

    The new version is computed from the previous one but written to a new
    directory, so reading and writing never touch the same files.  Writing
    into a fresh directory uses ``errorifexists``: a leftover from a crashed
    attempt is never silently mixed in, the next attempt takes a new number.
    """
    version = next(iter(_written(spark, table)), 0) + 1
    target = version_dir(table, version)
    for part, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{target}/{part}")
    write_marker(spark, f"{target}/{COMMITTED}")
    return version
