"""Checking stored files before counting, and keeping unreadable ones out.

Each file gets the first status that applies:

* ``null_content``  - no bytes were stored;
* ``empty``         - zero bytes;
* ``corrupt_gzip``  - a ``.gz`` path whose bytes are not complete gzip members;
* ``invalid_utf8``  - the bytes (inflated for ``.gz``), after an optional
  byte-order mark, are not valid UTF-8;
* ``ok``.

``null_content`` and ``corrupt_gzip`` files are quarantined; the others stay
countable (invalid UTF-8 is read with U+FFFD).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import strip_bom
from wordmill.operators.joins import join_bounded
from wordmill.sources.stored_files import inflated_content, is_gzip_path

QUARANTINED = ("null_content", "corrupt_gzip")


def validate_files(files: DataFrame, key: str = "file_id", path: str = "path", content: str = "content") -> DataFrame:
    """One row per stored file: ``key``, ``path``, ``status``, ``n_bytes`` (NULL without content)."""
    size = F.octet_length(content).cast("bigint")
    inflated = files.select(key, path, size.alias("n_bytes"), inflated_content(path, content).alias("raw"))
    size, raw = F.col("n_bytes"), F.col("raw")
    status = (
        F.when(size.isNull(), "null_content")
        .when(size == 0, "empty")
        .when(is_gzip_path(path) & raw.isNull(), "corrupt_gzip")
        .when(~F.is_valid_utf8(strip_bom(raw).cast("string")), "invalid_utf8")
        .otherwise("ok")
    )
    return inflated.select(key, path, status.alias("status"), "n_bytes")


def quarantine(report: DataFrame, key: str = "file_id") -> DataFrame:
    """The quarantined files of a validation report: ``key`` and ``status``."""
    return report.where(F.col("status").isin(*QUARANTINED)).select(key, "status")


def write_quarantine(report: DataFrame, path: str, key: str = "file_id") -> None:
    """Append the quarantined files of a report to the quarantine table at ``path``."""
    quarantine(report, key).write.mode("append").parquet(path)


def skip_quarantined(files: DataFrame, quarantined: DataFrame, key: str = "file_id") -> DataFrame:
    """Files not listed in a quarantine table.

    A left anti join on the file key.  The quarantine usually holds a small
    share of the files and is then broadcast after a size check; beyond the
    bound both sides are shuffled.
    """
    return join_bounded(files, quarantined.select(key).distinct(), on=key, how="left_anti")
