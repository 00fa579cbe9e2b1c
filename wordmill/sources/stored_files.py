"""Decoding a table of stored files (path and raw bytes) into text lines.

Such a table holds one row per file with its bytes in a BINARY column.  The
same line rules as a file scan apply: ``.gz`` paths are inflated first (a file
that is not complete gzip data yields nothing), a leading UTF-8 byte-order mark
is dropped, invalid UTF-8 becomes U+FFFD, and LF, CR and CRLF end lines.

Plain files are decoded entirely by JVM functions.  Only ``.gz`` rows go
through the Arrow-batched inflate UDF, so plain bytes never cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.gzipped import gunzip
from wordmill.functions.text import decode_utf8, split_lines

GZIP_SUFFIX = ".gz"


def is_gzip_path(path: str = "path"):
    """TRUE when the path names a gzip file."""
    return F.col(path).endswith(GZIP_SUFFIX)


def inflated_content(path: str = "path", content: str = "content"):
    """The file's bytes, inflated when the path names a gzip file.

    NULL when a ``.gz`` file's bytes are not complete gzip data.  Only gzip
    bytes are handed to the inflate UDF; for other rows it receives NULL, so
    plain bytes never cross into Python and the table is scanned once.
    """
    gz = is_gzip_path(path)
    inflated = gunzip(F.when(gz, F.col(content)))
    return F.when(gz, inflated).otherwise(F.col(content))


def decoded_files(
    files: DataFrame,
    keep: Sequence[str] = ("file_id", "path"),
    path: str = "path",
    content: str = "content",
) -> DataFrame:
    """One row per readable file: ``keep`` columns, ``n_bytes`` and decoded ``text``.

    Rows with NULL content are not files that can be read and are left out,
    as are ``.gz`` rows whose bytes are not complete gzip data.  ``n_bytes`` is
    the stored length; ``text`` is the decoded content ('' for empty files).
    """
    keep = list(dict.fromkeys([*keep, path]))
    stored = files.where(F.col(content).isNotNull())
    n_bytes = F.octet_length(content).cast("bigint").alias("n_bytes")
    raw = stored.select(*keep, n_bytes, inflated_content(path, content).alias("raw")).where(F.col("raw").isNotNull())
    return raw.select(*keep, "n_bytes", decode_utf8(F.col("raw")).alias("text"))


def explode_lines(df: DataFrame, text: str = "text", keep: Sequence[str] = (), numbered: bool = True) -> DataFrame:
    """One row per line of a text column: ``keep`` columns, ``line_no`` (from 1) and ``line``.

    Without ``numbered`` the ``line_no`` column is left out, which saves the
    position bookkeeping when only the words matter.
    """
    lines = split_lines(F.col(text))
    if not numbered:
        return df.select(*keep, F.explode(lines).alias("line"))
    return df.select(*keep, F.posexplode(lines).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def stored_file_lines(
    files: DataFrame,
    keep: Sequence[str] = ("file_id", "path"),
    path: str = "path",
    content: str = "content",
    numbered: bool = True,
) -> DataFrame:
    """One row per line of each readable stored file: ``keep``, ``line_no``, ``line``."""
    keep = list(dict.fromkeys([*keep, path]))
    return explode_lines(decoded_files(files, keep, path, content), keep=keep, numbered=numbered)
