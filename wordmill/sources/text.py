"""Reading text files as lines: a directory, a glob, or a whole tree.

Lines follow the text reader's rules: LF, CR and CRLF end lines, a blank line
is a row, an unterminated last line counts, a final terminator adds no line,
an empty file has no rows, a leading UTF-8 byte-order mark is dropped, and
``.gz`` files are inflated.  Invalid UTF-8 becomes U+FFFD.  Names starting
with ``_`` or ``.`` are hidden, as is everything inside a hidden directory.

A gzip file that is cut short would make the text reader fail half-way.  So
``.gz`` files are read whole and inflated first, which shows whether they are
complete; damaged ones give no lines and are reported as skipped.  The two kinds
are told apart by the file's location, when Spark lists the files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.gzipped import is_complete_gzip
from wordmill.functions.paths import depth, uri_to_path
from wordmill.sinks.fs import qualify, to_uri
from wordmill.sources.stored_files import GZIP_SUFFIX, stored_file_lines

_GLOB_CHARS = re.compile(r"[*?\[{]")


@dataclass
class TextScan:
    """Lines of a scan and the gzip files (path) it skipped because they are damaged."""

    lines: DataFrame
    skipped: DataFrame
    paths: list[str]


def static_prefix(pattern: str) -> str:
    """The directory part of a pattern before its first glob character."""
    m = _GLOB_CHARS.search(pattern)
    if not m:
        return pattern.rstrip("/")
    return pattern[: m.start()].rsplit("/", 1)[0]


def _visible_below(uri: Column, prefix: str) -> Column:
    """``uri`` is ``prefix`` itself, or lies below it with no hidden segment in between.

    Works on the URI text Spark reports, with only prefix and substring
    tests: ``_``, ``.`` and ``/`` are never escaped in a URI, so hidden names
    and depth read the same as in the plain path.
    """
    rel = F.substring(uri, len(prefix) + 2, 1 << 30)
    hidden = rel.startswith("_") | rel.startswith(".") | rel.contains("/_") | rel.contains("/.")
    return (uri == F.lit(prefix)) | (uri.startswith(prefix + "/") & ~hidden)


def _in_scope(spark: SparkSession, uri: Column, patterns: list[str], recursive: bool) -> Column:
    """Files a scan keeps: visible below each pattern's static part and, unless
    recursive, directly inside a matched directory (or matched themselves).

    Spark uses this condition to prune files while listing them and also
    checks it on every row, so it is kept to cheap string tests.
    """
    cond = F.lit(False)
    for p in patterns:
        prefix = to_uri(spark, static_prefix(p)).rstrip("/")
        keep = _visible_below(uri, prefix)
        if not recursive:
            keep = keep & (depth(uri) <= F.lit(to_uri(spark, p).rstrip("/").count("/") + 1))
        cond = cond | keep
    return cond


def _as_list(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def matches_visible(spark: SparkSession, pattern: str) -> bool:
    """False when a glob matches something, but only names that are hidden or below a hidden folder."""
    top = static_prefix(qualify(spark, pattern)).rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    if not any(sign in pattern for sign in "*?[{") or not len(found):
        return True
    names = (status.getPath().toString()[len(top):].split("/") for status in found)
    return any(not any(part.startswith(("_", ".")) for part in name) for name in names)


def _gzip_files(spark: SparkSession, patterns: list[str], recursive: bool) -> DataFrame:
    """In-scope ``.gz`` files with their bytes: (uri, content)."""
    gz = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .load(patterns)
    )
    uri = F.col("_metadata.file_path")
    return gz.where(_in_scope(spark, uri, patterns, recursive)).select(uri.alias("uri"), "content")


def scan_text(
    spark: SparkSession,
    paths: str | list[str],
    recursive: bool = False,
    relative_to: str | None = None,
    skip_damaged_gzip: bool = True,
) -> TextScan:
    """Lines of the visible files matched by ``paths``: (path, line).

    Each path may be a file, a directory or a glob.  Without ``recursive``
    the scan reads matched files and the files directly inside matched
    directories; with it, every visible file at any depth.  A path that
    matches nothing is an error (``PATH_NOT_FOUND``), and so is a pattern
    that matches hidden names only.  ``path`` in the result
    is the file's location as plain text, relative to ``relative_to`` when
    given (e.g. ``/corpus/a/b.txt`` under a mount point).

    With ``skip_damaged_gzip`` each ``.gz`` file is held in memory while it is
    inflated, and damaged ones are left out (listed by ``skipped``).  Without
    it they are streamed; a damaged file then fails the job.
    """
    patterns = _as_list(paths)
    for pattern in patterns:
        if not matches_visible(spark, pattern):
            raise FileNotFoundError(f"{pattern} matches hidden files only")
    uri = F.col("_metadata.file_path")
    raw = spark.read.option("recursiveFileLookup", "true").text(patterns)
    raw = raw.where(_in_scope(spark, uri, patterns, recursive))
    if skip_damaged_gzip:
        raw = raw.where(~uri.endswith(GZIP_SUFFIX))
    lines = raw.select(uri.alias("uri"), F.make_valid_utf8(F.col("value")).alias("line"))
    skipped = damaged_gzip_report(spark, patterns, recursive, relative_to)
    if skip_damaged_gzip:
        inflated = stored_file_lines(_gzip_files(spark, patterns, recursive), keep=(), path="uri", numbered=False)
        lines = lines.unionByName(inflated)
    else:
        skipped = skipped.limit(0)
    path = _display_path(spark, F.col("uri"), relative_to)
    return TextScan(lines=lines.select(path.alias("path"), "line"), skipped=skipped, paths=patterns)


def _display_path(spark: SparkSession, uri: Column, relative_to: str | None) -> Column:
    """Plain path text of a file URI column, relative to ``relative_to`` when given."""
    path = uri_to_path(uri)
    if relative_to is None:
        return path
    base = qualify(spark, relative_to).rstrip("/")
    return F.when(path.startswith(base + "/"), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


def damaged_gzip_report(
    spark: SparkSession, paths: str | list[str], recursive: bool = False, relative_to: str | None = None
) -> DataFrame:
    """The damaged gzip files a scan of ``paths`` leaves out: one row per file, (path)."""
    damaged = _gzip_files(spark, _as_list(paths), recursive).where(~is_complete_gzip(F.col("content")))
    return damaged.select(_display_path(spark, F.col("uri"), relative_to).alias("path"))
