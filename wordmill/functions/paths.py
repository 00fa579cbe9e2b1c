"""Column expressions over file paths.

Paths are compared as exact text.  Spark reports a scanned file's location in
``_metadata.file_path`` as a URI string (a space becomes ``%20``, ``%`` becomes
``%25``); ``uri_to_path`` turns that back into the stored name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and optional authority at the start of a URI, e.g. "file:" or "hdfs://nn:8020".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def uri_to_path(uri: Column) -> Column:
    """Decode a URI string from ``_metadata.file_path`` into the plain path text.

    Percent escapes are decoded as UTF-8; a literal ``+`` is kept (it is not a
    space in a path), so it is protected before decoding.
    """
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def strip_scheme(path: Column) -> Column:
    """Drop a leading ``scheme:`` or ``scheme://authority`` from a path column."""
    return F.regexp_replace(path, _SCHEME, "")


def strip_scheme_text(path: str) -> str:
    """``strip_scheme`` for a Python string."""
    return re.sub(_SCHEME, "", path)


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Path up to, not including, its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def depth(path: Column) -> Column:
    """Number of ``/`` in a path whose scheme was removed."""
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def has_hidden_segment(relative: Column) -> Column:
    """TRUE when any segment of a relative path starts with ``_`` or ``.``."""
    return relative.rlike(r"(^|/)[_.]")


def ancestors(path: Column, stop: Column) -> Column:
    """ARRAY of the directories strictly between ``stop`` and ``path`` plus ``stop``.

    For ``/r/a/b/f`` under ``/r`` this is ``[/r, /r/a, /r/a/b]``.  Built with
    ``transform`` over the ``/`` positions, so it stays in the JVM.
    """
    rel = F.substring(path, F.length(stop) + 2, 1 << 30)
    parts = F.split(rel, "/")
    n = F.size(parts) - 1
    prefixes = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.concat(stop, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")),
    )
    return F.when(n <= 0, F.array(stop)).otherwise(F.concat(F.array(stop), prefixes))
