"""Treating the cells of a text column as files, so tables feed the word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.sources.stored_files import explode_lines


def lines_from_column(df: DataFrame, column: str, keep: Sequence[str] = (), numbered: bool = True) -> DataFrame:
    """One row per line of each non-empty cell of ``column``.

    Each cell is read like a file: one final CRLF, CR or LF is removed, then
    the cell is cut at CRLF, CR or LF.  Blank lines stay as empty strings, a
    cell of spaces is one line, and NULL or empty cells give no rows.  Every
    row counts, so repeated rows give repeated lines.  The result has the
    ``keep`` columns, ``line_no`` (from 1 within the cell, unless
    ``numbered`` is off) and ``line``.
    """
    return explode_lines(df.select(*keep, F.col(column).alias("__text")), "__text", keep, numbered)
