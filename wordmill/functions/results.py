"""Parsing the text lines of saved word-count results.

Two layouts exist:

* ranked runs write ``(word,count)``: Scala tuple text, no space, no escaping;
* word-ordered results write ``word<TAB>count``.

Words may be empty or contain commas and tabs, so only the *last* comma or tab
separates the count.  Counts were once kept in 32 bits, so a negative count is
a wrapped value and stands for ``count + 2**32``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (word,count): greedy word, so the last comma separates; count is an optional
# minus sign and decimal digits.
TUPLE_LINE = r"(?s)^\((.*),(-?[0-9]+)\)\z"
# word<TAB>count, the last tab separating.
TSV_LINE = r"(?s)^(.*)\t(-?[0-9]+)\z"
# A 32-bit counter that wrapped past 2**31 - 1 shows as a negative number.
WRAP = 1 << 32


def _parse(line: Column, pattern: str) -> tuple[Column, Column]:
    matches = line.rlike(pattern)
    # try_cast: digits beyond the 64-bit range do not parse.
    raw = F.when(matches, F.regexp_extract(line, pattern, 2)).try_cast("bigint")
    word = F.when(raw.isNotNull(), F.regexp_extract(line, pattern, 1))
    cnt = F.when(raw < 0, raw + F.lit(WRAP)).otherwise(raw)
    return word, cnt


def parse_tuple_line(line: Column) -> tuple[Column, Column]:
    """(word, cnt) columns of a ``(word,count)`` line; both NULL when it does not parse."""
    return _parse(line, TUPLE_LINE)


def parse_tsv_line(line: Column) -> tuple[Column, Column]:
    """(word, cnt) columns of a ``word<TAB>count`` line; both NULL when it does not parse."""
    return _parse(line, TSV_LINE)


def format_tuple_line(word: Column, cnt: Column) -> Column:
    """``(word,count)`` text of a pair, as a ranked run writes it."""
    return F.concat(F.lit("("), word, F.lit(","), cnt.cast("string"), F.lit(")"))


def format_tsv_line(word: Column, cnt: Column) -> Column:
    """``word<TAB>count`` text of a pair, as a word-ordered result writes it."""
    return F.concat(word, F.lit("\t"), cnt.cast("string"))
