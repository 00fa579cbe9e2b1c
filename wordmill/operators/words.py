"""Word operators: tokenize, weight, sum per key, order.

A word count is ``tokenize -> pair_with_one -> sum_by_key`` followed by one of
the two orders.  Spark plans the sum as a partial aggregation in every task
followed by a hash shuffle of distinct (word, partial count) pairs, so a word
that makes up a third of the corpus is collapsed before it is shuffled and
needs no salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import split_words


def tokenize(df: DataFrame, column: str = "line", keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per word of each line: ``keep`` columns, optional ``pos`` (from 1), ``word``.

    Only U+0020 separates words; see ``wordmill.functions.text.split_words``.
    """
    words = split_words(F.col(column))
    if with_pos:
        return df.select(*keep, F.posexplode(words).alias("pos", "word")).select(
            *keep, (F.col("pos") + 1).cast("bigint").alias("pos"), "word"
        )
    return df.select(*keep, F.explode(words).alias("word"))


def pair_with_one(df: DataFrame, value: str = "cnt") -> DataFrame:
    """Give every row the weight 1 (BIGINT)."""
    return df.withColumn(value, F.lit(1).cast("bigint"))


def sum_by_key(df: DataFrame, key: str | Sequence[str] = "word", value: str = "cnt") -> DataFrame:
    """Sum an integer weight per key.  The sum is 64-bit, so it does not wrap."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct word (exact, binary match), per ``by`` group."""
    return sum_by_key(pair_with_one(words.select(*by, "word")), [*by, "word"])


def sort_by_count_desc(df: DataFrame) -> DataFrame:
    """All pairs by falling count, ties by word in UTF-8 byte order; no limit.

    A global sort: Spark range-partitions the pairs, so part files written in
    name order are in this order too.
    """
    return df.orderBy(F.col("cnt").desc(), F.col("word").asc())


def sort_by_word(df: DataFrame) -> DataFrame:
    """All pairs by word in UTF-8 byte order (Spark's default string order)."""
    return df.orderBy(F.col("word").asc())


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their rank (1..k), ties by word.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own top
    ``k`` and only those reach the final merge, so no full sort happens.  The
    rank is numbered over those ``k`` rows only.
    """
    best = sort_by_count_desc(counts).limit(k)
    order = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "word", "cnt")
