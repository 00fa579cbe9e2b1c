"""Word counts over a table's text column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators.words import count_words, pair_with_one, sort_by_count_desc, sort_by_word, sum_by_key, tokenize
from wordmill.plans.sql_fragments import HAS_WORDS, LINES_OF, WORDS_OF
from wordmill.sources.columns import lines_from_column
from wordmill.sources.tables import read_table, spread

# Ranked word counts of documents.text, as DuckDB states them.
RANKED_WORDS_OF_DOCUMENTS_SQL = f"""
WITH lines AS (
  SELECT {LINES_OF.format(text="text")} AS line
  FROM documents WHERE text <> ''
), words AS (
  SELECT {WORDS_OF.format(line="line")} AS word FROM lines WHERE {HAS_WORDS.format(line="line")}
)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word ORDER BY cnt DESC, word
"""


def ranked_words_of_column(df: DataFrame, column: str) -> DataFrame:
    """Every word of a text column ranked by falling count, ties by word.

    Each cell is treated as one file (see ``lines_from_column``), so the
    empty word of a blank line counts like any other word.
    """
    words = tokenize(lines_from_column(df, column, numbered=False))
    return sort_by_count_desc(count_words(words))


def word_count_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked word counts of ``documents.text``: (word, cnt), most frequent first."""
    docs = spread(read_table(spark, tables_dir, "documents").select("text"))
    return ranked_words_of_column(docs, "text")


def _document_words(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    docs = spread(read_table(spark, tables_dir, "documents").select("text", *keep))
    return tokenize(lines_from_column(docs, "text", keep=list(keep), numbered=False), keep=list(keep))


def document_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of documents.text with the weight 1: (word, cnt)."""
    return pair_with_one(_document_words(spark, tables_dir))


def document_counts_summed_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per document source, then summed per word: (word, cnt).

    Summing partial counts gives the same totals as counting all words at
    once; this is how counts of separate runs or partitions are combined.
    """
    per_source = count_words(_document_words(spark, tables_dir, keep=("source",)), by=["source"])
    return sum_by_key(per_source.select("word", "cnt"), "word", "cnt")


def document_counts_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of documents.text in UTF-8 byte order of the word: (word, cnt)."""
    return sort_by_word(count_words(_document_words(spark, tables_dir)))


# Every word of documents.text with the weight 1, as DuckDB states it.
DOCUMENT_WORD_PAIRS_SQL = f"""
WITH lines AS (SELECT {LINES_OF.format(text="text")} AS line FROM documents WHERE text <> '')
SELECT {WORDS_OF.format(line="line")} AS word, CAST(1 AS BIGINT) AS cnt FROM lines WHERE {HAS_WORDS.format(line="line")}
"""

# Word counts of documents.text, as DuckDB states them (order not compared).
DOCUMENT_WORD_COUNTS_SQL = f"""
WITH lines AS (SELECT {LINES_OF.format(text="text")} AS line FROM documents WHERE text <> ''),
words AS (SELECT {WORDS_OF.format(line="line")} AS word FROM lines WHERE {HAS_WORDS.format(line="line")})
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word
"""
