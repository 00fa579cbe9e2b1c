"""End-to-end word-count jobs from files to files.

* ``word_count_by_word``: every visible file directly inside the given
  directories -> word-ordered ``word<TAB>count`` lines replacing the output.
* ``word_count_ranked``: the files matching a pattern -> ``(word,count)`` lines
  by falling count in a new run directory named by the run's start second.

Both report the damaged gzip files they skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import join_bounded
from wordmill.operators.words import count_words, sort_by_count_desc, sort_by_word, tokenize
from wordmill.sinks.text import input_locations, write_run, write_tsv
from wordmill.sources.text import TextScan, scan_text


@dataclass
class JobReport:
    """Where a job wrote its result and which damaged gzip files (path) it skipped."""

    output: str
    skipped: DataFrame


def counted_words(scan: TextScan) -> DataFrame:
    """Word counts (word, cnt) of a text scan."""
    return count_words(tokenize(scan.lines))


def word_count_by_word(
    spark: SparkSession, inputs: str | list[str], output: str, single_file: bool = False
) -> JobReport:
    """Count the words of every visible file directly inside ``inputs`` and
    replace ``output`` with word-ordered ``word<TAB>count`` lines.

    ``inputs`` are directories or globs of directories.  An output equal to or
    containing an input file is refused before anything is deleted.
    """
    scan = scan_text(spark, inputs)
    counts = sort_by_word(counted_words(scan))
    write_tsv(counts, output, inputs=scan.paths, single_file=single_file, input_uris=input_locations(scan.lines))
    return JobReport(output=output, skipped=scan.skipped)


def word_count_ranked(
    spark: SparkSession, pattern: str, base: str, run_id: str | None = None, single_file: bool = False
) -> JobReport:
    """Rank the words of the files matching ``pattern`` and save them as a new run.

    A pattern that matches no file is an error.  The run lands in
    ``base/<run id>`` (default: the UTC start second, ``yyMMddHHmmss``); an
    existing run directory is an error and earlier runs are kept.
    """
    scan = scan_text(spark, pattern)
    ranked = sort_by_count_desc(counted_words(scan))
    target = write_run(ranked, base, run_id=run_id, single_file=single_file)
    return JobReport(output=target, skipped=scan.skipped)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the one file in ``path``, numbered from 1: (line_no, line).

    A large file is read in blocks.  Each block's lines are counted where they are
    read, and a running total over the short list of blocks gives its offset.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")
    )
    blocks = lines.groupBy("block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return join_bounded(lines, offsets, on="block").select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def single_file_rankings(spark: SparkSession, pattern: str, base: str) -> DataFrame:
    """Save the word counts below ``base`` in both layouts, each as one part file; returns their lines.

    (layout, line_no, line), ``layout`` being ``ranked`` or ``by_word``.  One task
    writes each file, line by line; the files are read back in blocks.
    """
    ranked = word_count_ranked(spark, pattern, f"{base}/ranked", single_file=True).output
    by_word = word_count_by_word(spark, pattern, f"{base}/by_word", single_file=True).output
    found = [
        numbered_lines(spark, path).select(F.lit(layout).alias("layout"), "line_no", "line")
        for layout, path in (("ranked", ranked), ("by_word", by_word))
    ]
    return found[0].unionByName(found[1])
