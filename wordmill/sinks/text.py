"""Writing word counts as text and copying datasets between locations.

Two result layouts exist: ``word<TAB>count`` lines that replace the previous
output, and ``(word,count)`` lines in a new run directory per run.  Neither has
a header, quoting or escaping, which is why they are written with the text
writer (the CSV writer would quote empty words and words holding a tab).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.paths import strip_scheme_text
from wordmill.functions.results import format_tsv_line, format_tuple_line, parse_tsv_line, parse_tuple_line
from wordmill.functions.times import run_stamp
from wordmill.sinks.fs import exists, qualify, to_uri


class UnsafeOutputError(ValueError):
    """The output location would destroy input data."""


def _segments_contain(outer: str, inner: str) -> bool:
    """True when ``inner`` equals ``outer`` or lies below it, comparing whole segments."""
    outer = outer.rstrip("/")
    return inner == outer or inner.startswith(outer + "/")


def guard_output(
    spark: SparkSession, output: str, inputs: Sequence[str] = (), input_uris: Sequence[str] = ()
) -> None:
    """Refuse an output location equal to, or containing, any input location.

    Overwriting deletes the output location before the job reads its input,
    so such a job would destroy its own input and then fail.  ``inputs`` are
    plain paths or patterns (qualified one by one); ``input_uris`` are file
    URIs as Spark lists them, compared as text with the output's URI form, so
    even millions of input files cost no call per file.  Locations are
    compared by whole path segments, so ``/a/out`` is not taken for a parent
    of ``/a/output``.
    """
    out = qualify(spark, output)
    for src in inputs:
        if _segments_contain(out, qualify(spark, src)):
            raise UnsafeOutputError(f"output {output} equals or contains input {src}")
    # Spark writes file URIs as file:/p or file:///p; compare the escaped paths.
    out_uri = strip_scheme_text(to_uri(spark, output))
    for uri in input_uris:
        if _segments_contain(out_uri, strip_scheme_text(uri)):
            raise UnsafeOutputError(f"output {output} equals or contains input {uri}")


def input_locations(df: DataFrame) -> list[str]:
    """The files a DataFrame reads, as the URIs Spark lists on the driver."""
    return list(df.inputFiles())


def write_tsv(
    counts: DataFrame,
    output: str,
    inputs: Sequence[str] = (),
    single_file: bool = False,
    input_uris: Sequence[str] = (),
) -> None:
    """Replace ``output`` with ``word<TAB>count`` lines, keeping the row order.

    The previous output, stale files included, is removed by Spark's
    overwrite.  ``inputs`` (paths) and ``input_uris`` (Spark's file URIs)
    are the locations the counts were computed from; an output equal to or
    containing one of them is refused.  For an ordered
    DataFrame the part files, read in name order, keep the order; with
    ``single_file`` the ordered partitions are concatenated into one file.
    """
    spark = counts.sparkSession
    guard_output(spark, output, inputs, input_uris)
    lines = counts.select(format_tsv_line(F.col("word"), F.col("cnt")).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(output)


def write_run(ranked: DataFrame, base: str, run_id: str | None = None, single_file: bool = False) -> str:
    """Write ``(word,count)`` lines to ``base/<run id>``; returns that directory.

    The run id defaults to the UTC start second as ``yyMMddHHmmss``.  An
    existing run directory is never replaced: a second run in the same second
    fails, and earlier runs stay untouched.
    """
    target = f"{base.rstrip('/')}/{run_id or run_stamp()}"
    lines = ranked.select(format_tuple_line(F.col("word"), F.col("cnt")).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(target)
    return target


def read_tsv_counts(spark: SparkSession, path: str) -> DataFrame:
    """(word, cnt) pairs of a ``word<TAB>count`` result directory; unparsable lines dropped."""
    word, cnt = parse_tsv_line(F.col("value"))
    return spark.read.text(path).select(word.alias("word"), cnt.alias("cnt")).where(F.col("cnt").isNotNull())


def read_tuple_counts(spark: SparkSession, path: str) -> DataFrame:
    """(word, cnt) pairs of a ``(word,count)`` run directory; unparsable lines dropped."""
    word, cnt = parse_tuple_line(F.col("value"))
    return spark.read.text(path).select(word.alias("word"), cnt.alias("cnt")).where(F.col("cnt").isNotNull())


def copy_dataset(
    df: DataFrame,
    target: str,
    fmt: str,
    mode: str = "errorifexists",
    sources: list[str] | None = None,
) -> None:
    """Write a dataset to another location, keeping every row.

    ``mode`` is ``errorifexists`` (the default: an existing target is an
    error), ``append`` (add rows to an existing dataset) or ``overwrite``
    (replace the target, refused when it equals, contains or lies inside a
    source, or holds any file that a source pattern matches).  The
    source is only read.  Executors must be able to reach both locations.
    """
    if mode not in ("errorifexists", "append", "overwrite"):
        raise ValueError(f"unsupported copy mode {mode}")
    spark = df.sparkSession
    if mode == "overwrite":
        guard_output(spark, target, inputs=sources or (), input_uris=input_locations(df))
        for source in sources or ():
            if _segments_contain(qualify(spark, source), qualify(spark, target)):
                raise UnsafeOutputError(f"output {target} lies inside input {source}")
    if mode == "errorifexists" and exists(spark, target):
        raise FileExistsError(f"copy target {target} already exists")
    df.write.format(fmt).mode(mode).save(target)


def copy_table(spark: SparkSession, source: str, target: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Copy a table stored in ``fmt`` from ``source`` to ``target``; rows, nulls and types kept."""
    copy_dataset(spark.read.format(fmt).load(source), target, fmt, mode, sources=[source])
