"""Counting words of files as they land, and of daily batches of stored files.

* ``start_file_word_totals`` watches directories with Structured Streaming.
  Each new file is read once (the file source records every file it has
  handed out in its checkpoint), decoded with the stored-file rules and its
  words added to running totals kept in the state store.
* ``run_daily_batches`` keeps a totals table current from a table of stored
  files grouped into daily batches.  Each day commits its own word counts
  together with the ids of the files it counted, so a rerun or a restart never
  counts a file twice and a failed batch changes nothing.  Readers add the days
  up; now and then they are compacted into one set of totals.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from wordmill.functions.paths import depth, has_hidden_segment, strip_scheme, strip_scheme_text
from wordmill.functions.times import utc_date
from wordmill.operators.joins import join_bounded
from wordmill.operators.words import count_words, tokenize
from wordmill.sinks.versioned import commit, committed_versions, current_version, read_part, version_dir
from wordmill.sources.stored_files import stored_file_lines
from wordmill.sources.text import static_prefix
from wordmill.streaming.changelog import write_changes
from wordmill.streaming.feed import MAX_FILE_AGE, with_trigger

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# Days whose new files are read together.
DAYS_PER_PASS = 31
# Merged days after which the totals are compacted.
COMPACT_AFTER = 30


def _watching_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, but at most one task a core to list files or to keep totals.

    Every task reports to the driver.  By default Spark looks up each new file
    in a task of its own, and each batch updates all partitions of the totals.
    """
    session = spark.newSession()
    known = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if known.get(key) != value:
            session.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
    session.conf.set("spark.sql.shuffle.partitions", min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return session


def watched_files(spark: SparkSession, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of new files matching ``pattern`` with their bytes: (path, content).

    Hidden names are skipped by the file listing.  Only files directly inside
    the matched directories are kept: a deeper file sits at a greater depth.
    The stream has a session of its own, with the settings of ``spark``.
    """
    reader = _watching_session(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(pattern)
    plain = strip_scheme(F.col("path"))
    limit = strip_scheme_text(pattern.rstrip("/")).count("/") + 1
    top = strip_scheme_text(static_prefix(pattern))
    rel = F.substring(plain, len(top) + 2, 1 << 30)
    keep = (depth(plain) <= F.lit(limit)) & ~has_hidden_segment(rel)
    return files.where(keep).select(plain.alias("path"), "content")


def start_file_word_totals(
    files: DataFrame, table: str, checkpoint: str, once: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Running word counts of a stream of files (path, content), as a changelog in ``table``.

    Damaged ``.gz`` files are skipped; see ``wordmill.sources.stored_files``.
    """
    lines = stored_file_lines(files, keep=("path",), numbered=False)
    totals = tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_changes(df, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, once, interval).start()


def batch_dates(files: DataFrame, spark: SparkSession, time_col: str = "modification_time") -> list[date]:
    """The distinct UTC dates of a files table, in order (one small row per day)."""
    days = files.select(utc_date(F.col(time_col), spark).alias("d")).distinct().orderBy("d")
    return [r.d for r in days.collect()]


def _stored(spark: SparkSession, table: str) -> tuple[DataFrame | None, DataFrame | None, list[int]]:
    """Word counts, counted files, and the days merged since the totals were compacted."""
    days, totals = f"{table}/days", f"{table}/totals"
    full = current_version(spark, totals)
    through = 0 if full is None else read_part(spark, totals, "through", full).first().version
    recent = committed_versions(spark, days, after=through)
    folders = [version_dir(days, v) for v in recent] + ([] if full is None else [version_dir(totals, full)])
    if not folders:
        return None, None, recent
    counts, seen = (spark.read.parquet(*[f"{d}/{part}" for d in folders]) for part in ("counts", "files"))
    return counts, seen, recent


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.max("last_batch").alias("last_batch")
    )


def _on_days(ts, days: list[date]):
    """TRUE for timestamps within the given UTC days, as ranges on the raw column.

    Plain comparisons with instants are pushed down to the Parquet scan, which
    then skips row groups whose modification times lie outside the days.
    """
    cond = F.lit(False)
    for d in sorted(set(days)):
        start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        cond = cond | ((ts >= F.lit(start)) & (ts < F.lit(start + timedelta(days=1))))
    return cond


def merge_batches(
    spark: SparkSession,
    files: DataFrame,
    table: str,
    days: list[date],
    key: str = "file_id",
    time_col: str = "modification_time",
) -> int | None:
    """Merge the files of the given UTC days into the totals table as one commit.

    New files are those whose ``key`` the table has not recorded.  Only their
    own word counts and keys are written; earlier days stay as they are.
    Returns the committed version, or None when there was nothing new.
    """
    batch = files.where(_on_days(F.col(time_col), days))
    _, seen, _ = _stored(spark, table)
    if seen is not None:
        batch = join_bounded(batch, seen, on=key, how="left_anti", max_rows=1_000_000)
    if batch.select(key).isEmpty():
        return None
    batch = batch.withColumn("batch", utc_date(F.col(time_col), spark))
    words = tokenize(stored_file_lines(batch, keep=(key, "batch"), numbered=False), keep=["batch"])
    counts = words.groupBy("word").agg(F.count("*").alias("cnt"), F.max("batch").alias("last_batch"))
    return commit(spark, f"{table}/days", {"counts": counts, "files": batch.select(key)})


def compact(spark: SparkSession, table: str) -> None:
    """Add up all merged days into one set of totals, which later reads start from."""
    counts, seen, recent = _stored(spark, table)
    if recent:
        through = spark.createDataFrame([(recent[-1],)], "version bigint")
        commit(spark, f"{table}/totals", {"counts": _summed(counts), "files": seen, "through": through})


def _counts_by_day(spark: SparkSession, files: DataFrame, new: DataFrame, days: list[date], location: str) -> DataFrame:
    """Word counts of the new files of some days, (word, cnt, day), written to ``location`` by day."""
    time = F.col("modification_time")
    batch = join_bounded(files.where(_on_days(time, days)), new.where(F.col("day").isin(days)), "file_id", max_rows=1_000_000)
    batch = batch.where(F.col("day") == utc_date(time, spark))
    words = tokenize(stored_file_lines(batch, keep=("file_id", "day"), numbered=False), keep=["day"])
    counts = count_words(words, by=["day"])
    counts.hint("rebalance", "day").write.partitionBy("day").parquet(location)
    return spark.read.schema(counts.schema).parquet(location)


def run_daily_batches(
    spark: SparkSession, files: DataFrame, table: str, through: date | None = None, compact_after: int = COMPACT_AFTER
) -> list[int]:
    """Merge every day up to ``through`` that has new files, in date order, each as its own commit.

    Returns the committed versions.  New files are read once for up to
    ``DAYS_PER_PASS`` days, whose counts are then committed one day after another.
    """
    _, seen, recent = _stored(spark, table)
    new = files.select("file_id", utc_date(F.col("modification_time"), spark).alias("day"))
    if seen is not None:
        new = new.join(seen, "file_id", "left_anti")
    pending = f"{table}/pending/{uuid.uuid4().hex}"
    # A file that is listed under several days counts on the first.
    new.groupBy("file_id").agg(F.min("day").alias("day")).write.parquet(pending)
    new = spark.read.parquet(pending)
    days = [r["day"] for r in new.select("day").distinct().orderBy("day").collect()]  # one row a day
    days = [day for day in days if day is not None and (through is None or day <= through)]
    out = []
    merged = len(recent)
    for i, day in enumerate(days):
        if i % DAYS_PER_PASS == 0:
            counts = _counts_by_day(spark, files, new, days[i:i + DAYS_PER_PASS], f"{pending}-{i}")
        today = F.col("day") == F.lit(day)
        own = counts.where(today).select("word", "cnt", F.col("day").alias("last_batch"))
        out.append(commit(spark, f"{table}/days", {"counts": own, "files": new.where(today).select("file_id")}))
        merged += 1
        if merged >= compact_after:
            compact(spark, table)
            merged = 0
    return out


def totals_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed totals: (word, cnt, last_batch), ``last_batch`` being the latest day with the word."""
    counts, _, _ = _stored(spark, table)
    if counts is None:
        raise FileNotFoundError(f"no committed totals at {table}")
    return _summed(counts)
