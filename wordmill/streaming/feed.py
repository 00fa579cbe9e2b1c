"""Structured Streaming jobs over a line feed that lands as files.

The feed arrives as Parquet files (line_id, source_id, event_time,
arrival_time, attempt, line) in a landing folder, oldest first.  A message may
be delivered more than once; each redelivery has a higher ``attempt`` and
arrives later, and equal (line_id, attempt) rows are identical copies.

Jobs here:

* ``start_ingest`` lands every message exactly once, from its lowest attempt,
  in a table partitioned by ``event_date``;
* ``start_word_totals`` keeps running word counts of a stream of messages;
* ``start_hourly_counts`` counts words per event-time hour and finalizes an
  hour once the lateness watermark passes it, dropping rows that come later.

Every job checkpoints its stream position and state under the checkpoint
location it is given, so it can be stopped and restarted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordmill.functions.times import utc_date
from wordmill.operators.deliveries import first_deliveries
from wordmill.operators.words import tokenize
from wordmill.sinks.fs import exists
from wordmill.sources.columns import lines_from_column
from wordmill.streaming.changelog import write_changes

# Spark's file streams ignore files much older than the newest one; a late file must still be read.
MAX_FILE_AGE = "36500d"

# Messages of one batch whose ids (8 bytes each) may be broadcast.
BROADCAST_IDS = 1_000_000

FEED_COLUMNS = ["line_id", "source_id", "event_time", "arrival_time", "attempt", "line"]


def feed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of the feed files in ``landing``, oldest file first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def with_trigger(writer, once: bool, interval: str = "10 seconds"):
    """Process what is available now and stop (``once``), or run a micro-batch every ``interval``."""
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _landed_ids(table: DataFrame, msgs: DataFrame) -> DataFrame:
    """The line_ids of ``msgs`` that ``table`` holds already.

    Ids are handed out in time order, so the range of a batch's ids lets the scan
    skip most of a long history.  Up to ``BROADCAST_IDS`` of them are sent to that
    scan; then the landed ids are never shuffled.
    """
    ids = msgs.select("line_id")
    low, high, number = ids.agg(F.min("line_id"), F.max("line_id"), F.count("*")).first()
    landed = table.where(F.col("line_id").between(low, high)).select("line_id")
    if number > BROADCAST_IDS:
        return landed.join(ids, on="line_id", how="left_semi")
    return F.broadcast(landed.join(F.broadcast(ids), on="line_id", how="left_semi"))


def land_batch(batch: DataFrame, table: str) -> None:
    """Append the messages of one micro-batch that the table does not hold yet.

    The batch is reduced to the lowest attempt of each line_id (redeliveries
    inside one batch included).  Messages already landed are removed with an
    anti join against the table's line_ids, in whatever day they are, as a
    redelivery may state another event time, or none.  Re-running a batch
    after a crash therefore lands nothing twice, and a folder left behind by
    a first write that died counts as an empty table.
    """
    spark = batch.sparkSession
    msgs = first_deliveries(batch.select(*FEED_COLUMNS), FEED_COLUMNS)
    msgs = msgs.withColumn("event_date", utc_date(F.col("event_time"), spark)).persist()
    new = msgs
    if exists(spark, table):
        landed = spark.read.schema(msgs.schema).parquet(table)
        new = msgs.join(_landed_ids(landed, msgs), on="line_id", how="left_anti")
    # Rebalancing keeps a day's rows together but splits a day too large for one task.
    out = new.select(*FEED_COLUMNS, "event_date").hint("rebalance", F.col("event_date"))
    # In order of line_id, a file's row groups hold narrow ranges of ids.
    out.sortWithinPartitions("event_date", "line_id").write.mode("append").partitionBy("event_date").parquet(table)
    msgs.unpersist()


def start_ingest(
    stream: DataFrame, table: str, checkpoint: str, once: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Land a feed stream in ``table`` (partitioned by event_date), each message once."""
    writer = stream.writeStream.foreachBatch(lambda df, _: land_batch(df, table)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, once, interval).start()


def landed_stream(spark: SparkSession, table: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landed table read as a stream of messages (each line_id once)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table)


def start_word_totals(
    messages: DataFrame, table: str, checkpoint: str, once: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Keep running word counts of a message stream (column ``line``).

    A streaming aggregation holds the totals in the checkpointed state store;
    each micro-batch emits only the words it changed (update mode), written
    as one changelog partition per batch (see ``wordmill.streaming.changelog``).
    """
    words = tokenize(lines_from_column(messages.select("line"), "line", numbered=False))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_changes(df, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, once, interval).start()


def start_hourly_counts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "2 hours",
    once: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Word counts per event-time hour, each hour written once it is final.

    The watermark trails the newest event time seen by ``lateness``.  An hour
    is emitted when the watermark passes its end (append mode, exactly-once
    file sink); rows for an hour that is already final are dropped.
    Redeliveries are dropped while their message's event time is within the
    watermark, so the dedup state stays bounded.
    """
    timed = stream.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    msgs = timed.dropDuplicatesWithinWatermark(["line_id"])
    hourly = msgs.select(F.window("event_time", "1 hour").alias("w"), "line")
    words = tokenize(lines_from_column(hourly, "line", keep=["w"], numbered=False), keep=["w"])
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt")
    writer = (
        out.writeStream.outputMode("append").format("parquet")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, once, interval).start()
