"""What a feed's deliveries tell: how long redeliveries take, and when producers are active.

One stream follows the deliveries of every message.  Its state holds a message's
first delivery and its attempts, so a delivery counts however late it comes, and
the order of arrival changes nothing.  Each micro-batch publishes the messages it
changed (see ``wordmill.streaming.changelog``); both reports read what is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.streaming.changelog import current_rows, write_changes
from wordmill.streaming.feed import with_trigger


def start_deliveries(
    stream: DataFrame, table: str, checkpoint: str, once: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Keep the first delivery and all attempts of every message of a feed stream current in ``table``."""
    delivery = F.struct("arrival_time", "attempt", "source_id")
    messages = stream.groupBy("line_id").agg(
        F.min(F.struct("arrival_time", "attempt", "source_id", "event_time")).alias("first"),
        F.collect_set(delivery).alias("deliveries"),  # copies of one delivery are equal
    )
    # Most messages come once; their only delivery is not stored twice.
    again = F.when(F.size("deliveries") > 1, F.col("deliveries"))
    writer = (
        messages.select("line_id", "first", again.alias("deliveries")).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_changes(df, batch_id, table, key="line_id"))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, once, interval).start()


def redelivery_delays(spark: SparkSession, table: str) -> DataFrame:
    """Every redelivery with its delay: (line_id, attempt, source_id, first_arrival, delay_seconds).

    The delay runs from the message's earliest arrival, in whole seconds.
    """
    found = current_rows(spark, table, "line_id", "first", "deliveries").select("line_id", "first", F.explode("deliveries").alias("d"))
    later = found.where((F.col("d.arrival_time") != F.col("first.arrival_time")) | (F.col("d.attempt") != F.col("first.attempt")))
    delay = F.floor((F.unix_micros("d.arrival_time") - F.unix_micros("first.arrival_time")) / 1_000_000)
    return later.select(
        "line_id", "d.attempt", "d.source_id", F.col("first.arrival_time").alias("first_arrival"), delay.cast("long").alias("delay_seconds")
    )


def producer_bursts(spark: SparkSession, table: str, gap_minutes: int = 10) -> DataFrame:
    """Runs of a producer's messages no more than ``gap_minutes`` apart: (source_id, burst_start, burst_end, n_messages).

    Messages count by the event time of their first delivery; those without one
    are left out.  All messages within one slot of ``gap_minutes`` belong together,
    so they are summed up by slot first, and only slots are put in order, however
    busy a producer is.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("event_time")
    events = current_rows(spark, table, "line_id", "first.source_id", "first.event_time").where("event_time is not null")
    slots = events.groupBy("source_id", F.floor(time / gap).alias("slot")).agg(
        F.min("event_time").alias("begin"), F.max("event_time").alias("end"), F.count("*").alias("n"),
    )
    order = Window.partitionBy("source_id").orderBy("slot")
    quiet = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(order)) > gap
    slots = slots.withColumn("starts", F.coalesce(quiet, F.lit(True)).cast("int"))
    return slots.withColumn("burst", F.sum("starts").over(order)).groupBy("source_id", "burst").agg(
        F.min("begin").alias("burst_start"), F.max("end").alias("burst_end"), F.sum("n").alias("n_messages"),
    ).drop("burst")
