"""Delays and bursts of a made-up feed whose deliveries come in any order, in many batches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wordmill.streaming.changelog import current_rows, write_changes
from wordmill.streaming.deliveries import producer_bursts, redelivery_delays, start_deliveries
from wordmill.streaming.feed import feed_stream

START = datetime(2026, 3, 1)
SCHEMA = "line_id long, attempt int, source_id long, arrival_time timestamp, event_time timestamp, line string"


def test_any_order_of_arrival(spark, scratch):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        at = START + timedelta(minutes=rng.randrange(3000), seconds=rng.choice([0, 0, 30]), microseconds=rng.choice([0, 1]))
        for attempt in range(1, rng.choice([2, 2, 2, 3, 5])):
            arrival = at + timedelta(seconds=rng.choice([0, 1.5, 60, 90_000]))
            event = rng.choice([at, at, None, at + timedelta(minutes=7)])
            rows += [(i, attempt, i % 3, arrival, event, None)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    table, landing, checkpoint = (str(scratch / n) for n in ("table", "landing", "checkpoint"))
    for begin in (0, len(rows) // 2):  # the job stops and continues
        part = spark.createDataFrame(rows[begin:begin + (len(rows) + 1) // 2], SCHEMA)
        part.repartition(4).write.mode("append").parquet(landing)
        start_deliveries(feed_stream(spark, landing, part.schema, 2), table, checkpoint).awaitTermination()

    delays, events = set(), {0: [], 1: [], 2: []}
    for i in range(400):
        first, *others = sorted({r[:5] for r in rows if r[0] == i}, key=lambda r: (r[3], r[1]))
        delays |= {(i, r[1], r[2], first[3], int((r[3] - first[3]).total_seconds())) for r in others}
        if first[4]:
            events[i % 3].append(first[4])
    bursts = []
    for source, times in events.items():
        for time in sorted(times):
            if bursts and bursts[-1][0] == source and time - bursts[-1][2] <= timedelta(minutes=10):
                bursts[-1][2:] = [time, bursts[-1][3] + 1]
            else:
                bursts.append([source, time, time, 1])

    def plain(df):
        times = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if t == "timestamp" else c for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*times).collect()))

    def as_text(found):
        return sorted(tuple(v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else v for v in r) for r in found)

    assert plain(redelivery_delays(spark, table)) == as_text(delays)
    assert plain(producer_bursts(spark, table)) == as_text(bursts)


def test_latest_rows_without_sorting(spark, scratch):
    """The latest row of a key wins, also where it holds no value, and a batch written twice counts once."""
    schema = "line_id long, first struct<source_id long, event_time timestamp>"
    batches = [[(1, (7, START)), (2, (7, START)), (None, (7, None))], [(1, (8, None))], [(1, (8, None))]]
    for batch_id, rows in zip((0, 1, 1), batches, strict=True):
        write_changes(spark.createDataFrame(rows, schema), batch_id, str(scratch / "table"), key="line_id")
    latest = current_rows(spark, str(scratch / "table"), "line_id", "first.source_id", "first.event_time")
    assert latest.columns == ["line_id", "source_id", "event_time"]
    found = latest.select("line_id", "source_id", F.col("event_time").isNull()).collect()
    assert set(map(tuple, found)) == {(1, 8, True), (2, 7, False), (None, 7, True)} and len(found) == 3
    assert "SortAggregate" not in producer_bursts(spark, str(scratch / "table"))._jdf.queryExecution().executedPlan().toString()
