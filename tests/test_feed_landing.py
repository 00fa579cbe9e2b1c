"""Landing a feed: repeats, dead first writes, late files; times in the hour that clocks repeat."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from wordmill.functions.times import format_utc, parse_utc
from wordmill.operators.snapshots import file_report
from wordmill.sinks.text import UnsafeOutputError, copy_table
from wordmill.sources.inventory import complete_inventory
from wordmill.streaming.changelog import _changes, current_totals, write_changes
from wordmill.streaming.feed import _landed_ids, feed_stream, land_batch, start_ingest

SCHEMA = "line_id long, source_id long, event_time timestamp, arrival_time timestamp, attempt int, line string"
NOON = dt.datetime(2026, 3, 5, 12)


def messages(spark, *rows):
    return spark.createDataFrame([(i, 1, t, NOON, a, "x") for i, t, a in rows], SCHEMA)


def test_a_redelivery_with_another_event_time_lands_once(spark, scratch):
    table = str(scratch / "feed")
    os.mkdir(table)  # left behind by a first write that died
    land_batch(messages(spark, (1, None, 1), (2, NOON, 1)), table)
    land_batch(messages(spark, (1, NOON, 2), (2, None, 2), (3, NOON, 1)), table)
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_old_files_that_arrive_late_are_read(spark, scratch):
    landing, table = str(scratch / "in"), str(scratch / "out")
    for number, age in ((1, 0), (2, 30 * 86400)):
        messages(spark, (number, NOON, 1)).coalesce(1).write.mode("append").parquet(landing)
        for entry in os.scandir(landing):
            if entry.stat().st_mtime > time.time() - 3600 and age:
                known = spark.read.parquet(entry.path).first() if entry.name.endswith(".parquet") else None
                if known and known.line_id == number:
                    os.utime(entry.path, (time.time() - age,) * 2)
        stream = feed_stream(spark, landing, spark.read.parquet(landing).schema)
        start_ingest(stream, table, str(scratch / "state")).awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2]


def test_a_replayed_batch_changes_no_total(spark, scratch):
    totals = spark.createDataFrame([("a", 3)], "word string, cnt long")
    for _ in range(2):
        write_changes(totals, 0, str(scratch / "t"))
    assert [tuple(r) for r in current_totals(spark, str(scratch / "t")).collect()] == [("a", 3)]


def test_compacted_totals_equal_the_whole_changelog(spark, scratch):
    table, expected = str(scratch / "t"), {}
    for batch_id in range(8):
        changed = {word: batch_id * 10 + len(word) for word in ("a", "bb", "ccc") if (batch_id + len(word)) % 3}
        expected |= changed
        rows = spark.createDataFrame(list(changed.items()), "word string, cnt long")
        for _ in range(2 if batch_id in (2, 5) else 1):  # batches 2 and 5 are replayed after their compaction
            write_changes(rows, batch_id, table, compact_after=3)
        assert dict(map(tuple, current_totals(spark, table).collect())) == expected
    os.mkdir(f"{table}/batch_id=8")  # left behind by a write that died
    assert dict(map(tuple, current_totals(spark, table).collect())) == expected
    # Only what came after the last compaction is read again.
    read = {f.split("/t/")[1].split("/")[0] for f in _changes(spark, table)[0].inputFiles()}
    assert read == {"_compacted", "batch_id=6", "batch_id=7"}


def test_landing_does_not_shuffle_the_landed_table(spark, scratch):
    table = str(scratch / "feed")
    land_batch(messages(spark, *[(i, NOON, 1) for i in range(100)]), table)
    again = messages(spark, (7, NOON, 2), (250, NOON, 1))
    found = _landed_ids(spark.read.parquet(table), again)
    assert [r.line_id for r in found.collect()] == [7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line_id,7)" in plan and "LessThanOrEqual(line_id,250)" in plan
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_landing_an_empty_batch(spark, scratch):
    table = str(scratch / "feed")
    land_batch(messages(spark, (1, NOON, 1)), table)
    land_batch(messages(spark, (1, NOON, 1)).where("false"), table)
    assert spark.read.parquet(table).count() == 1


def test_overwrite_spares_its_source(spark, scratch):
    for name in "ab":
        spark.range(3).write.parquet(str(scratch / "in" / name))
    for source, target in (("in/*", "in/a"), ("in/a", "in/a/sub"), ("in/a", "in")):
        with pytest.raises(UnsafeOutputError):
            copy_table(spark, str(scratch / source), str(scratch / target), mode="overwrite")
    assert spark.read.parquet(str(scratch / "in" / "*")).count() == 6


def test_utc_in_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for stamp in ("2025-11-02 05:30:00", "2025-11-02 06:30:00", "2025-03-09 07:30:00"):
            parsed = parse_utc(F.lit(stamp), "yyyy-MM-dd HH:mm:ss", spark)
            row = spark.range(1).select(format_utc(parsed, "yyyy-MM-dd HH:mm:ss", spark), F.unix_seconds(parsed)).first()
            seconds = dt.datetime.fromisoformat(stamp).replace(tzinfo=dt.timezone.utc).timestamp()
            assert tuple(row) == (stamp, int(seconds))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_report_of_a_live_listing(spark, scratch):
    (scratch / "a b.txt").write_text("hello")
    found = file_report(complete_inventory(spark, str(scratch)), spark).collect()
    assert [(r.name, r.report.split("\n")[1]) for r in found] == [("a b.txt", "isFile: true")]
