"""Time-dependent queries give the same instants and UTC text whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, tables_dir
from wordmill.plans import feed, listings, results


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_report_text_is_utc(pacific):
    d = tables_dir("sf0.01")
    got = sorted((r.snapshot_id, r.path, r.modified, r.report) for r in listings.file_detail_report(pacific, d).collect())
    expected = sorted(
        (r[0], r[1], r[3], r[5]) for r in duck("sf0.01").execute(listings.FILE_DETAIL_REPORT_SQL).fetchall()
    )
    assert got == expected


def test_window_starts_and_run_times_are_instants(pacific):
    d = tables_dir("sf0.01")
    con = duck("sf0.01")
    got = sorted(
        tuple(r) for r in feed.event_time_window_word_count(pacific, d)
        .select(F.unix_micros("window_start"), "word", "cnt").collect()
    )
    sql = f"SELECT epoch_us(window_start), word, cnt FROM ({feed.EVENT_TIME_WINDOW_WORD_COUNT_SQL})"
    assert got == sorted(con.execute(sql).fetchall())
    got = sorted(
        tuple(r) for r in results.run_directory_catalog(pacific, d).select("out_dir", F.unix_micros("run_time")).collect()
    )
    sql = f"SELECT out_dir, epoch_us(run_time) FROM ({results.RUN_DIRECTORY_CATALOG_SQL})"
    assert got == sorted(con.execute(sql).fetchall())
