"""Daily merges of stored files into running totals."""

from __future__ import annotations

import pytest

from brute import corpus_word_counts
from conftest import tables_dir
from wordmill.streaming import files as file_jobs
from wordmill.streaming.changelog import current_totals


@pytest.mark.parametrize("compact_after", [4, 1000])
def test_each_day_is_merged_once(spark, scratch, compact_after):
    d = tables_dir("sf0.001")
    files = spark.read.parquet(f"{d}/text_files.parquet")
    table = str(scratch / "totals")
    days = file_jobs.batch_dates(files, spark)
    run = lambda **to: file_jobs.run_daily_batches(spark, files, table, compact_after=compact_after, **to)
    first = run(through=days[len(days) // 2])
    assert len(first) == len(days) // 2 + 1
    assert len(first) + len(run()) == len(days)
    assert run() == []
    got = {r.word: r.cnt for r in file_jobs.totals_table(spark, table).collect()}
    assert got == dict(corpus_word_counts(d))


def test_watched_files_take_few_tasks(spark, scratch):
    """More files or partitions than cores don't mean more tasks, each of which reports to the driver."""
    (scratch / "in").mkdir()
    for i in range(100):
        (scratch / "in" / f"{i}.txt").write_text("a b")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        files = file_jobs.watched_files(spark, str(scratch / "in"))
        query = file_jobs.start_file_word_totals(files, str(scratch / "totals"), str(scratch / "checkpoint"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 50
    assert {tuple(r) for r in current_totals(spark, str(scratch / "totals")).collect()} == {("a", 100), ("b", 100)}
