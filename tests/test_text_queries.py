"""Queries over small tables written by the test: word pairs, keywords, repaired text, single-file results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wordmill.plans import feed
from wordmill.plans.jobs import single_file_rankings


def tables(spark, scratch, **rows):
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")
    return str(scratch)


FILES = "file_id bigint, path string, content binary"


def test_wrongly_decoded_lines_are_repaired(spark, scratch):
    # Made-up messages; the third is real latin-1 text, the fourth holds a character no single byte has.
    wrong = "caf\u00e9 \u0416 \U0001f600".encode().decode("latin-1")
    lines = [wrong, wrong, "caf\u00e9", wrong + "\u0416", "plain", "", None]
    sources = [1, 2, 1, 1, 1, 1, 1]
    values = [(i, s, 1, line) for i, (s, line) in enumerate(zip(sources, lines))] + [(7, None, 1, wrong)]
    d = tables(
        spark, scratch,
        line_feed=("line_id bigint, source_id bigint, attempt int, line string", values),
        feed_sources=("source_id bigint, encoding string", [(1, "latin-1"), (2, "utf-8"), (3, None)]),
    )
    got = {r.line_id: (r.line, r.repaired) for r in feed.repair_feed_text(spark, d).collect()}
    expected = {i: (line, False) for i, line in enumerate([*lines, wrong])}
    assert got == expected | {0: ("caf\u00e9 \u0416 \U0001f600", True)}


def test_both_layouts_as_one_file_each(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text("b a b\n\n")
    got = sorted(tuple(r) for r in single_file_rankings(spark, f"{tmp_path}/in/*.txt", f"{tmp_path}/out").collect())
    assert got == [
        ("by_word", 1, "\t1"), ("by_word", 2, "a\t1"), ("by_word", 3, "b\t2"),
        ("ranked", 1, "(b,2)"), ("ranked", 2, "(,1)"), ("ranked", 3, "(a,1)"),
    ]
    assert len(list((tmp_path / "out/by_word").glob("part-*"))) == 1


def test_single_files_are_read_back_in_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    expected = [f"{i:05}\t1" for i in range(3000)]
    (tmp_path / "in/a.txt").write_text(" ".join(line[:5] for line in expected))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = single_file_rankings(spark, f"{tmp_path}/in/*.txt", f"{tmp_path}/out").where("layout = 'by_word'")
        rows = found.select("line_no", "line", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_no, r.line) for r in rows) == list(enumerate(expected, 1))
    assert len({r.task for r in rows}) > 4
