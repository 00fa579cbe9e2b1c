"""Both jobs, the listings and the copy over a small hand-made corpus with exact expected bytes."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from wordmill.functions.times import run_stamp
from wordmill.plans.jobs import word_count_by_word, word_count_ranked
from wordmill.sinks.text import UnsafeOutputError, copy_dataset
from wordmill.sources.inventory import complete_inventory, default_inventory
from wordmill.sources.text import scan_text

# Made-up corpus covering plain, log, gzip, empty, hidden and nested files.
CORPUS = {
    "file1.txt": b"hello world\nhello spark\n",
    "file2.txt": b"hello data\nspark",
    "notes.log": b"log only\n",
    "more.txt.gz": gzip.compress(b"zipped\n"),
    "empty.txt": b"",
    "_skip.txt": b"hidden\n",
    ".skip.txt": b"hidden\n",
    "sub/deep.txt": b"deep\n",
}


@pytest.fixture()
def corpus() -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, data in CORPUS.items():
        path = os.path.join(root, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def read_parts(path: str) -> bytes:
    out = b""
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), "rb") as fh:
                out += fh.read()
    return out


def test_word_ordered_job(spark, corpus):
    out = os.path.join(corpus, "out")
    os.makedirs(os.path.join(out, "stale"))
    with open(os.path.join(out, "stale", "x"), "w") as fh:
        fh.write("old")
    word_count_by_word(spark, os.path.join(corpus, "in"), out)
    assert not os.path.exists(os.path.join(out, "stale"))
    assert read_parts(out) == b"data\t1\nhello\t3\nlog\t1\nonly\t1\nspark\t2\nworld\t1\nzipped\t1\n"


def test_ranked_job_over_txt_glob(spark, corpus):
    base = os.path.join(corpus, "runs")
    report = word_count_ranked(spark, os.path.join(corpus, "in", "*.txt"), base, run_id="240305140709")
    assert read_parts(report.output) == b"(hello,3)\n(spark,2)\n(data,1)\n(world,1)\n"
    with pytest.raises(AnalysisException):
        word_count_ranked(spark, os.path.join(corpus, "in", "*.txt"), base, run_id="240305140709")
    with pytest.raises(AnalysisException):
        word_count_ranked(spark, os.path.join(corpus, "nothing", "*.txt"), base)


def test_run_stamp_is_utc_second():
    assert run_stamp(datetime(2024, 3, 5, 14, 7, 9, tzinfo=timezone.utc)) == "240305140709"


def test_recursive_scan_and_listings(spark, corpus):
    scan = scan_text(spark, os.path.join(corpus, "in"), recursive=True, relative_to=corpus)
    assert sorted((r.path, r.line) for r in scan.lines.collect()) == sorted([
        ("/in/file1.txt", "hello world"), ("/in/file1.txt", "hello spark"), ("/in/file2.txt", "hello data"),
        ("/in/file2.txt", "spark"), ("/in/notes.log", "log only"), ("/in/more.txt.gz", "zipped"),
        ("/in/sub/deep.txt", "deep"),
    ])
    default = sorted(r.path for r in default_inventory(spark, os.path.join(corpus, "in"), relative_to=corpus).collect())
    assert default == ["/in/file1.txt", "/in/file2.txt", "/in/more.txt.gz", "/in/notes.log", "/in/sub/deep.txt"]
    complete = {r.path: r for r in complete_inventory(spark, os.path.join(corpus, "in"), relative_to=corpus).collect()}
    assert sorted(complete) == sorted("/in/" + n for n in CORPUS)
    assert complete["/in/empty.txt"].len == 0 and complete["/in/_skip.txt"].name == "_skip.txt"


def test_line_rules_and_text_copy(spark, corpus):
    src = os.path.join(corpus, "rules")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "wb") as fh:
        fh.write(b"a\r\nb\rc\n\nd")
    with open(os.path.join(src, "bom.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfa b\n")
    with open(os.path.join(src, "a b+c.txt"), "wb") as fh:
        fh.write(b"a\xff a\xfe\n")
    scan = scan_text(spark, src, relative_to=corpus)
    got = sorted((r.path, r.line) for r in scan.lines.collect())
    assert got == sorted([
        ("/rules/a.txt", "a"), ("/rules/a.txt", "b"), ("/rules/a.txt", "c"), ("/rules/a.txt", ""),
        ("/rules/a.txt", "d"), ("/rules/bom.txt", "a b"), ("/rules/a b+c.txt", "a� a�"),
    ])
    target = os.path.join(corpus, "copy")
    copy_dataset(scan_text(spark, os.path.join(src, "a.txt")).lines.select("line"), target, "text", sources=[src])
    assert read_parts(target) == b"a\nb\nc\n\nd\n"
    with open(os.path.join(src, "a.txt"), "rb") as fh:
        assert fh.read() == b"a\r\nb\rc\n\nd"
    with pytest.raises(UnsafeOutputError):
        word_count_by_word(spark, src, os.path.join(corpus))


def test_single_file_outputs_keep_order(spark, corpus):
    out = os.path.join(corpus, "one")
    word_count_by_word(spark, os.path.join(corpus, "in"), out, single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    assert read_parts(out) == b"data\t1\nhello\t3\nlog\t1\nonly\t1\nspark\t2\nworld\t1\nzipped\t1\n"
    report = word_count_ranked(spark, os.path.join(corpus, "in", "*.txt"), os.path.join(corpus, "runs"),
                               run_id="240305140710", single_file=True)
    assert len([n for n in os.listdir(report.output) if n.startswith("part-")]) == 1
    assert read_parts(report.output) == b"(hello,3)\n(spark,2)\n(data,1)\n(world,1)\n"


def test_complete_listing_through_arrow(spark, corpus):
    got = complete_inventory(spark, "file://" + os.path.join(corpus, "in"), relative_to=corpus, posix=False)
    rows = {r.path: r for r in got.collect()}
    assert sorted(rows) == sorted("/in/" + n for n in CORPUS)
    assert rows["/in/file2.txt"].len == len(CORPUS["file2.txt"]) and rows["/in/file2.txt"].owner is None


def test_file_inventory_modes(spark, corpus):
    from wordmill.sources.inventory import file_inventory

    root = os.path.join(corpus, "in")
    assert file_inventory(spark, root).count() == 5
    assert file_inventory(spark, root, complete=True).count() == len(CORPUS)


def test_guard_sees_through_escaped_names(spark, corpus):
    src = os.path.join(corpus, "my texts")
    os.makedirs(src)
    with open(os.path.join(src, "a b.txt"), "wb") as fh:
        fh.write(b"x y\n")
    scan = scan_text(spark, os.path.join(src, "*.txt"))
    from wordmill.sinks.text import input_locations, write_tsv
    from wordmill.operators.words import count_words, tokenize

    counts = count_words(tokenize(scan.lines))
    with pytest.raises(UnsafeOutputError):
        write_tsv(counts, src, input_uris=input_locations(scan.lines))
    assert os.path.exists(os.path.join(src, "a b.txt"))


def test_damaged_gzip_is_skipped_or_fails(spark, corpus):
    src = os.path.join(corpus, "gz")
    os.makedirs(src)
    with open(os.path.join(src, "ok.txt.gz"), "wb") as fh:
        fh.write(gzip.compress(b"fine\n"))
    with open(os.path.join(src, "cut.txt.gz"), "wb") as fh:
        # Made-up damage: a gzip stream cut short on purpose.
        fh.write(gzip.compress(b"never complete\n" * 500)[:-12])
    scan = scan_text(spark, src, relative_to=corpus)
    assert [r.line for r in scan.lines.collect()] == ["fine"] and [r.path for r in scan.skipped.collect()] == ["/gz/cut.txt.gz"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_text(spark, src, skip_damaged_gzip=False).lines.collect()


def test_table_copy_modes(spark, corpus):
    from wordmill.sinks.text import copy_table

    src = os.path.join(corpus, "table")
    # Made-up rows with a null, an empty string and an exact duplicate.
    rows = [(1, "a b"), (2, None), (2, None), (3, "")]
    spark.createDataFrame(rows, "id long, line string").coalesce(1).write.parquet(src)
    before = sorted(os.listdir(src))
    target = os.path.join(corpus, "copy_table")
    copy_table(spark, src, target)
    got = spark.read.parquet(target)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(FileExistsError):
        copy_table(spark, src, target)
    copy_table(spark, src, target, mode="append")
    assert spark.read.parquet(target).count() == 2 * len(rows)
    with pytest.raises(UnsafeOutputError):
        copy_table(spark, src, src, mode="overwrite")
    with pytest.raises(UnsafeOutputError):
        copy_table(spark, src, corpus, mode="overwrite")
    assert sorted(os.listdir(src)) == before
