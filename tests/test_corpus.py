"""Stored-corpus queries against brute-force Python over the same table."""

from __future__ import annotations

import gzip

import pytest
from conftest import rows, tables_dir
from wordmill.functions.gzipped import inflate_members, members_complete

SCALES = ["sf0.01", "odd"]


def test_gzip_member_checks():
    one = gzip.compress(b"hello\n")
    two = one + gzip.compress(b"world\n")
    assert inflate_members(two) == b"hello\nworld\n"
    assert members_complete(two) and members_complete(b"")
    assert not members_complete(one[:-3]) and inflate_members(one[:-3]) is None
    assert not members_complete(one + b"junk") and inflate_members(b"not gzip") is None
    big = gzip.compress(bytes(range(256)) * 40000)
    assert members_complete(big) and not members_complete(big[:-1])


def test_quarantine_is_written_and_skipped(spark, scratch):
    from wordmill.operators.validation import skip_quarantined, validate_files, write_quarantine

    d = tables_dir("sf0.01")
    files = spark.read.parquet(f"{d}/text_files.parquet")
    report = validate_files(files)
    target = str(scratch / "quarantine")
    write_quarantine(report, target)
    held = spark.read.parquet(target)
    expected = {(r[0], r[2]) for r in rows(report) if r[2] in ("null_content", "corrupt_gzip")}
    assert {tuple(r) for r in held.collect()} == expected and expected
    kept = skip_quarantined(files, held)
    assert kept.count() == files.count() - len(expected)
    assert {r.file_id for r in kept.collect()}.isdisjoint({k for k, _ in expected})
