"""File scans against brute-force decoding of generated file trees."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from brute import cell_lines
from wordmill.sources.inventory import complete_inventory
from wordmill.sources.text import scan_text

# Made-up file bodies: line endings of every kind, blank lines, byte-order
# marks, invalid UTF-8 and non-ASCII text.
PIECES = [b"a", b"b c", b" ", b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\xff\xfe", b"\xc3\xa9", b"\xe2\x82", b"\t"]
body = st.lists(st.sampled_from(PIECES), max_size=12).map(b"".join)
name = st.sampled_from(["x.txt", "y.log", "_h.txt", ".d.txt", "z.txt.gz", "cut.txt.gz", "multi.txt.gz", "zero.txt.gz", "e.txt", "n"])
entry = st.tuples(st.sampled_from(["d1", "d2", "d1/sub", "_hid"]), name, body)


def decode(data: bytes) -> str:
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    return data.decode("utf-8", "replace")


def write_tree(root: str, entries) -> dict[str, bytes | None]:
    """Write files; returns each file's plain bytes, or None for a damaged gzip file."""
    plain = {}
    for d, n, data in entries:
        path = f"{root}/{d}/{n}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        if n.startswith("zero"):
            open(path, "wb").close()
            plain[path] = b""
        elif n.endswith(".gz"):
            packed = gzip.compress(data)
            if n.startswith("multi"):
                packed = gzip.compress(data[: len(data) // 2]) + gzip.compress(data[len(data) // 2:])
            if n.startswith("cut"):
                packed = packed[: max(1, len(packed) - 5)]
                plain[path] = None
            else:
                plain[path] = data
            with open(path, "wb") as fh:
                fh.write(packed)
        else:
            with open(path, "wb") as fh:
                fh.write(data)
            plain[path] = data
    return plain


def expected(plain, keep) -> list[tuple[str, str]]:
    out = []
    for path, data in plain.items():
        if data is None or not keep(path):
            continue
        out.extend((path, line) for line in cell_lines(decode(data)))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entry, min_size=1, max_size=10, unique_by=lambda e: (e[0], e[1])))
def test_scans_match_brute_force(spark, entries):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain = write_tree(root, entries)
    base = f"{root}/"

    def rel(p: str) -> str:
        return p[len(base):]

    def visible(p: str) -> bool:
        return not any(s.startswith(("_", ".")) for s in rel(p).split("/"))

    def rows(scan):
        return sorted((r.path, r.line) for r in scan.lines.collect())

    def direct(p: str) -> bool:
        return visible(p) and rel(p).count("/") == 1

    if all(d.startswith("_") for d in os.listdir(root)):
        with pytest.raises(FileNotFoundError):
            scan_text(spark, f"{root}/*")
        return
    got = rows(scan_text(spark, f"{root}/*", relative_to=None))
    assert [(p[len("file:"):], l) for p, l in got] == expected(plain, direct)
    got = rows(scan_text(spark, root, recursive=True))
    assert [(p[len("file:"):], l) for p, l in got] == expected(plain, visible)
    damaged = sorted(p for p, d in plain.items() if d is None and direct(p))
    assert sorted(r.path[len("file:"):] for r in scan_text(spark, f"{root}/*").skipped.collect()) == damaged
    txt = [p for p in plain if direct(p) and p.endswith(".txt")]
    globbed = [p for p in plain if rel(p).count("/") == 1 and p.endswith(".txt")]
    if globbed and not txt:
        with pytest.raises(FileNotFoundError):
            scan_text(spark, f"{root}/*/*.txt")
    elif globbed:
        got = rows(scan_text(spark, f"{root}/*/*.txt", relative_to=root))
        assert got == [("/" + rel(p), l) for p, l in expected(plain, lambda p: p in txt)]
    else:
        with pytest.raises(AnalysisException):
            scan_text(spark, f"{root}/*/*.txt")


def test_complete_listing_off_local_mounts_keeps_names(spark, tmp_path):
    for name in ("a b/x y.txt", "p%20q/z.txt", "plain/.hidden"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("x")
    found = complete_inventory(spark, str(tmp_path), relative_to=str(tmp_path), posix=False)
    assert sorted(r.path for r in found.collect()) == ["/a b/x y.txt", "/p%20q/z.txt", "/plain/.hidden"]


@pytest.mark.parametrize("pattern", ["*.txt", "?h.txt", "[_]h.txt", "{_h,.h}.txt"])
def test_pattern_that_matches_hidden_files_only(spark, scratch, pattern):
    (scratch / "_h.txt").write_text("hidden")
    with pytest.raises(FileNotFoundError):
        scan_text(spark, f"{scratch}/{pattern}")
    (scratch / "h.txt").write_text("seen")
    assert scan_text(spark, f"{scratch}/?.txt").lines.count() == 1


@pytest.mark.parametrize("posix", [True, False])
def test_complete_listing_of_one_file(spark, scratch, posix):
    (scratch / "one file%20.txt").write_text("12345")
    found = complete_inventory(spark, f"{scratch}/one file%20.txt", posix=posix).collect()
    assert [(r["name"], r["len"], r["is_file"]) for r in found] == [("one file%20.txt", 5, True)]
