"""Brute-force Python statements of the corpus rules, used to check query results."""

from __future__ import annotations

import gzip
import zlib
from collections import Counter

import pyarrow.parquet as pq


def java_split_on_space(s: str) -> list[str]:
    """Java's ``s.split(" ")``: trailing empty tokens dropped, others kept."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def cell_lines(text: str) -> list[str]:
    """Lines of a text: one final terminator removed, cut at CRLF, CR or LF."""
    if text == "":
        return []
    for end in ("\r\n", "\r", "\n"):
        if text.endswith(end):
            text = text[: -len(end)]
            break
    out, cur, i = [], [], 0
    while i < len(text):
        if text.startswith("\r\n", i):
            out.append("".join(cur)); cur = []; i += 2
        elif text[i] in "\r\n":
            out.append("".join(cur)); cur = []; i += 1
        else:
            cur.append(text[i]); i += 1
    out.append("".join(cur))
    return out


def inflate(data: bytes) -> bytes | None:
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def decode_file(path: str, content: bytes | None) -> str | None:
    """Decoded text of a stored file, or None when it cannot be read."""
    if content is None:
        return None
    if path.endswith(".gz"):
        content = inflate(content)
        if content is None:
            return None
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    return content.decode("utf-8", "replace")


def stored_files(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/text_files.parquet").to_pylist()


def corpus_lines(tables_dir: str):
    """(file row, line_no, line) for every readable stored file."""
    for row in stored_files(tables_dir):
        text = decode_file(row["path"], row["content"])
        if text is None:
            continue
        for i, line in enumerate(cell_lines(text), start=1):
            yield row, i, line


def corpus_word_counts(tables_dir: str) -> Counter:
    c = Counter()
    for _, _, line in corpus_lines(tables_dir):
        if line != "" and line.rstrip(" ") == "":
            continue
        c.update(java_split_on_space(line.rstrip(" ")) if line else [""])
    return c


def line_words(line: str) -> list[str]:
    if line != "" and line.rstrip(" ") == "":
        return []
    return java_split_on_space(line.rstrip(" ")) if line else [""]
