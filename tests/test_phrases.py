"""Phrase search against looking at every place, on made-up lines and on the tables."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from wordmill.operators.phrases import find_phrases, write_phrase_index

from tests.brute import  line_words


def places(lines: list[tuple], phrases: list) -> Counter:
    """Every (phrase, file, line, pos), by trying all places."""
    starts: dict = {}
    for file, no, line in lines:
        words = line_words(line)
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            starts.setdefault(pair, []).append((file, no, i, words))
    found: Counter = Counter()
    for words in {tuple(line_words(p)) for p in phrases if p is not None}:
        if len(words) > 1:
            for file, no, i, line in starts.get(words[:2], ()):
                if tuple(line[i:i + len(words)]) == words:
                    found[" ".join(words), file, no, i + 1] += 1
    return found


def test_phrases_of_few_words(spark, scratch):
    """Three words, so that phrases repeat, overlap, and begin or end with empty words."""
    rng = random.Random(2)
    text = ["".join(rng.choices(["a ", "b ", "É ", " ", "\t"], k=rng.randint(0, 12))) for _ in range(400)]
    lines = [(i % 7, i, line) for i, line in enumerate([*text, "a " * 3000 + "b"])]
    phrases = [*text[:200], "a a", "a a ", "a a a a a", "a", "", "   ", None, "b never", " a", "a  a"]
    table = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    write_phrase_index(table.repartition(4), str(scratch / "index"))
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    for search in ("one", "two"):  # the index answers more than once
        found = find_phrases(spark, str(scratch / "index"), asked, str(scratch / search))
        assert Counter(map(tuple, found.collect())) == places(lines, phrases)


def test_nothing_indexed_or_asked(spark, scratch):
    lines = spark.createDataFrame([(1, 1, "a b")], "file_id long, line_no long, line string")
    asked = spark.createDataFrame([("a b",)], "phrase string")
    for name, table, phrases, n in (("x", lines.limit(0), asked, 0), ("y", lines, asked.limit(0), 0), ("z", lines, asked, 1)):
        write_phrase_index(table, str(scratch / name))
        assert find_phrases(spark, str(scratch / name), phrases, str(scratch / f"{name}-search")).count() == n


def test_common_pairs_that_never_meet_lead_nowhere(spark, scratch):
    """A phrase is looked for where three of its words stand together, not wherever two of them do."""
    lines = [(1, i, line) for i, line in enumerate(["a b", "b c", "x b c y"] * 50)]
    write_phrase_index(spark.createDataFrame(lines, "file_id long, line_no long, line string"), str(scratch / "index"))
    phrases = spark.createDataFrame([("a b c",), ("x b c d",)], "phrase string")
    assert find_phrases(spark, str(scratch / "index"), phrases, str(scratch / "search")).count() == 0
    assert spark.read.parquet(str(scratch / "search" / "places")).count() == 0


def test_places_are_read_once(spark, scratch):
    """Phrases of two words and longer ones share one reading of the index's places; repeated and odd ones change nothing."""
    lines = [(1, 1, "a b c d"), (1, 2, "a b"), (2, 1, "b c d"), (2, 2, "b c d"), (3, 1, None), (3, 2, "")]
    write_phrase_index(spark.createDataFrame(lines, "file_id long, line_no long, line string"), str(scratch / "index"))
    phrases = ["a b", "a b", "b c d", "b c d  ", "c d", "a b c d e", None, ""]
    found = find_phrases(spark, str(scratch / "index"), spark.createDataFrame([(p,) for p in phrases], "phrase string"), str(scratch / "search"))
    assert Counter(map(tuple, found.collect())) == places([x for x in lines if x[2]], phrases)
    assert not [f for f in found.inputFiles() if "/index/pairs/" in f]
