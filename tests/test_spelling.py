"""Spelling suggestions against comparing every pair of words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from wordmill.operators import spelling
from wordmill.operators.spelling import suggestions


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(counts: dict[str, int]) -> set[tuple]:
    found = set()
    for a, n in counts.items():
        near = [(distance(a, b), -m, b.encode(), b) for b, m in counts.items() if m > n and abs(len(a) - len(b)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            d, m, _, b = min(near)
            found.add((a, n, b, -m, d))
    return found


@pytest.mark.parametrize("pattern_length", [24, 5])
def test_suggestions(spark, pattern_length, monkeypatch):
    """Made-up words of all lengths, many of them edits of others; long ones are matched another way."""
    monkeypatch.setattr(spelling, "PATTERN_LENGTH", pattern_length)
    rng = random.Random(5)
    words = ["".join(rng.choices("abé😀", k=n)) for n in [1, 2, 3, 4, 5, 6, 7, 8] * 20 + [23, 24, 25, 26, 27, 60] * 4]
    for word in list(words):
        for _ in range(2):
            edited = list(word)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(edited) + 1)
                edited[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
            words.append("".join(edited) or "b")
    counts = {w: rng.choice([1, 1, 2, 3, 50]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    assert {tuple(r) for r in suggestions(table).collect()} == expected(counts)


def test_no_words(spark):
    assert suggestions(spark.createDataFrame([], "word string, cnt long")).where(F.col("word").isNotNull()).count() == 0


def test_patterns_are_not_broadcast(spark):
    """A few words have very many patterns, which don't fit the memory of one machine."""
    words = spark.range(50).selectExpr("concat('word', id) AS word", "id AS cnt")
    plan = suggestions(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_patterns_are_shuffled_once(spark, monkeypatch):
    """Patterns are hundreds of times as many as the words: they move between tasks once, and to many of them."""
    monkeypatch.setattr(spelling, "PATTERNS_PER_TASK", 100, raising=False)
    words = spark.range(50).selectExpr("concat('word', id) AS word", "id AS cnt")
    plan = suggestions(words)._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"Exchange hashpartitioning\(pattern#\d+, (\d+)\)", plan)
    assert len(tasks) == 1 and int(tasks[0]) == sum(2 * len(f"word{i}") ** 2 for i in range(50)) // 100 + 1


def test_common_pattern_and_odd_rows(spark):
    """Words of two characters all share one pattern; equal counts suggest nothing; a missing word is no word."""
    counts = {a + b: 2 + (a == b) for a in "abcdefghij" for b in "abcdefghij"} | {"xy": 9, "z": 1}
    rows = [*counts.items(), ("xy", 9), (None, 5), ("", 0)]
    found = suggestions(spark.createDataFrame(rows, "word string, cnt long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected(counts | {"": 0}))
