"""Line and word rules, word counting and the ranked count of a text column."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import duck, rows, tables_dir
from wordmill.functions.text import split_lines, split_words
from wordmill.operators.words import count_words, sort_by_count_desc, sum_by_key, tokenize, top_k
from wordmill.plans.documents import RANKED_WORDS_OF_DOCUMENTS_SQL, word_count_from_column
from wordmill.sources.columns import lines_from_column


def java_split_on_space(s: str) -> list[str]:
    """Brute-force statement of Java's ``s.split(" ")``: trailing empties dropped."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_lines(cell: str) -> list[str]:
    """Brute-force statement of the line rules for one cell."""
    if cell == "":
        return []
    for end in ("\r\n", "\r", "\n"):
        if cell.endswith(end):
            cell = cell[: -len(end)]
            break
    out, cur, i = [], "", 0
    while i < len(cell):
        if cell.startswith("\r\n", i):
            out.append(cur); cur = ""; i += 2
        elif cell[i] in "\r\n":
            out.append(cur); cur = ""; i += 1
        else:
            cur += cell[i]; i += 1
    out.append(cur)
    return out


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a, a", ["A", "a,", "a"]),
    ("a\xa0", ["a\xa0"]),
    (None, []),
]


def test_split_words_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = dict(rows(df.select("i", split_words(F.col("line")))))
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_ranked_counts_of_edge_lines(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "line string")
    got = rows(sort_by_count_desc(count_words(tokenize(df))))
    assert got == [("a", 5), ("", 3), ("b", 2), ("A", 1), ("a\tb", 1), ("a,", 1), ("a\xa0", 1)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="a \t\xa0", max_size=6), min_size=1, max_size=60))
def test_split_words_matches_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = dict(rows(df.select("i", split_words(F.col("line")))))
    assert [got[i] for i in range(len(lines))] == [java_split_on_space(s) for s in lines]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="a\r\n ", max_size=6), min_size=1, max_size=60))
def test_split_lines_matches_rules(spark, cells):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(cells)], "i int, t string")
    got = dict(rows(df.select("i", split_lines(F.col("t")))))
    assert [got[i] for i in range(len(cells))] == [python_lines(s) for s in cells]


def test_lines_from_column_numbers_lines(spark):
    # Made-up cells covering every terminator, blank lines and a cell of spaces.
    df = spark.createDataFrame(
        [(1, "a\r\nb\rc\n\nd"), (2, "x\n"), (3, "   "), (4, ""), (5, None), (6, "\n"), (1, "a\r\nb\rc\n\nd")],
        "id int, t string",
    )
    got = sorted(rows(lines_from_column(df, "t", keep=["id"])))
    assert got == sorted([
        (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"),
        (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"),
        (2, 1, "x"), (3, 1, "   "), (6, 1, ""),
    ])


def test_sum_by_key_is_64_bit(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1)], "word string, cnt int")
    assert rows(sum_by_key(df)) == [("a", 2147483648)]


def test_byte_order_of_words(spark):
    words = ["a", "B", "", "\xe9", "～", "\U0001f600", "10", "9"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = [w for w, _ in rows(count_words(df).orderBy("word"))]
    assert got == ["", "10", "9", "B", "a", "\xe9", "～", "\U0001f600"]


def test_counts_do_not_depend_on_partitioning(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").select("text")
    one = rows(count_words(tokenize(lines_from_column(docs.coalesce(1), "text"))))
    many = rows(count_words(tokenize(lines_from_column(docs.repartition(7), "text"))))
    assert sorted(one) == sorted(many)
    halves = docs.randomSplit([0.5, 0.5], seed=3)
    summed = sum_by_key(
        count_words(tokenize(lines_from_column(halves[0], "text"))).unionByName(
            count_words(tokenize(lines_from_column(halves[1], "text")))
        )
    )
    assert sorted(rows(summed)) == sorted(one)
    n_tokens = tokenize(lines_from_column(docs, "text")).count()
    assert sum(c for _, c in one) == n_tokens


def test_word_count_from_column_matches_sql_in_order(spark):
    got = rows(word_count_from_column(spark, tables_dir("sf0.01")))
    expected = duck("sf0.01").execute(RANKED_WORDS_OF_DOCUMENTS_SQL).fetchall()
    assert got == expected
    assert got[0] == ("the", 11605)


def test_top_k_ranks_ties_by_word(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, cnt long")
    assert rows(top_k(df, 3)) == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]
