"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from wordmill.llm import search
from wordmill.llm.search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs: list[tuple], items: list[tuple], limit: int) -> Counter:
    own = [(i, terms(t)) for i, t in docs]
    total, words = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    holders = Counter(x for _, t in own for x in set(t))
    found: Counter = Counter()
    for item, query in items:
        ranked = []
        for i, t in own:
            times, m, score = Counter(t), 75 + 25 * len(t) * total // max(words, 1), 0
            for x in terms(query):
                if times[x]:
                    score += floor(1000 * log((2 * total + 2) / (2 * holders[x] + 1))) * (10**9 * times[x] // (1000 * times[x] + 12 * m))
            if score:
                ranked.append((-score, i is None, i or 0, i))
        found.update((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(ranked)[:limit], 1))
    return found


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdÉö7", k=rng.randint(1, 5))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    rows = [(i, rng.choice([" ", "_", ", "]).join(rng.choices(vocabulary, weights, k=rng.choice([3, 30, 300])))) for i in range(700)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(200)]
    return [*rows, (5, rows[5][1]), (None, rows[7][1].upper()), (2000, None), (2001, ""), (2002, "-- \n"), (2003, "a " * 50_000)]


@pytest.mark.parametrize(("cells", "depth", "query_bytes"), [(4 << 20, 32, 4 << 20), (2000, 1, 4 << 20), (20_000, 4, 700)])
def test_best_documents(spark, texts, cells, depth, query_bytes, monkeypatch):
    """The same hits, in order, however documents and queries are dealt out."""
    for name, value in (("BLOCK_CELLS", cells), ("FIRST_DEPTH", depth), ("QUERY_BYTES", query_bytes)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(8)
    items = [(i, " ".join(terms(texts[i * 7][1])[:rng.randint(1, 40)]).upper()) for i in range(20)]
    items += [(50, None), (51, "?!"), (52, "nowhere"), (None, "a A a"), (53, texts[0][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, item_id string, score int").repartition(4)
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    assert Counter(map(tuple, best_documents(docs, queries, 10).collect())) == expected(texts, items, 10)


def test_nothing_to_find(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
