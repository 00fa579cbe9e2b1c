"""Ranked word search: the best documents for each of many queries.

A term's share of a document's score depends on that document alone, so for every
term the documents can be listed by falling impact.  A query reads the lists of
its terms from the top, side by side.  A document met in one list is looked up in
all others, which marks its place there as seen.  Each list then has a best
position, up to which every place is seen.  No unseen document can score more than
the impacts next to those positions add up to; once that bound is below the score
of the last hit wanted, the query is answered.

Spark deals the documents into blocks of bounded size.  A task answers all queries
on one block after another and keeps only the best hits, so that later blocks are
left sooner.  Scores are whole numbers and the same for any dealing into blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.shared import stored

# Queries are sent to all tasks together up to this many bytes of text; more are answered in turns.
QUERY_BYTES = 4 << 20
# A block's table of impacts has about this many cells: documents times terms.
BLOCK_CELLS = 4 << 20
# Places read from each list at first; the number doubles from step to step.
FIRST_DEPTH = 32

_NO_ID = (1 << 63) - 1
# Letters and digits of ASCII in lower case, and all other bytes from 0x80 on; the rest separates terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)).lower() + bytes(range(0x80, 0x100))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


def _match(saved: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(saved.value)}
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("_text"):
                own = terms(text.as_py())
                counts = Counter(filter(lambda i: i is not None, map(numbers.get, own)))
                lengths.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"],
            )

    return match


@dataclass
class Hits:
    """The best hits of one query so far, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, ids: np.ndarray, limit: int) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:limit]
        self.scores, self.ids = scores[best], ids[best]

    def last(self, limit: int) -> int:
        """The score that a further hit must reach."""
        return int(self.scores[-1]) if len(self.scores) == limit else 1


class Lists:
    """One block's documents, listed for every term by falling impact."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, found: np.ndarray, times: np.ndarray, corpus: Corpus):
        norms = np.array([75 + 25 * n * corpus.documents // max(corpus.terms, 1) for n in lengths.tolist()], np.int64)
        impacts = corpus.weights[found] * (1_000_000_000 * times // (1000 * times + 12 * norms[docs]))
        order = np.lexsort((docs, -impacts, found))
        self.ids = ids
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(found[order], np.arange(len(corpus.weights) + 1))
        self.table = np.zeros((len(corpus.weights), len(ids)), np.int64)
        self.table[found, docs] = impacts

    def search(self, query: tuple[np.ndarray, np.ndarray], hits: Hits, limit: int) -> None:
        """Add this block's best documents to ``hits``."""
        wanted, repeats = query
        used = self.starts[wanted + 1] > self.starts[wanted]
        wanted, repeats = wanted[used], repeats[used]
        starts, ends = self.starts[wanted], self.starts[wanted + 1]
        seen = np.zeros(len(self.ids), bool)
        best = starts.copy()  # every place before it is seen
        depth = FIRST_DEPTH
        while True:
            open_lists = best < ends
            bound = int(self.impacts[best[open_lists]] @ repeats[open_lists])
            if bound < hits.last(limit):
                return
            read = [self.docs[b:min(s + depth, e)] for b, s, e in zip(best, starts, ends, strict=True)]
            new = np.unique(np.concatenate(read))
            new = new[~seen[new]]
            seen[new] = True
            scores = repeats @ self.table[np.ix_(wanted, new)]
            good = scores >= hits.last(limit)
            hits.add(scores[good], self.ids[new[good]], limit)
            for i, end in enumerate(ends):
                while best[i] < end:
                    ahead = seen[self.docs[best[i]:min(best[i] + depth, end)]]
                    step = int(ahead.argmin()) if not ahead.all() else len(ahead)
                    best[i] += step
                    if step < len(ahead):
                        break
            depth *= 2


@dataclass
class Corpus:
    """What a score needs to know of the whole corpus."""

    documents: int
    terms: int
    weights: np.ndarray


def weight(documents: int, holders: int) -> int:
    """How much a term tells that ``holders`` of all documents have."""
    return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))


def _answer(saved: Broadcast, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = saved.value
        none = np.zeros(0, np.int64)
        hits = [Hits(none, none) for _ in queries]
        size = max(1, BLOCK_CELLS // max(1, len(corpus.weights)))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                found, times = part.column("terms"), part.column("times")
                docs = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy())
                lists = Lists(
                    part.column("doc_id").to_numpy(), part.column("length").to_numpy(), docs,
                    found.flatten().to_numpy(), times.flatten().to_numpy(), corpus,
                )
                for query, own in zip(queries, hits, strict=True):
                    lists.search(query, own, limit)
        numbers = np.repeat(np.arange(len(hits)), [len(h.ids) for h in hits])
        columns = [numbers, np.concatenate([none, *(h.ids for h in hits)]), np.concatenate([none, *(h.scores for h in hits)])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["_query", "doc_id", "score"])

    return answer


def _search(docs: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.collect()  # at most about QUERY_BYTES
    wanted = [Counter(terms(r["_text"])) for r in rows]
    vocabulary = sorted(set(chain.from_iterable(wanted)))
    index = stored(docs.mapInArrow(
        _match(spark.sparkContext.broadcast(vocabulary)), "doc_id long, length long, terms array<int>, times array<long>"
    ))
    total = index.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a term
    weights = np.array([weight(total[0], holders.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    numbers = {term: i for i, term in enumerate(vocabulary)}
    coded = []
    for counts in wanted:
        own = [(numbers[t], n) for t, n in counts.items() if weights[numbers[t]] > 0]
        coded.append((np.array([i for i, _ in own], np.int64), np.array([n for _, n in own], np.int64)))
    saved = spark.sparkContext.broadcast((Corpus(total[0], total[1] or 0, weights), coded))
    best = index.mapInArrow(_answer(saved, limit), "_query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"_query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    ranked = best.withColumn("rank", place).where(F.col("rank") <= limit).join(F.broadcast(names), "_query")
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` best documents for the ``text`` of each row of ``queries``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores
    rank by ``doc_id``, rows without one last.  Documents that share no telling
    term with a query are no hits, so a query may have fewer, and one without terms
    has none.  Rows that share an id are documents, or queries, of their own.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    queries = queries.select("item_id", data.alias("_text"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), data.alias("_text"))
    size = queries.agg(F.sum(F.octet_length("_text") + 16)).first()[0] or 0
    turns = -(-size // QUERY_BYTES) or 1
    turn = F.pmod(F.xxhash64("item_id", "_text"), F.lit(turns))
    return reduce(DataFrame.unionAll, [_search(docs, queries.where(turn == i), limit) for i in range(turns)])
