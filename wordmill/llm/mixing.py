"""Mixing sources to target weights by balanced sampling (the cube method).

A source that should give m times its own words takes each document floor(m)
times, and once more with probability m - floor(m).  Those probabilities start a
random walk that only moves where the expected number of documents and the
expected number of words both stay the same (the null space of the two balancing
constraints), until a probability reaches 0 or 1 and that document is decided.
The walk runs in chunks of each source; the few undecided documents of all chunks
meet in a next, smaller round, until one chunk per source remains.  Its last few
documents are landed together on the choice closest to the source's target.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.shared import join_lookup, stored

CHUNK_ROWS = 20_000
LANDING = 16
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
EDGE = 1e-9


def source_targets(totals: DataFrame, weights: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``target`` words for each source: its weight's share of all words, at most ``max_repeats`` times its own.

    What capped sources can't take is shared among the others by weight, until
    none is above its cap.  ``totals`` has source and source_size, ``weights``
    has source and weight (above 0).
    """
    known = stored(totals.join(weights, totals["source"].eqNullSafe(weights["source"])).select(totals["*"], "weight"))
    cap = F.col("source_size") * float(max_repeats)
    words, weight = known.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (words / weight if words else 0.0), 0
    while words:
        full = F.when(cap < F.col("weight") * level, 1).otherwise(0)
        n, taken, rest = known.agg(F.sum(full), F.sum(full * cap), F.sum((1 - full) * F.col("weight"))).first()
        if n == capped or not rest:
            break
        level, capped = (words - taken) / rest, n
    return known.withColumn("target", F.least(cap, F.col("weight") * level))


def flight(p: np.ndarray, size: np.ndarray, rng: random.Random, stop: int = 2) -> np.ndarray:
    """Walk probabilities to 0 or 1, keeping their sum and the sum of size times probability.

    Three undecided documents always allow a step that changes neither sum; the
    step's length is random with mean 0.  At most ``stop`` (2 or more) stay undecided.
    """
    p = p.tolist()
    size = size.tolist()
    waiting = [i for i, x in enumerate(p) if 0 < x < 1]
    rng.shuffle(waiting)
    hand: list[int] = []
    while len(hand) + len(waiting) > stop:
        while len(hand) < 3:
            hand.append(waiting.pop())
        a, b, c = hand
        step = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(hand, step, strict=True) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(hand, step, strict=True) if u)
        move = up if rng.random() * (up + down) < down else -down
        for i, u in zip(hand, step, strict=True):
            x = p[i] + move * u
            p[i] = 0.0 if x < EDGE else 1.0 if x > 1 - EDGE else x
        hand = [i for i in hand if 0 < p[i] < 1]
    return np.array(p)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few documents: the choice whose words, then number, come closest to what is expected."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    choices = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
    words = np.abs(choices @ size[open_] - p[open_] @ size[open_])
    number = np.abs(choices.sum(1) - p[open_].sum())
    p = p.copy()
    p[open_] = choices[np.lexsort((number, np.round(words, 6)))[0]]
    return p


def _decider(seed: str, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that walks one chunk of a source, and lands it in the last round."""

    def decide(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["doc_id", "size"], ignore_index=True)
        rng = random.Random(f"{seed}/{chunk['_chunk'].iloc[0]}/{chunk['source'].iloc[0]}")
        size = chunk["size"].to_numpy(float)
        p = flight(chunk["p"].to_numpy(float), size, rng, LANDING if last else 2)
        return chunk.assign(p=land(p, size) if last else p)

    return decide


def mixed(docs: DataFrame, weights: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, source and ``size``, its number of words; ``weights``
    gives each source's weight, and a source without one is left out.  The mix
    has as many words as ``docs``.  The words of each source come within a few
    of its target, and no document is taken more than ``max_repeats`` times.  A
    null source is a source like any other; documents without words are never
    taken.  The result depends on the rows and ``seed`` alone.
    """
    docs = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = stored(source_targets(totals, weights, max_repeats).withColumnRenamed("source", "_source"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_ = (
        docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(rate + EDGE))
        .withColumn("p", F.greatest(F.lit(0.0), rate - F.col("whole")))
        .drop("_source", "weight")
    )
    largest = targets.agg(F.max("_rows")).first()[0] or 0
    done = None
    for turn in count():
        last = largest <= CHUNK_ROWS
        chunks = F.ceil(F.col("_rows") / CHUNK_ROWS) if turn == 0 else F.lit(-(-largest // CHUNK_ROWS))
        step = open_.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.greatest(chunks, F.lit(1))))
        step = stored(step.groupBy("source", "_chunk").applyInPandas(_decider(f"{seed}/{turn}", last), step.schema))
        decided = step.where("p in (0, 1)")
        done = decided if done is None else done.unionByName(decided)
        if last:
            break
        open_ = step.where("p not in (0, 1)").drop("_chunk")
        largest = open_.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    copies = (F.col("whole") + F.col("p")).cast("int").alias("copies")
    return done.select("doc_id", "source", "size", "source_size", "target", copies)


def take_mix(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the mix takes it.

    Rows that share a ``doc_id``, or have none, are taken equally often.
    """
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    copies = stored(mixed(sizes, weights, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    taken = join_lookup(rows, copies, F.col("id").eqNullSafe(F.col("doc_id")), F.lit(12))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
