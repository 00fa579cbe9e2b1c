"""Benchmark passages inside documents, found by fingerprints of item-sized windows.

A window as long as the item slides over each document.  Windows and items are
rows of word n-grams (shingles), and similar ones share many:

1. A window is passed over unless enough of its shingles occur in some item.
2. Windows and items have three SimHashes of 64 bits each.  A window is compared
   with the items of its length that differ from it in at most 15 bits of one of
   them.  Each SimHash is indexed in eight blocks of eight bits: two that are so
   close differ in at most one bit of some block, so looking up each block with
   up to one bit changed finds them all.
3. What remains is compared exactly.

One SimHash alone would miss about 2 % of the windows that are just similar
enough; all three miss fewer than one in 10,000.  The exact mode misses none: it
lists each item under its rarest shingles, as many as it takes for every similar
window to hold at least one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.textbytes import blocks, mix, ngrams, words

# Items are sent to every task in slices of about this many bytes of text; each slice is one pass over the documents.
SLICE_BYTES = 16 << 20
FINGERPRINTS = 3
RADIUS = 15
BLOCKS = 8
# Windows and pairs of a window and an item that are held at a time.
WINDOWS = 1 << 14
PAIRS = 1 << 20

_VOTES = np.array([[2 * (v >> b & 1) - 1 for b in range(8)] for v in range(256)], np.int32)
_NEAR = np.array([[v, *(v ^ 1 << b for b in range(8))] for v in range(256)])  # values within one bit


def similarity(window: np.ndarray, item: np.ndarray) -> float:
    """Jaccard similarity of two rows of shingles, each weighing as often as it occurs."""
    names, place = np.unique(np.concatenate([window, item]), return_inverse=True)
    a = np.bincount(place[:len(window)], minlength=len(names))
    b = np.bincount(place[len(window):], minlength=len(names))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def spread_out(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``end``, after the index of the range that each is from."""
    counts = end - first
    source = np.repeat(np.arange(len(first)), counts)
    return source, np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + first[source]


def fingerprints(own: np.ndarray, begin: np.ndarray, width: int, which: int) -> np.ndarray:
    """SimHash number ``which`` of each window of ``width`` shingles, as eight bytes."""
    bits = mix(own + np.uint64(which)).view(np.uint8).reshape(-1, 8)
    votes = np.zeros((len(own) + 1, 64), np.int32)
    np.cumsum(_VOTES[bits].reshape(-1, 64), 0, out=votes[1:])
    return np.packbits(votes[begin + width] > votes[begin], axis=1)


class FingerprintIndex:
    """Items of one length by the blocks of their SimHashes."""

    def __init__(self, own: np.ndarray) -> None:
        self.tables = []
        count, length = own.shape
        for which in range(FINGERPRINTS):
            prints = np.concatenate([fingerprints(item, np.array([0]), length, which) for item in own])
            keys = (256 * np.arange(BLOCKS)[None, :, None] + _NEAR[prints]).reshape(-1)
            order = np.argsort(keys, kind="stable")
            owner = np.repeat(np.arange(count), BLOCKS * _NEAR.shape[1])[order]
            # Items whose block b is within one bit of v are owner[edges[256 * b + v]:edges[256 * b + v + 1]].
            self.tables.append((prints, owner, np.searchsorted(keys[order], np.arange(256 * BLOCKS + 1))))

    def near(self, windows: np.ndarray, which: int) -> Iterator[np.ndarray]:
        """All pairs of a window and an item that differ in at most ``RADIUS`` bits, some at a time."""
        prints, owner, edges = self.tables[which]
        step = max(1, PAIRS // len(prints))
        for start in range(0, len(windows), step):
            part = windows[start:start + step]
            keys = (256 * np.arange(BLOCKS) + part).reshape(-1)
            lookup, entry = spread_out(edges[keys], edges[keys + 1])
            pairs = np.unique(lookup // BLOCKS * len(prints) + owner[entry])
            window, item = pairs // len(prints), pairs % len(prints)
            close = np.bitwise_count(part[window] ^ prints[item]).sum(1) <= RADIUS
            yield np.column_stack([window[close] + start, item[close]])

    def candidates(self, own: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
        """All pairs of a window, from ``begin`` on, and an item with a similar fingerprint."""
        found = [np.zeros((0, 2), np.int64)]
        cuts = np.flatnonzero(np.diff(begin // WINDOWS)) + 1
        for part in np.split(begin, cuts):
            stretch = own[part[0]:part[-1] + width]
            for which in range(FINGERPRINTS):
                for pairs in self.near(fingerprints(stretch, part - part[0], width, which), which):
                    found.append(np.column_stack([part[pairs[:, 0]], pairs[:, 1]]))
        return np.unique(np.concatenate(found), axis=0)


class RareShingleIndex:
    """Items of one length by their rarest shingles; ``known`` shingles occur ``times`` times in all items."""

    def __init__(self, own: np.ndarray, known: np.ndarray, times: np.ndarray, percent: int) -> None:
        length = own.shape[1]
        # A similar window holds at least percent % of the item's shingles, so it can't miss all of these.
        listed = length - -(-percent * length // 100) + 1
        order = np.argsort(times[np.searchsorted(known, own)], axis=1, kind="stable")[:, :listed]
        rare = np.take_along_axis(own, order, axis=1).reshape(-1)
        owner = np.repeat(np.arange(len(own)), order.shape[1])
        order = np.argsort(rare, kind="stable")
        self.rare, self.owner = rare[order], owner[order]

    def candidates(self, own: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
        """All pairs of a window, from ``begin`` on, and an item that has one of its rarest shingles there."""
        at, entry = spread_out(np.searchsorted(self.rare, own, "left"), np.searchsorted(self.rare, own, "right"))
        pair, window = spread_out(np.searchsorted(begin, at - width, "right"), np.searchsorted(begin, at, "right"))
        return np.unique(np.column_stack([begin[window], self.owner[entry[pair]]]), axis=0)


def index_items(texts: list[str], n: int, percent: int, exact: bool) -> tuple[np.ndarray, dict[int, tuple]]:
    """All shingles of the items, and per item length: places in ``texts``, shingles and an index of them."""
    shingles: dict[int, np.ndarray] = {}
    for block in blocks(pa.array(texts, pa.large_string())):
        found = words(block, fold_case=True)
        rows, starts = ngrams(found, n)
        for i in np.flatnonzero(np.diff(found.offsets) >= n):
            shingles[block.first + int(i)] = rows[starts[i]:starts[i + 1]]
    known, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles.values()]), return_counts=True)
    by_length: dict[int, tuple] = {}
    for length in sorted({len(s) for s in shingles.values()}):
        places = [i for i, s in shingles.items() if len(s) == length]
        own = np.array([shingles[i] for i in places])
        by_length[length] = (places, own, RareShingleIndex(own, known, times, percent) if exact else FingerprintIndex(own))
    return known, by_length


def _search(n: int, percent: int, items: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def passages(own: np.ndarray, hits: np.ndarray, by_length: dict[int, tuple]) -> dict[int, tuple[float, int]]:
        """The most similar window of one document for each item that it holds."""
        best: dict[int, tuple[float, int]] = {}
        before = np.concatenate([[0], np.cumsum(hits)])
        for length, (places, shingles, index) in by_length.items():
            width = min(length, len(own))
            least = -(-percent * (width + length) // (100 + percent))  # what two rows of these lengths must share
            begin = np.flatnonzero(before[width:] - before[:len(before) - width] >= least)
            if not len(begin):
                continue
            for w, i in index.candidates(own, begin, width).tolist():
                alike = similarity(own[w:w + width], shingles[i])
                if 100 * alike >= percent and (-alike, w) < best.get(places[i], (0.0, 0)):
                    best[places[i]] = (-alike, w)
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, by_length = items.value
        for batch in batches:
            out: list[tuple[int, int, float, int]] = []
            for block in blocks(batch.column("text")):
                rows, starts = ngrams(words(block, fold_case=True), n)
                hits = known[np.minimum(np.searchsorted(known, rows), len(known) - 1)] == rows
                for i in np.unique(np.searchsorted(starts, np.flatnonzero(hits), "right") - 1).tolist():
                    own = slice(starts[i], starts[i + 1])
                    for place, (alike, word) in passages(rows[own], hits[own], by_length).items():
                        out.append((block.first + i, names[place], -alike, word))
            row, item, alike, word = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                    pa.array(alike, pa.float64()), pa.array(word, pa.int64()),
                ],
                ["doc_id", "item_id", "similarity", "first_word"],
            )

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = 5, percent: int = 80, exact: bool = False) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``, ``first_word``.

    One row per document and item, for the item-sized window that is most alike,
    if at least ``percent`` %; ``first_word`` counts from 0.  Words are runs of
    anything but ASCII white space, with A-Z as a-z, and runs of ``n`` words are
    compared.  A document shorter than the item is one window.  Null texts hold
    nothing, and items of fewer than ``n`` words are too short to tell.  With
    ``exact``, no passage can be missed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, -(-size // SLICE_BYTES))
    found = None
    for part in range(slices):
        # About SLICE_BYTES of text, however large the benchmark is.
        rows = sorted(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part).collect()))
        known, by_length = index_items([text for _, text in rows], n, percent, exact)
        if len(known):
            shared = docs.sparkSession.sparkContext.broadcast(([item for item, _ in rows], known, by_length))
            held = docs.mapInArrow(_search(n, percent, shared), "doc_id long, item_id long, similarity double, first_word long")
            found = held if found is None else found.unionByName(held)
    if found is None:
        found = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("first_word")).limit(0)
    return found
