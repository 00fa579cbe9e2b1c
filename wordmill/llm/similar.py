"""Groups of near-duplicate documents: an exact similarity join on word n-grams.

Documents are sets of word n-grams (shingles).  Two link when their Jaccard
similarity reaches a threshold.  All links count, but none is listed:

1. Equal sets are collapsed to one, so any number of copies costs one row.
2. Shingles are put in one order for all documents, common ones last.  Two
   similar sets share a shingle in a short prefix of that order.
3. Sets that share a prefix shingle are compared by size, by the shingle's
   position, and by a small histogram of the rest, which rules out most.
   Shingles with the same sets are looked at once, as similar sets share many.
   What remains are clusters of sets that may link.
4. In each cluster every pair is compared exactly, once.

Steps 3 and 4 pass on a cluster's connections, not its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.groups import block_pairs, components, stars, whole_groups
from wordmill.llm.shared import join_lookup, stored
from wordmill.llm.textbytes import blocks, ngrams, words
from wordmill.operators.joins import join_bounded

# Shingles found in more than one of this many documents of a batch are put last, up to COMMON in all.
COMMON_ONE_IN = 1000
COMMON = 100_000
# Bins of the smallest histogram, and elements that a bin holds on average at most: a bin counts up to 255.
HISTOGRAM = 32
BIN_ELEMENTS = 64
# Members of a prefix shingle, and of a cluster, that are compared in one block.
SHINGLE_BLOCK = 4096
CLUSTER_BLOCK = 512
# Documents in clusters are looked up by broadcast up to this many (16 bytes each), by a shuffle beyond.
LOOKUP_ROWS = 1_000_000

# Documents described at a time, which bounds a task's memory.
DESCRIBED_ROWS = 2000

Batches = Iterator[pa.RecordBatch]
Links = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _parts(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, DESCRIBED_ROWS):
            yield batch.slice(start, DESCRIBED_ROWS)


def _shingles(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in blocks(column):
        yield ngrams(words(block, fold_case=True), n)


def _common(n: int) -> Callable[[Batches], Batches]:
    """Count the shingles of each batch that are common in it."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in _shingles(batch.column("text"), n))])
            least = max(8, batch.num_rows // COMMON_ONE_IN)
            slot = (found >> np.uint64(44)).astype(np.int64)
            found = found[np.bincount(slot, minlength=1 << 20)[slot] >= least]
            shingle, times = np.unique(found, return_counts=True)
            kept = times >= least
            yield pa.RecordBatch.from_arrays([pa.array(shingle[kept].view(np.int64)), pa.array(times[kept])], ["shingle", "times"])

    return count


def _bins(size: int, percent: int) -> int:
    """Enough bins, a power of two, for unrelated sets of this size to differ by more than similar ones may."""
    apart = (100 - percent) / (100 + percent)
    return max(HISTOGRAM, 1 << int(np.ceil(np.log2(max(1.0, 6 * apart * apart * size, size / BIN_ELEMENTS)))))


class Shapes:
    """Histograms of many sets, in one table for each number of bins."""

    def __init__(self, column: pa.ChunkedArray):
        data = column.to_pylist()
        self.bins = np.array([len(d) for d in data])
        self.row = np.zeros(len(data), np.int64)
        self.tables = {}
        for bins in np.unique(self.bins).tolist():
            own = np.flatnonzero(self.bins == bins)
            self.row[own] = np.arange(len(own))
            joined = b"".join(data[i] for i in own.tolist())
            self.tables[bins] = np.frombuffer(joined, np.uint8).reshape(-1, bins)

    def _folded(self, rows: np.ndarray, bins: int) -> np.ndarray:
        out = np.zeros((len(rows), bins), np.int32)
        for own in np.unique(self.bins[rows]).tolist():
            here = self.bins[rows] == own
            # Bins are the low bits of a hash, so larger histograms fold onto smaller ones.
            out[here] = self.tables[own][self.row[rows[here]]].reshape(-1, own // bins, bins).sum(1, dtype=np.int32)
        return out

    def differences(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The least number of elements that are in only one of the sets, for each pair."""
        out = np.zeros(len(x), np.int64)
        fewest = np.minimum(self.bins[x], self.bins[y])
        for bins in np.unique(fewest).tolist():
            own = np.flatnonzero(fewest == bins)
            for part in np.array_split(own, 1 + len(own) * bins // (1 << 22)):
                out[part] = np.abs(self._folded(x[part], bins) - self._folded(y[part], bins)).sum(1)
        return out


def _describe(n: int, percent: int, common: Broadcast) -> Callable[[Batches], Batches]:
    """Each document's set: its size, a 128-bit key, a histogram and its prefix."""

    def describe(batches: Batches) -> Batches:
        last, rank = common.value  # common shingles in numeric order, and each one's place among them
        for batch in _parts(batches):
            sizes, keys, shapes, prefixes = [], [], [], []
            for found, starts in _shingles(batch.column("text"), n):
                for begin, end in zip(starts[:-1], starts[1:], strict=True):
                    own = np.unique(found[begin:end])
                    sizes.append(len(own))
                    keys.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    bins = _bins(len(own), percent)
                    counts = np.bincount((own & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
                    shapes.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                    if len(last) and len(own):
                        at = np.minimum(np.searchsorted(last, own), len(last) - 1)
                        order = np.where(last[at] == own, rank[at] + 1, 0)
                        own = own[np.argsort(order, kind="stable")]
                    prefixes.append(own[:len(own) - (percent * len(own) + 99) // 100 + 1].view(np.int64).copy())
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                    pa.array(shapes, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "key", "shape", "prefix"],
            )

    return describe


def _may_link(percent: int) -> Callable[[Batches], Batches]:
    """Connect sets that share a prefix shingle and pass the size, position and histogram filters."""

    def compare(batches: Batches) -> Batches:
        for table, starts in whole_groups(batches, ["shingle", "low", "high"]):
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            node, size, place, block, low, high = (
                table.column(c).to_numpy() for c in ("node", "n_shingles", "place", "block", "low", "high")
            )
            shapes = Shapes(table.column("shape"))
            first, found_a, found_b = np.arange(len(group)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            step = 0
            while True:  # pairs of rows that are 1, 2, 3 ... apart, in all groups at once
                step += 1
                first = first[first < len(group) - step]
                first = first[group[first] == group[first + step]]
                if not len(first):
                    break
                x, y = first, first + step
                fits = (block[x] != block[y]) | (low[x] == high[x])
                fits &= 100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y])
                x, y = x[fits], y[fits]
                both = size[x] + size[y]
                shared = -(-percent * both // (100 + percent))  # what two sets of these sizes must share
                most = np.minimum(place[x], place[y]) + np.minimum(size[x] - place[x], size[y] - place[y])
                fits = most >= shared
                x, y = x[fits], y[fits]
                fits = shapes.differences(x, y) <= (both - 2 * shared)[fits]
                found_a.append(node[x[fits]])
                found_b.append(node[y[fits]])
            a, b = stars(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=Links)

    return compare


def _sets(n: int) -> Callable[[Batches], Batches]:
    def build(batches: Batches) -> Batches:
        for batch in _parts(batches):
            own = [
                np.unique(found[begin:end]).tobytes()
                for found, starts in _shingles(batch.column("text"), n)
                for begin, end in zip(starts[:-1], starts[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("cluster"), batch.column("members"), pa.array(own, pa.binary())],
                ["node", "cluster", "members", "shingles"],
            )

    return build


def _link(percent: int) -> Callable[[Batches], Batches]:
    """Compare all pairs of sets in a cluster exactly and connect those that are similar."""

    def compare(batches: Batches) -> Batches:
        for table, starts in whole_groups(batches, ["cluster", "low", "high"]):
            node, block, low, high = (table.column(c).to_numpy() for c in ("node", "block", "low", "high"))
            sets = table.column("shingles")
            found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                data = [np.frombuffer(s, np.uint64) for s in sets.slice(begin, end - begin).to_pylist()]
                size = np.array([len(s) for s in data])
                edges = np.concatenate([[0], np.cumsum(size)])
                names, token = np.unique(np.concatenate(data), return_inverse=True)
                marked = np.zeros(len(names), np.int32)
                same = low[begin] == high[begin]
                for i in range(end - begin) if same else np.flatnonzero(block[begin:end] == low[begin]):
                    own = token[edges[i]:edges[i + 1]]
                    marked[own] = 1
                    shared = np.add.reduceat(marked[token], edges[:-1])
                    marked[own] = 0
                    similar = 100 * shared >= percent * (size + size[i] - shared)
                    similar &= (np.arange(end - begin) > i) if same else (block[begin:end] == high[begin])
                    found_b.append(node[begin:end][similar])
                    found_a.append(np.full(len(found_b[-1]), node[begin + i]))
            a, b = stars(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=Links)

    return compare


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z as a-z.  A
    document's set holds its runs of ``n`` words; one with fewer words has its
    whole sequence as its only shingle.  Documents link when 100 times the size
    of their sets' intersection is at least ``percent`` times that of the union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Null, empty and wordless texts link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInArrow(_common(n), "shingle long, times long")
    common = counted.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON)
    last = np.array([r[0] for r in common.collect()], np.int64).view(np.uint64)  # at most COMMON numbers
    rank = (len(last) - np.arange(len(last)))[np.argsort(last)]
    shared = docs.sparkSession.sparkContext.broadcast((np.sort(last), rank))

    schema = "doc_id long, n_shingles long, key binary, shape binary, prefix array<long>"
    described = stored(docs.mapInArrow(_describe(n, percent, shared), schema))
    nodes = stored(described.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("node")))
    members = stored(described.select("doc_id", "n_shingles", "key").join(nodes, "key", "left").drop("key"))

    # Of equal sets, one goes on; the others are fewer to look up than the ones that do.
    others = stored(members.where("doc_id <> node").select("doc_id").distinct())
    single = join_lookup(described.where("doc_id is not null"), others, "doc_id", F.lit(8), "left_anti")
    prefixes = single.select(F.col("doc_id").alias("node"), F.posexplode("prefix").alias("place", "shingle"))
    group = Window.partitionBy("shingle")
    # Sums of hashes tell sets of members apart; one too large for a long counts as a set of its own.
    marks = [F.coalesce(F.try_sum(F.shiftrightunsigned(F.xxhash64("node", F.lit(i)), 18)).over(group), "shingle") for i in (0, 1)]
    met = prefixes.select("*", F.count("*").over(group).alias("members"), *(m.alias(f"_{i}") for i, m in enumerate(marks)))
    met = stored(met.where("members > 1"))
    one_each = stored(met.groupBy("members", "_0", "_1").agg(F.min("shingle").alias("shingle")).select("shingle"))
    met = join_lookup(met.drop("_0", "_1"), one_each, "shingle", F.lit(8), "left_semi")
    met = join_lookup(met, described.select(F.col("doc_id").alias("node"), "n_shingles", "shape"), "node", F.octet_length("shape") + 16)
    met = block_pairs(met, "shingle", "node", "members", SHINGLE_BLOCK)
    clusters = components(met.mapInArrow(_may_link(percent), "a long, b long"))

    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    clusters = stored(clusters.join(sizes, "component").withColumnRenamed("component", "cluster"))
    texts = join_bounded(docs.withColumnRenamed("doc_id", "node"), clusters, "node", max_rows=LOOKUP_ROWS)
    sets = texts.mapInArrow(_sets(n), "node long, cluster long, members long, shingles binary")
    compared = block_pairs(sets, "cluster", "node", "members", CLUSTER_BLOCK)
    groups = components(compared.mapInArrow(_link(percent), "a long, b long"))
    return members.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")
    )
