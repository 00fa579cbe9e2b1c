"""Byte strings that occur more than once, found with a Burrows-Wheeler transform built column by column.

Equal strings must first meet.  Of the 100-byte strings in every 200-byte window
the one with the smallest hash is its anchor, so equal windows have equal anchors
at the same offset.  Spark counts anchors and brings the texts around each
repeated one together, aligned at the anchor.

There all texts are sorted at once: each round takes one more byte of every text
and updates their order, sorted by what was read so far from right to left, and
the length that neighbours have in common.  Wherever that length reaches a whole
window, the window occurs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.groups import block_pairs, whole_groups
from wordmill.llm.shared import join_lookup, stored
from wordmill.llm.textbytes import Block, blocks, mix, powers

# Texts around one anchor that are sorted together; more are dealt out two blocks at a time.
ANCHOR_BLOCK = 20_000
# Texts that are sorted in one go keep this many bytes in memory.
SORT_ROWS = 20_000
_BASE = 0x9E3779B97F4A7C15
Batches = Iterator[pa.RecordBatch]


def _sliding(values: np.ndarray, width: int, least: Callable[..., np.ndarray]) -> np.ndarray:
    """The minimum (or maximum) of every ``width`` neighbours, in log(width) passes."""
    span = 1
    while 2 * span <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes: their places in the block and their names."""
    n, size = len(block.data), length // 2
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # A rolling hash: each string's bytes, weighted by powers of an odd number.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n))])
    names = mix((total[size:] - total[:-size]) * powers(pow(_BASE, -1, 1 << 64), n - size + 1))
    order = (names >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    left = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(n)  # bytes to the end of the text
    order[left[:len(order)] < size] = np.iinfo(np.uint32).max
    lowest = _sliding(order, length - size + 1, np.minimum)
    lowest[left[:len(lowest)] < length] = 0
    edge = np.zeros(length - size, np.uint32)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), length - size + 1, np.maximum) == order)
    return chosen, names[chosen]


def string_names(rows: np.ndarray) -> np.ndarray:
    """The names that ``anchors`` gives to these strings, one in each row."""
    return mix(((rows.astype(np.uint64) + np.uint64(1)) * powers(_BASE, rows.shape[1])).sum(1, dtype=np.uint64))


def repeated_windows(texts: np.ndarray, length: int) -> np.ndarray:
    """For rows of equally long, aligned texts: which windows of ``length`` also occur in another row at the same place.

    ``order`` lists the rows sorted by their bytes before the current column,
    read right to left; ``since[i]`` is the column from which row i of that order
    agrees with the one before it.
    """
    rows, width = texts.shape
    out = np.zeros((rows, width - length + 1), bool)
    order, since = np.arange(rows), np.zeros(rows, np.int64)
    columns = np.ascontiguousarray(texts.T)
    for column in range(width):
        symbol = columns[column][order]
        place = np.argsort(symbol, kind="stable")
        same = symbol[place[1:]] == symbol[place[:-1]]
        # Rows that are neighbours now agree since the latest break between them before.
        begin, end = place[:-1][same] + 1, place[1:][same] + 1
        following = np.full(rows, column + 1)
        if len(begin):
            pairs = np.column_stack([begin, end]).reshape(-1)
            following[1:][same] = np.maximum.reduceat(np.append(since, 0), pairs)[::2]
        order, since = order[place], following
        start = column + 1 - length
        if start >= 0:
            agree = since[1:] <= start
            out[order[1:][agree], start] = True
            out[order[:-1][agree], start] = True
    return out


def distinct_rows(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each group of equal rows, and every row's group."""
    wide = np.pad(texts, ((0, 0), (0, -texts.shape[1] % 8))).view(np.uint64)
    keys = mix(wide + np.arange(wide.shape[1], dtype=np.uint64) * np.uint64(_BASE)).sum(1, dtype=np.uint64)
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    if (texts != texts[first[group]]).any():  # two texts share a key: count all as different
        return np.arange(len(texts)), np.arange(len(texts))
    return first, group


def _describe(length: int) -> Callable[[Batches], Batches]:
    def describe(batches: Batches) -> Batches:
        for batch in batches:
            edges, names, places = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block in blocks(batch.column("text")):
                place, name = anchors(block, length)
                text = np.searchsorted(block.offsets, place, "right") - 1
                edges.append(np.cumsum(np.bincount(text, minlength=len(block))) + edges[-1][-1])
                names.append(name)
                places.append(place - block.offsets[text])
            edges = pa.array(np.concatenate(edges).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("root"), batch.column("n_bytes"),
                    pa.ListArray.from_arrays(edges, pa.array(np.concatenate(names).view(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(np.concatenate(places).astype(np.int32))),
                ],
                ["doc_id", "root", "n_bytes", "names", "places"],
            )

    return describe


def _surroundings(length: int) -> Callable[[Batches], Batches]:
    """The bytes around each repeated anchor: all windows of ``length`` that hold it."""
    anchor = length // 2
    before = length - anchor

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.column("anchors").slice(block.first, len(block))
                text = np.repeat(np.arange(len(block)), own.value_lengths().to_numpy())
                place = own.flatten().to_numpy().astype(np.int64)
                # Bytes outside the text are 255, which UTF-8 never has.
                data = np.pad(block.data, (before, length), constant_values=255)
                at = np.arange(before + length) - before
                for i in range(0, len(place), SORT_ROWS):
                    t, p = text[i:i + SORT_ROWS], place[i:i + SORT_ROWS]
                    inside = p[:, None] + at
                    size = (block.offsets[t + 1] - block.offsets[t])[:, None]
                    around = np.where((inside >= 0) & (inside < size), data[block.offsets[t][:, None] + inside + before], 255).astype(np.uint8)
                    first, group = distinct_rows(around)
                    order = np.argsort(group, kind="stable")
                    edges = pa.array(np.concatenate([[0], np.cumsum(np.bincount(group))]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(string_names(around[first, before:before + anchor]).view(np.int64)),
                            pa.ListArray.from_arrays(edges, batch.column("doc_id").take(pa.array(t[order] + block.first))),
                            pa.ListArray.from_arrays(edges, pa.array((p[order] - before).astype(np.int32))),
                            pa.FixedSizeBinaryArray.from_buffers(
                                pa.binary(before + length), len(first), [None, pa.py_buffer(np.ascontiguousarray(around[first]))]
                            ).cast(pa.binary()),
                        ],
                        ["name", "doc_ids", "begins", "around"],
                    )

    return cut


def _repeats(length: int) -> Callable[[Batches], Batches]:
    """Runs of window starts that occur again, by document."""

    def apart(batches: Batches) -> Iterator[pa.Table]:
        """Tables in which each text occurs once: a split anchor's texts come again with each other block."""
        for table, starts in whole_groups(batches, ["name", "low", "high"]):
            split = table.column("high").to_numpy()[starts[:-1]] > 0
            # Texts only agree where they have the anchor in common, so anchors that aren't split are sorted at once.
            if not split.all():
                yield table.filter(pa.array(np.repeat(~split, np.diff(starts))))
            for i in np.flatnonzero(split):
                yield table.slice(starts[i], starts[i + 1] - starts[i])

    def find(batches: Batches) -> Batches:
        for table in apart(batches):
            texts = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(table.num_rows, -1)
            places = table.column("begins").combine_chunks()
            counts = places.value_lengths().to_numpy()
            first, group = distinct_rows(texts)
            again = repeated_windows(texts[first], length)
            again[np.bincount(group, counts) > 1] = True
            # No window reaches outside the text.
            outside = np.pad(np.cumsum(texts[first] == 255, 1), ((0, 0), (1, 0)))
            again &= outside[:, length:] == outside[:, :-length]
            again = again[np.repeat(group, counts)]
            doc = table.column("doc_ids").combine_chunks().flatten().to_numpy()
            begin = places.flatten().to_numpy()
            change = np.diff(np.pad(again.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            row, first = np.nonzero(change == 1)
            last = np.nonzero(change == -1)[1]
            # Runs of one document are joined here already, as a repeated line gives one for each repeat.
            names, own = np.unique(doc[row], return_inverse=True)
            one = own.astype(np.int64) << 32
            starts, ends = one + begin[row] + first, one + begin[row] + last - 1 + length
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            new = np.concatenate([np.ones(min(1, len(starts)), bool), starts[1:] > ends[:-1]])
            starts, ends = starts[new], ends[np.append(new[1:], True)[:len(ends)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[starts >> 32]), pa.array((starts & 0xFFFFFFFF).astype(np.int32)), pa.array((ends & 0xFFFFFFFF).astype(np.int32))],
                ["doc_id", "begin", "end"],
            )

    return find


def _joined(batches: Batches) -> Batches:
    """Each document's spans in order, with those that overlap or touch made one."""
    for batch in batches:
        all_begins, all_ends = [], []
        for spans in batch.column("spans"):
            begins, ends = (spans.values.field(c).to_numpy() for c in ("begin", "end"))
            order = np.argsort(begins, kind="stable")
            begins, ends = begins[order], np.maximum.accumulate(ends[order])
            new = np.concatenate([[True], begins[1:] > ends[:-1]])
            all_begins.append(begins[new])
            all_ends.append(ends[np.append(new[1:], True)])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(all_begins, kind), pa.array(all_ends, kind)], ["doc_id", "begins", "ends"]
        )


def _cut(batches: Batches) -> Batches:
    """Remove each document's repeated bytes."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        total, removed, runs, kept = [], [], [], []
        for text, begins, ends in zip(texts, batch.column("begins"), batch.column("ends"), strict=True):
            data, begins, ends = text.as_py() or b"", begins.as_py() or [], ends.as_py() or []
            kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True)))
            total.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(len(begins))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()), pa.array(kept, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id`` and its spans of bytes, ``begins`` and ``ends``, in strings of ``length`` that start at two places or more.

    Both places may be in one document, and they may overlap.  Documents without
    such a string are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    data = F.col("text").cast("binary")
    rows = docs.where(F.octet_length("text") >= length).select(
        "doc_id", "text", F.unhex(F.md5(data)).alias("root"), F.octet_length("text").cast("long").alias("n_bytes")
    )
    described = stored(rows.mapInArrow(
        _describe(length), "doc_id long, root binary, n_bytes long, names array<long>, places array<int>"
    ))
    # Whole copies are covered from end to end; one of them stands for all in the search.
    groups = stored(described.groupBy("root").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    described = stored(described.join(groups, "root").drop("root"))
    copies = described.where("copies > 1").select(
        "doc_id", F.array(F.lit(0)).alias("begins"), F.array(F.col("n_bytes").cast("int")).alias("ends")
    ).dropDuplicates(["doc_id"])

    found = described.where("doc_id = first").select("doc_id", F.explode(F.arrays_zip("names", "places")).alias("a"))
    found = found.select("doc_id", "a.names", "a.places")
    often = stored(found.groupBy("names").agg(F.count("*").alias("members")).where("members > 1"))
    to_scan = stored(found.join(often, "names").groupBy("doc_id").agg(F.collect_list("places").alias("anchors")))
    around = join_lookup(docs, to_scan, "doc_id", 4 * F.size("anchors")).mapInArrow(
        _surroundings(length), "name long, doc_ids array<long>, begins array<int>, around binary"
    )
    # Only anchors too common for one block need their numbers; there is at most one for ANCHOR_BLOCK places.
    common = stored(often.where(F.col("members") > ANCHOR_BLOCK).withColumnRenamed("names", "name"))
    around = join_lookup(around, common, "name", F.lit(16), "left").fillna(1, ["members"])
    met = block_pairs(around, "name", "around", "members", ANCHOR_BLOCK)
    spans = met.mapInArrow(_repeats(length), "doc_id long, begin int, end int")
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = spans.mapInArrow(_joined, "doc_id long, begins array<int>, ends array<int>")
    return stored(spans.join(copies, "doc_id", "left_anti").unionByName(copies))


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without its repeated bytes: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    Each byte in a string of ``length`` bytes that also starts anywhere else, in
    this document or another, is removed, judged on the texts as given.  All
    occurrences go, the first included.  ``kept`` is binary, as a cut can fall
    inside a character; ``n_spans`` counts the removed runs.  Null texts are empty.
    A repeated row counts as another occurrence; rows without a ``doc_id`` stay whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = join_lookup(docs, repeated_strings(docs, length), "doc_id", 8 * F.size("begins"), "left")
    return found.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
