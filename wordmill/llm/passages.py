"""Long passages that repeat across documents, found by recompression.

Recompression rewrites a text in rounds.  Each round first gives every run of one
symbol a new name, then splits the symbols into left and right ones by a hash and
gives every left-right pair a new name.  Names are hashes of what they replace, so
all tasks name alike without asking each other, and equal passages end up with
equal symbols inside, whatever surrounds them.

For every symbol it is known which words its form depends on.  A window can only
repeat if each long symbol whose words it holds also occurs in another document.
Spark counts the long symbols; the windows that pass are then compared with each
other by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.shared import join_lookup, stored
from wordmill.llm.textbytes import Words, blocks, mix, powers, words

ROUNDS = 14
Batches = Iterator[pa.RecordBatch]

_FIRST, _SECOND = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@dataclass
class Symbols:
    """Symbols of a block's texts, with the words each covers and the words its form depends on."""

    names: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray
    text: np.ndarray

    def grouped(self, first: np.ndarray, names: np.ndarray) -> Symbols:
        """Join the symbols from each ``first`` up to the next one under a new name."""
        last = np.append(first[1:], len(self.names)) - 1
        return Symbols(
            names, self.begin[first], self.end[last], np.minimum.reduceat(self.needs_from, first),
            np.maximum.reduceat(self.needs_to, first), self.text[first],
        )


def _breaks(found: Words, s: Symbols, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest word on one side of each symbol ``at`` that can't belong to another copy of it.

    One entry for every symbol, its own first word where there is none to name, and
    the symbols whose neighbouring words are a copy, though named otherwise.
    """
    word = s.begin.copy()
    size = s.end - s.begin
    inner, outer = (s.end - 1, s.begin - 1) if step < 0 else (s.begin, s.end)
    lowest, highest = found.offsets[s.text], found.offsets[s.text + 1] - 1
    copies, k = [np.zeros(0, np.int64)], 0
    while len(at):
        copies.append(at[size[at] == k])
        at = at[size[at] > k]
        beyond = outer[at] + step * k
        inside = (beyond >= lowest[at]) & (beyond <= highest[at])
        copies.append(at[~inside])
        at, beyond = at[inside], beyond[inside]
        differs = found.hashes[beyond] != found.hashes[inner[at] + step * k]
        word[at[differs]] = beyond[differs]
        at = at[~differs]
        k += 1
    return word, np.concatenate(copies)


def recompressed(found: Words, long: int) -> Symbols:
    """Rewrite each text until its symbols cover ``long`` words or have no partner left."""
    n = len(found.hashes)
    place = np.arange(n)
    s = Symbols(found.hashes, place, place + 1, place, place + 1, np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets)))
    for turn in range(ROUNDS):
        if len(s.names) < 2:
            break
        growing = s.end - s.begin < long
        for kind in ("run", "pair"):
            touching = (s.text[1:] == s.text[:-1]) & growing[1:] & growing[:-1]
            if kind == "run":
                joined = touching & (s.names[1:] == s.names[:-1])
                looks_left = looks_right = growing  # where a run ends depends on both neighbours
            else:
                left = (mix(s.names + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
                joined = touching & left[:-1] & ~left[1:]
                looks_left, looks_right = growing & ~left, growing & left
            heads = np.concatenate([[True], ~joined])
            tails = np.concatenate([~joined, [True]])
            # A symbol that looked for a partner in vain depends on the neighbour that it saw.
            before = np.concatenate([[True], s.text[1:] != s.text[:-1]])
            after = np.concatenate([before[1:], [True]])
            far = 1 << 40
            from_, to = s.needs_from.copy(), s.needs_to.copy()
            for alone, edge, step in ((looks_left & heads, before, -1), (looks_right & tails, after, 1)):
                at = np.flatnonzero(alone & ~edge)
                if kind == "run":
                    # One word that breaks the repetition is enough to tell that the neighbour is not the same.
                    word, at = _breaks(found, s, at, step)
                    from_, to = np.minimum(from_, word), np.maximum(to, word + 1)
                from_[at] = np.minimum(from_[at], s.needs_from[at + step])
                to[at] = np.maximum(to[at], s.needs_to[at + step])
                to[alone & edge] = far  # what lies beyond the text's edge can't be inside a window
            s = Symbols(s.names, s.begin, s.end, from_, to, s.text)
            first = np.flatnonzero(heads)
            size = np.diff(np.append(first, len(s.names)))
            names = s.names[first].copy()
            many = size > 1
            if kind == "run":
                names[many] = mix(names[many] + size[many].astype(np.uint64) * np.uint64(_SECOND))
            else:
                names[many] = mix(names[many] * np.uint64(3) + mix(s.names[first[many] + 1] + np.uint64(_FIRST)))
            s = s.grouped(first, names)
            growing = s.end - s.begin < long
        if not growing.any():
            break
    return s


def telling(found: Words, length: int) -> Symbols:
    """The long symbols that depend on fewer than ``length`` words, so that windows can be judged by them."""
    s = recompressed(found, max(2, length // 6))
    kept = (s.end - s.begin >= max(2, length // 6)) & (s.needs_to - s.needs_from <= length)
    return Symbols(*(getattr(s, f)[kept] for f in ("names", "begin", "end", "needs_from", "needs_to", "text")))


def open_windows(found: Words, against: Symbols, length: int) -> np.ndarray:
    """Starts of all windows that hold the needed words of none of the symbols ``against``."""
    n = len(found.hashes)
    change = np.zeros(n + 2, np.int64)
    first = np.maximum(against.needs_to - length, found.offsets[against.text])
    np.add.at(change, first, 1)
    np.add.at(change, np.maximum(first, against.needs_from + 1), -1)
    fits = np.zeros(n + 1, np.int64)
    enough = np.diff(found.offsets) >= length
    np.add.at(fits, found.offsets[:-1][enough], 1)
    np.add.at(fits, found.offsets[1:][enough] - length + 1, -1)
    return np.flatnonzero((np.cumsum(change)[:n] == 0) & (np.cumsum(fits)[:n] > 0))


def window_hashes(found: Words, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the ``length`` words from each start."""
    out = []
    for base in (_FIRST, _SECOND):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * powers(base, len(found.hashes)), dtype=np.uint64)])
        out.append(mix((sums[starts + length] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(sums))[starts]))
    return out[0], out[1]


def _describe(length: int) -> Callable[[Batches], Batches]:
    """Per document: a name for all its words, its telling symbols, and whether some windows hold none."""

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            counts, roots, unsure, edges, names, places = [], [], [], [np.zeros(1, np.int64)], [], []
            for block in blocks(batch.column("text")):
                found = words(block)
                s = telling(found, length)
                loose = np.searchsorted(found.offsets, open_windows(found, s, length), "right") - 1
                unsure.append(np.bincount(loose, minlength=len(block)) > 0)
                counts.append(np.diff(found.offsets))
                roots += [
                    blake2b(found.hashes[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)
                ]
                edges.append(np.cumsum(np.bincount(s.text, minlength=len(block))) + edges[-1][-1])
                names.append(s.names)
                places.append(s.begin - found.offsets[s.text])
            empty = [np.zeros(0, np.int64)]
            edges = pa.array(np.concatenate(edges).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.concatenate([*empty, *counts])), pa.array(roots, pa.binary()),
                    pa.array(np.concatenate([np.zeros(0, bool), *unsure])),
                    pa.ListArray.from_arrays(edges, pa.array(np.concatenate([np.zeros(0, np.uint64), *names]).view(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(np.concatenate([*empty, *places]).astype(np.int32))),
                ],
                ["doc_id", "n_words", "root", "unsure", "names", "places"],
            )

    return describe


def _windows(length: int) -> Callable[[Batches], Batches]:
    """Hashes of all windows whose telling symbols occur in other documents too."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            shared = batch.column("shared")
            for block in blocks(batch.column("text")):
                found = words(block)
                s = telling(found, length)
                own = shared.slice(block.first, len(block))
                text = np.repeat(np.arange(len(block)), own.value_lengths().fill_null(0).to_numpy())
                known = found.offsets[text] + own.flatten().to_numpy()
                rare = ~np.isin(s.begin, known)
                against = Symbols(*(getattr(s, f)[rare] for f in ("names", "begin", "end", "needs_from", "needs_to", "text")))
                starts = open_windows(found, against, length)
                text = np.searchsorted(found.offsets, starts, "right") - 1
                one, two = window_hashes(found, starts, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                        batch.column("doc_id").take(pa.array(text + block.first)), pa.array((starts - found.offsets[text]).astype(np.int32)),
                    ],
                    ["one", "two", "doc_id", "place"],
                )

    return find


def _spans(length: int) -> Callable[[Batches], Batches]:
    """Join the covered words of each document's windows into spans."""

    def join(batches: Batches) -> Batches:
        for batch in batches:
            begins, ends = [], []
            for places in batch.column("places"):
                starts = np.unique(places.values.to_numpy())
                new = np.flatnonzero(np.diff(starts) > length) + 1
                begins.append(starts[np.concatenate([[0], new])])
                ends.append(starts[np.append(new, len(starts)) - 1] + length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(begins, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                ["doc_id", "begins", "ends"],
            )

    return join


def _cut(batches: Batches) -> Batches:
    """Leave out the words in each document's spans."""
    for batch in batches:
        total, removed, kept = [], [], []
        texts = batch.column("text").cast(pa.binary())
        for text, begins, ends in zip(texts, batch.column("begins"), batch.column("ends"), strict=True):
            own = (text.as_py() or b"").split()
            total.append(len(own))
            for begin, end in reversed(list(zip(begins.as_py() or (), ends.as_py() or (), strict=True))):
                del own[begin:end]
            removed.append(total[-1] - len(own))
            kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id`` and its spans of words, ``begins`` and ``ends``, that an earlier document also has.

    A span is a union of windows of ``length`` words, each of which also occurs in
    a document with a smaller ``doc_id``.  Documents without one are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    schema = "doc_id long, n_words long, root binary, unsure boolean, names array<long>, places array<int>"
    described = stored(docs.mapInArrow(_describe(length), schema)).where(F.col("n_words") >= length)

    # A copy of a whole earlier document has one name with it, and is covered from end to end.
    first = stored(described.groupBy("root").agg(F.min("doc_id").alias("first")))
    described = stored(described.join(first, "root").drop("root"))
    copies = described.where("doc_id > first").select(
        "doc_id", F.array(F.lit(0)).alias("begins"), F.array(F.col("n_words").cast("int")).alias("ends")
    ).dropDuplicates(["doc_id"])
    originals = described.where("doc_id = first")

    symbols = originals.select("doc_id", F.explode(F.arrays_zip("names", "places")).alias("s")).select("doc_id", "s.names", "s.places")
    often = symbols.groupBy("names").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("names")
    shared = symbols.join(stored(often), "names").groupBy("doc_id").agg(F.collect_list("places").alias("shared"))
    unsure = originals.where("unsure").select("doc_id", F.array().cast("array<int>").alias("shared"))
    to_scan = shared.unionByName(unsure).groupBy("doc_id").agg(F.flatten(F.collect_list("shared")).alias("shared"))
    found = join_lookup(docs, stored(to_scan), "doc_id", 4 * F.size("shared"))
    windows = stored(found.mapInArrow(_windows(length), "one long, two long, doc_id long, place int"))

    first = windows.groupBy("one", "two").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").drop("b")
    first = stored(first)  # so that a join can split a window that very many documents have
    covered = windows.join(first, ["one", "two"]).where("doc_id > a").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return stored(covered.mapInArrow(_spans(length), "doc_id long, begins array<int>, ends array<int>").unionByName(copies))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``n_words``, ``n_removed``, ``kept``.

    Words are runs of anything but ASCII white space.  Each word in a window of
    ``length`` words that also occurs in a document with a smaller ``doc_id`` is
    removed, judged on the texts as given; the others are joined by one space.
    The first document with a passage keeps it, and repeats within one document
    stay.  Null and empty texts have no words.  Rows that share a ``doc_id`` are taken
    to repeat one document and get the same result; those without one stay whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, length)
    found = join_lookup(docs, spans, "doc_id", 8 * F.size("begins"), "left")
    return found.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
