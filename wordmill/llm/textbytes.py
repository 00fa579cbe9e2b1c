"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy.

A block is a run of whole texts: their UTF-8 bytes end to end, with the offset
at which each text starts.  Words are the maximal runs of bytes other than
space, tab, LF, VT, FF and CR.  A word's hash is a polynomial over its bytes,
so that one cumulative sum over the block gives the hash of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Blocks of about this many bytes keep the working arrays inside the CPU caches.
BLOCK_BYTES = 1 << 19

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Block:
    """Whole texts end to end; ``offsets`` has one more entry than there are texts."""

    first: int  # the index of the block's first text in its column
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of whole texts; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, len(column))
        yield Block(start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # text i has the words offsets[i]:offsets[i + 1]


def words(block: Block, fold_case: bool = False) -> Words:
    """All words of a block.  ``fold_case`` makes A-Z equal to a-z in the hashes."""
    data, texts = block.data, block.offsets
    n = len(data)
    inside = ~_IS_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])[:n]
    after = np.concatenate([inside[1:], [False]])[:n]
    edges = texts[(texts > 0) & (texts < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers(_BASE, n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, n)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, texts))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole word sequence as one run.
    """
    h, offsets = found.hashes, found.offsets
    counts = np.diff(offsets)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    start = np.repeat(offsets[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, n), runs)
    out = np.zeros(len(start), np.uint64)
    for j in range(n):
        step = mix(padded[start + j] + np.uint64((2 * j + 1) * _BASE & (1 << 64) - 1))
        out += step if j == 0 else np.where(length > j, step, np.uint64(0))
    return mix(out), first


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a block's texts, and where each text's code points begin."""
    points = np.frombuffer(bytes(block.data).decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    return points, heads[block.offsets]
