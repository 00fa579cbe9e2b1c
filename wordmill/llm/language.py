"""Language identification by cross-parsing against labelled text.

Each language is known by a bounded sample of its text, held as a suffix
automaton: a machine that follows any substring of the sample and fails at the
first symbol that leaves it.  A text is cut, from left to right, into the longest
phrases found in the sample.  A text in the sample's language needs few, long
phrases.  Phrases times the logarithm of the sample's length estimates the
cross-entropy; the language with the lowest estimate wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wordmill.llm.samples import labelled_sample
from wordmill.llm.textbytes import Block, blocks, characters

UNKNOWN = "und"
SAMPLE_DOCS = 200
SAMPLE_SYMBOLS = 40_000
# Texts are parsed in lanes of this many symbols, all lanes of a block in step.
LANE = 256
PARSE_BYTES = 1 << 22
GAP, OTHER = 0, 1


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the smallest machine that follows every substring of ``symbols``.

    A flat table: entry ``state + symbol`` holds the next state, each state being
    a multiple of ``alphabet``; 0, the start, stands for "no such substring".
    """
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        found = moves[at][symbol]
        if length[found] == length[at] + 1:
            link[new] = found
            continue
        clone = len(moves)
        moves.append(dict(moves[found]))
        length.append(length[at] + 1)
        link.append(link[found])
        link[found] = link[new] = clone
        while at >= 0 and moves[at].get(symbol) == found:
            moves[at][symbol] = clone
            at = link[at]
    table = np.zeros(len(moves) * alphabet, np.int32)
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state * alphabet + symbol] = target * alphabet
    return table


@dataclass
class Languages:
    """What is known of each language, as plain arrays that are sent to every Python worker once."""

    names: list[str]
    codes: np.ndarray  # a symbol for each code point of the basic plane
    tables: list[np.ndarray]  # each language's automaton
    scales: list[float]  # the logarithm of each sample's length


def symbols(block: Block, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of a block's texts with one gap between words, and where each text's begin."""
    points, starts = characters(block)
    found = codes[np.minimum(points, len(codes) - 1)]
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:] != GAP) | (found[:-1] != GAP)
    return found[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def compiled(samples: dict[str, str]) -> Languages:
    """Build the automata of all languages from a sample text of each."""
    plane = [chr(point) for point in range(1 << 16)]
    letters = {char: char.lower()[0] for char in plane if char.isalpha()}
    known = sorted({letters[c] for text in samples.values() for c in set(text) if c in letters})
    place = {letter: i + 2 for i, letter in enumerate(known)}
    codes = np.array([place.get(letters[c], OTHER) if c in letters else GAP for c in plane], np.int32)
    out = Languages(list(samples), codes, [], [])
    for text in samples.values():
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        learned = symbols(Block(0, data, np.array([0, len(data)])), codes)[0][:SAMPLE_SYMBOLS]
        out.tables.append(suffix_automaton(learned.tolist(), len(known) + 2))
        out.scales.append(float(np.log2(len(learned) + 2)))
    return out


def phrase_bits(block: Block, codes: np.ndarray, tables: list[np.ndarray], scales: list[float]) -> np.ndarray:
    """Phrases that each text needs in each language, scaled to bits per symbol."""
    found, starts = symbols(block, codes)
    counts = np.diff(starts)
    lanes = -(-counts // LANE)
    owner = np.repeat(np.arange(len(counts)), lanes)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begin = starts[owner] + number * LANE
    width = np.minimum(LANE, starts[owner + 1] - begin)
    order = np.argsort(-width, kind="stable")
    owner, begin, width = owner[order], begin[order], width[order]
    active = np.searchsorted(-width, -np.arange(LANE), "left")  # lanes longer than each step
    out = np.zeros((len(counts), len(tables)))
    for k, (table, scale) in enumerate(zip(tables, scales, strict=True)):
        state = np.zeros(len(owner), np.int32)
        ended = np.ones(len(owner), np.int32)
        for step, n in enumerate(active):
            if not n:
                break
            symbol = found[begin[:n] + step]
            following = table[state[:n] + symbol]
            missed = following == 0
            ended[:n] += missed
            state[:n] = np.where(missed, table[symbol], following)
        out[:, k] = np.bincount(owner, ended, len(counts)) * scale
    return out / np.maximum(counts, 1)[:, None]


def learn(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> dict[str, str]:
    """A sample text for each language, from about ``docs_per_language`` of its rows in ``labelled``.

    ``labelled`` has doc_id, text and lang; rows without either of the last two
    teach nothing.  An automaton holds the first ``SAMPLE_SYMBOLS`` letters.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}"))
    texts: dict[str, list[str]] = {}
    # A few whole texts are enough: rows come in hash order, and only what an automaton can hold is kept.
    for _, text, lang in sorted(map(tuple, labelled_sample(rows, "lang", docs_per_language).collect())):
        if sum(map(len, texts.setdefault(lang, []))) < 2 * SAMPLE_SYMBOLS:
            texts[lang].append(text)
    return {lang: " ".join(texts[lang]) for lang in sorted(texts)}


def _identifier(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, *machines = known.value
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for block in blocks(batch.column("text"), PARSE_BYTES):
                bits = phrase_bits(block, *machines)
                ranked = np.sort(np.column_stack([bits, np.full(len(bits), np.inf)]), axis=1)
                best.append(np.argmin(bits, axis=1))
                score.append(1 - np.divide(ranked[:, 0], ranked[:, 1] + ranked[:, 0], where=ranked[:, 1] > 0, out=np.zeros(len(bits))))
            names = pa.array(np.array(languages, object)[np.concatenate(best)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("readable"), names, pa.array(np.concatenate(score))],
                ["row", "readable", "lang_pred", "score"],
            )

    return identify


def _parsed(docs: DataFrame, samples: dict[str, str], row: Column) -> DataFrame:
    """``row``, ``lang_pred`` and ``score`` for every row of ``docs``."""
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.select(row.alias("row"), readable.alias("readable"), "text")
    if not samples:
        return docs.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = StructType(docs.schema.fields[:2]).add("lang_pred", StringType()).add("score", DoubleType())
    known = compiled(samples)
    shared = docs.sparkSession.sparkContext.broadcast((known.names, known.codes, known.tables, known.scales))
    found = docs.mapInArrow(_identifier(shared), schema)
    return found.select(
        "row",
        F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"),
    )


def identified(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The prediction reads the whole text and nothing else.  Texts that are null
    or have no letter get ``und`` and score 0.  The score, from 0.5 for a tie
    up to 1, compares the winner with the runner-up; with one language it is 1.
    Without any sample every row is ``und``.
    """
    return _parsed(docs, samples, F.struct("doc_id")).select("row.doc_id", "lang_pred", "score")


def in_known_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """The rows of ``docs`` that are not ``und``, with ``lang`` filled in where it is null.

    Every row is judged by its own text, so ids may be null or repeated.  Without
    any sample no language can be told, and all texts with a letter stay as they are.
    """
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _parsed(docs, samples, F.struct("*")).where(F.col("lang_pred") != UNKNOWN)
    own = {name: F.col("row").getField(name) for name in docs.columns}
    own["lang"] = F.coalesce(own["lang"], "lang_pred")
    return found.select(*[column.alias(name) for name, column in own.items()])
