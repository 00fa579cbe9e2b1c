"""Token counts of a unigram tokenizer, without producing the tokens.

The tokenizer cuts a text before every space, and each part into the pieces of
its vocabulary with the highest total score.  An Aho-Corasick automaton finds all
pieces that end at each character.  One pass then keeps, for every position, the
best score so far and the number of pieces on that path.  Of equal scores the
longest last piece wins; a character that no piece stands for costs a fixed
penalty, and neighbouring ones count as one token.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space in vocabularies
UNKNOWN_PENALTY = 10.0
# Counts of this many different words are kept in each task.
CACHED_WORDS = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


def default_vocabulary() -> str:
    """The piece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def matcher(pieces: list[tuple[str, float]]) -> Any:
    """An automaton that yields (last position, (length, score)) for every piece in a text, longest first."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for piece, score in pieces:
        found.add_word(piece, (len(piece), score))
    found.make_automaton()
    return found


def count_pieces(word: str, automaton: Any, unknown: float) -> int:
    """The number of pieces on the best path through ``word``."""
    scores: list[float | None] = [0.0] + [None] * len(word)
    counts = [0] * (len(word) + 1)
    strange = [False] * (len(word) + 1)  # whether the best path ends in an unknown character
    known = [False] * len(word)
    ends: list[list[tuple[int, float]]] = [[] for _ in word]
    for last, match in automaton.iter(word):
        ends[last].append(match)
        known[last] |= match[0] == 1
    for last, matches in enumerate(ends):
        best = None
        for length, score in matches:
            total = score + scores[last + 1 - length]
            if best is None or total > best:
                best, count = total, counts[last + 1 - length] + 1
        odd = False
        if not known[last]:
            total = unknown + scores[last]
            if best is None or total > best:
                best, count, odd = total, counts[last] + (not strange[last]), True
        scores[last + 1], counts[last + 1], strange[last + 1] = best, count, odd
    return counts[-1]


def _counter(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value
        automaton = matcher(pieces)
        unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        seen: dict[str, int] = {}
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                words = (text.as_py() or "").replace(SPACE, " ").split(" ")
                if len(words) > 1 and not words[0]:
                    del words[0]  # a leading space begins the first word
                elif words == [""]:
                    words = []
                total = 0
                for word in words:
                    n = seen.get(word)
                    if n is None:
                        if len(seen) >= CACHED_WORDS:
                            seen.clear()
                        n = seen[word] = count_pieces(SPACE + word, automaton, unknown)
                    total += n
                totals.append(total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    return count


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the path of a SentencePiece model file on the driver,
    whose pieces and scores are read as a unigram vocabulary; by default the one
    in TOKENIZER_DIR.  Whole texts are counted; null and empty ones have 0 tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary or default_vocabulary()))
    return docs.select("doc_id", "text").mapInArrow(_counter(pieces), f"doc_id {kind}, n_tokens long")
