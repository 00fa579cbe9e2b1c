"""Byte-level byte-pair encoding of whole texts, and its exact reversal.

The vocabulary is a rank file: one token's bytes and its rank a line.  The
tokenizers library works on characters, so every byte stands as one printable
character in its vocabulary, and the merges that built each token are recovered
from the ranks.  A text is cut where white space follows anything else, or a comma
or full stop a letter, as no token spans such a place.  Different parts are few,
and each is encoded once and kept.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

# The characters that the split pattern's \s stands for.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Some of the letters that its \p{L} stands for.
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u0233"
PARTS = re.compile(f"[{WHITE}]*[{LETTERS}]++(?=[,.])|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# Encoded parts kept in each task, and the longest part that is kept.
CACHED_PARTS = 400_000
CACHED_LENGTH = 64
# Rows worked on at a time, which bounds a task's memory.
ROWS = 1000


def default_ranks() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Every token's bytes and rank, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """One printable character for each byte: itself if it is one, else the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def merged_from(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``: what lower ranks make of its bytes."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= ranks[token]:
            raise ValueError(f"no merge of two tokens gives {token!r}")
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A byte-level tokenizer with the given ranks as ids and no special tokens."""
    characters = byte_characters()
    names = {token: "".join(characters[b] for b in token) for token in ranks}
    longer = sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__)
    merges = [(names[a], names[b]) for a, b in (merged_from(t, ranks) for t in longer)]
    found = Tokenizer(models.BPE({names[t]: rank for t, rank in ranks.items()}, merges))
    found.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _lists(values: list[bytes]) -> pa.ListArray:
    """One list a row, from the bytes of its 32-bit numbers."""
    ends = np.cumsum([0, *map(len, values)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(values), np.int32)))


def _encoder(saved: Broadcast, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        library = Tokenizer.from_str(saved.value)
        places = "starts" in columns
        encode_parts = library.encode_batch if places else library.encode_batch_fast
        known: dict[str, bytes] = {}  # the ids of each part as 32-bit numbers
        within: dict[str, bytes] = {}  # where in the part each token begins
        for batch in _parts(batches):
            ids, starts = [], []
            for data in batch.column("_text"):
                parts = PARTS.findall((data.as_py() or b"").decode("utf-8", "replace"))
                new = list(set(parts).difference(known))
                if len(known) + len(new) > CACHED_PARTS:
                    known.clear()
                    within.clear()
                    new = list(set(parts))
                for part, found in zip(new, encode_parts(new, add_special_tokens=False), strict=True):
                    known[part] = array("i", found.ids).tobytes()
                    if places:
                        within[part] = array("i", [start for start, _ in found.offsets]).tobytes()
                own = [known[part] for part in parts]
                ids.append(b"".join(own))
                if places:
                    before = np.cumsum([0, *map(len, parts)])[:-1]
                    first = np.repeat(before, [len(x) // 4 for x in own])
                    starts.append((np.frombuffer(b"".join(map(within.__getitem__, parts)), np.int32) + first).astype(np.int32).tobytes())
                for part in new:
                    if len(part) > CACHED_LENGTH:
                        del known[part]
            found = {"ids": ids, "starts": starts}
            yield pa.RecordBatch.from_arrays([batch.column(0), *(_lists(found[c]) for c in columns)], ["doc_id", *columns])

    return encode


def encoded(docs: DataFrame, ranks: str | None = None, starts: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole ``text``.

    ``ranks`` is the path of a rank file on the driver; by default the one in
    TOKENIZER_DIR.  With ``starts``, that column tells the character at which
    each token begins; tokens that share a character have the same start.  Null
    and empty texts have no tokens.  Names of special tokens are plain text.
    """
    columns = ["ids", "starts"] if starts else ["ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    saved = docs.sparkSession.sparkContext.broadcast(tokenizer(read_ranks(ranks or default_ranks())).to_str())
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
    return rows.mapInArrow(_encoder(saved, columns), ", ".join([f"doc_id {kind}", *(f"{c} array<int>" for c in columns)]))


def _decoder(saved: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_of = {character: b for b, character in enumerate(byte_characters())}
        tokens: list[bytes | None] = [None] * (max(saved.value.values(), default=-1) + 1)
        for name, rank in saved.value.items():
            tokens[rank] = bytes(map(byte_of.__getitem__, name))
        table = pa.array(tokens, pa.large_binary())
        for batch in _parts(batches):
            lists = batch.column("ids").fill_null([])
            found = table.take(lists.flatten())
            if found.null_count:
                raise ValueError("an id stands for no token of the vocabulary")
            # The tokens' bytes stand one after another, so each row's are one stretch of them.
            _, starts, data = found.buffers()
            ends = np.cumsum([0, *lists.value_lengths().to_numpy(zero_copy_only=False)])
            places = np.frombuffer(starts, np.int64)[found.offset + ends] if len(found) else np.zeros(len(ends), np.int64)
            rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(places), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, rows.cast(pa.binary())], [*batch.schema.names, "data"])

    return decode


def decoded(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every row with the bytes they stand for and their ``text``.

    ``data`` is exact for any ids.  Where ids begin or end inside a character, as
    those of a cut text may, ``text`` has U+FFFD for its rest.  Null ids give an
    empty text; an id that the vocabulary lacks is an error.
    """
    characters = byte_characters()
    names = {"".join(characters[b] for b in token): rank for token, rank in read_ranks(ranks or default_ranks()).items()}
    saved = tokens.sparkSession.sparkContext.broadcast(names)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    found = tokens.select("doc_id", "ids").mapInArrow(_decoder(saved), f"doc_id {kind}, ids array<int>, data binary")
    return found.withColumn("text", F.make_valid_utf8(F.col("data").cast("string")))
