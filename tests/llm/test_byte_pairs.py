"""Encoding against another tokenizer with the same ranks, and back to the same bytes."""

from __future__ import annotations

import os
import random
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordmill.llm.byte_pairs import _decoder, byte_characters, decoded, default_ranks, encoded, read_ranks

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    signs = "aaeeinrst ETAOI  \n\n\t\r\x0b\x1c\x1f\x85\xa0  　᠎​'',.!-_019½²éßжλ中文字ไทย́👩‍🚀🇫🇷\x00﻿"
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(2000)]
    return [*texts, None, "", " ", "   ", "they're  <|endoftext|> we'll\n\n x", "x" * 200_000, "word " * 30_000, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id int, text string, ids string, starts int").repartition(3)


def test_ids_equal_those_of_another_library(docs):
    import tiktoken

    other = tiktoken.Encoding("other", pat_str=SPLIT, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})
    found = {r["doc_id"]: r["ids"] for r in encoded(docs).collect()}
    assert found == {i: other.encode_ordinary(t or "") for i, t in enumerate(made_up_texts())}


def test_texts_come_back(docs):
    found = {r["doc_id"]: (bytes(r["data"]), r["text"]) for r in decoded(encoded(docs)).collect()}
    assert found == {i: ((t or "").encode(), t or "") for i, t in enumerate(made_up_texts())}


def test_starts_count_characters(docs):
    texts = made_up_texts()
    names = {rank: token for token, rank in read_ranks(default_ranks()).items()}
    for r in encoded(docs, starts=True).collect():
        text, place = texts[r["doc_id"]] or "", 0
        lengths = [len(c.encode()) for c in text]
        owners = [i for i, n in enumerate(lengths) for _ in range(n)]
        for token, start in zip(r["ids"], r["starts"], strict=True):
            assert owners[place] == start
            place += len(names[token])


def test_ids_cut_inside_a_character(spark):
    tokens = encoded(spark.createDataFrame([(1, "a 👩")], "doc_id long, text string"))
    cut = decoded(tokens.withColumn("ids", F.slice("ids", 1, F.size("ids") - 1))).first()
    assert bytes(cut["data"]) == "a 👩".encode()[:len(cut["data"])] and cut["text"] == "a �"


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert encoded(empty).count() == 0
    rows = spark.createDataFrame([("x", None), ("y", [])], "doc_id string, ids array<int>")
    assert [(r["doc_id"], bytes(r["data"]), r["text"]) for r in decoded(rows).collect()] == [("x", b"", ""), ("y", b"", "")]


@pytest.mark.parametrize("ids", [[5, 10_000_000], [-1], [None]])
def test_unknown_ids_are_errors(spark, ids):
    tokens = spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="id|ndex"):
        decoded(tokens).collect()


def test_tokens_are_decoded_in_bulk():
    """Decoding a batch takes less time than only making its ids Python numbers."""
    characters = byte_characters()
    names = {"".join(characters[b] for b in token): rank for token, rank in read_ranks(default_ranks()).items()}
    ids = pa.array(np.arange(5_000_000, dtype=np.int32) % len(names))
    batch = pa.record_batch([pa.array([1, 2]), pa.ListArray.from_arrays(pa.array([0, 5, len(ids)], pa.int32()), ids)], ["doc_id", "ids"])
    began = time.process_time()
    (found,) = _decoder(SimpleNamespace(value=names))(iter([batch]))
    between = time.process_time()
    ids.to_pylist()
    assert between - began < time.process_time() - between
    assert len(found["data"][1].as_py()) > len(ids)
