"""Odd tables: null and repeated ids, repeated rows, and columns named like those the code adds."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordmill.llm import language
from wordmill.llm.exact_dedup import exact_duplicates
from wordmill.llm.mixing import take_mix
from wordmill.llm.passages import without_repeats
from wordmill.llm.sharding import sharded
from wordmill.llm.similar import similar_groups
from wordmill.llm.substrings import without_repeated_strings

CLASHING = ("_lang", "_row", "_copy", "_copies", "_bucket", "_before", "_place", "_number", "lang_pred", "score", "size", "target")
SCHEMA = "doc_id long, source string, lang string, text string, " + ", ".join(f"{c} string" for c in CLASHING)


def text(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: 2 copies 1, and its row is there three times; two rows have no id."""
    rows = [(i, "s", "aa", text(i)) for i in range(1, 9)]
    rows += [(20, "s", "aa", text(1))] * 3 + [(None, None, None, text(50)), (None, "t", None, text(51)), (30, None, "aa", None), (31, "s", None, "")]
    return spark.createDataFrame([r + ("own",) * len(CLASHING) for r in rows], SCHEMA).repartition(3)


def ids(df) -> Counter:
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


@pytest.mark.parametrize("operator", [exact_duplicates, similar_groups, without_repeats, without_repeated_strings, sharded])
def test_every_row_is_answered_once(docs, operator):
    assert ids(operator(docs)) == ids(docs)


def test_repeated_rows_lose_the_same_passages(docs):
    found = {(r["doc_id"], r["n_removed"]) for r in without_repeats(docs).where("doc_id in (1, 20)").collect()}
    assert found == {(1, 0), (20, 120)}


def test_stages_keep_clean_rows_and_their_columns(spark, docs, scratch):
    items = spark.createDataFrame([(1, " ".join(text(3).split()[20:60]))], "item_id long, text string")
    items.write.parquet(str(scratch / "benchmark.parquet"))
    gone = {"language": {30, 31}, "near duplicates": {20}, "benchmark": {3}}
    for name, stage in corpus_pipeline.STAGES:
        if name == "mix":
            continue
        found = stage(spark, docs, str(scratch))
        assert ids(found) == Counter({i: n for i, n in ids(docs).items() if i not in gone.get(name, ())}), name
        assert found.columns[:len(docs.columns)] == docs.columns and found.where("_before = 'own'").count() == found.count()


def test_texts_stay_when_no_language_is_labelled(spark, docs, scratch):
    found = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), str(scratch))
    assert ids(found) == Counter({i: n for i, n in ids(docs).items() if i not in (30, 31)})
    assert found.columns == docs.columns and found.where("lang is not null").count() == 0


def test_a_mix_carries_rows_without_id(docs):
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0))
    found = take_mix(docs, weights)
    assert found.columns == docs.columns and ids(found)[None] > 0


def test_empty_tables_pass_all_stages(spark, docs, scratch):
    docs.limit(0).write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(scratch)).columns == [*docs.columns, "shard", "slot"]
