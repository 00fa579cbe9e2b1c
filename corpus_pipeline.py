"""From raw documents to sharded training text.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps;
``run`` writes each stage's result and reads it back as the next one's input.
Other columns are carried along under any name.  Rows that share a ``doc_id`` are
one document, which stays or goes as a whole; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.llm import language
from wordmill.llm.decontamination import benchmark_passages
from wordmill.llm.mixing import take_mix
from wordmill.llm.queries import SHARDS, rotating_weights
from wordmill.llm.shared import stored
from wordmill.llm.sharding import sharded
from wordmill.llm.similar import similar_groups
from wordmill.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no known language; fill in ``lang`` where it is missing."""
    return language.in_known_languages(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates, and rows without one."""
    others = similar_groups(docs).where("doc_id > component_id").select("doc_id")
    # Once stored, the ids have a known size: few enough are broadcast, and no text is shuffled.
    return docs.join(stored(others), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; rows without a doc_id can't be named and stay."""
    leaks = benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents, some more than once, to its target share of words."""
    return take_mix(docs, rotating_weights(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document a shard and a slot in a reproducible shuffle."""
    return sharded(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
