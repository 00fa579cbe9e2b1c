"""Ready-made jobs over a folder of tables: each takes (spark, tables_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm import language, quality
from wordmill.llm.byte_pairs import decoded, encoded
from wordmill.llm.decontamination import benchmark_passages
from wordmill.llm.exact_dedup import exact_duplicates
from wordmill.llm.mixing import WORD, mixed
from wordmill.llm.passages import without_repeats
from wordmill.llm.search import best_documents
from wordmill.llm.sharding import sharded
from wordmill.llm.similar import similar_groups
from wordmill.llm.substrings import without_repeated_strings
from wordmill.llm.token_counts import token_counts
from wordmill.sources.tables import read_table

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts; the one with the largest doc_id stays."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    found = exact_duplicates(rows, keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """A weight for every source: 5, 2, 1 and again, by code point with null last."""
    # One row per source, so this order is over the list of sources alone.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS)
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    return docs.select("source").distinct().select("source", F.get(weights, turn).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with rotating source weights takes."""
    docs = read_table(spark, tables_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    found = mixed(docs.select("doc_id", "source", words.alias("size")), rotating_weights(docs))
    return found.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle into 16 shards."""
    docs = read_table(spark, tables_dir, "documents")
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharded(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(folds: int, fold: int) -> Column:
    """True for documents that no model may learn from: a fixed fold by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model that learns from two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").withColumn("label", F.col("quality")).where(~held_out(3, 1))
    found = quality.scored(docs, quality.learn(docs, labels))
    return found.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identified(docs, language.learn(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common 3-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents, as a digest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur again, as a digest."""
    found = without_repeated_strings(read_table(spark, tables_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-pair tokens of every document as a count and a digest, and a digest of what they decode to."""
    found = decoded(encoded(read_table(spark, tables_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 20)
