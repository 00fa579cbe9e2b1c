"""Exact duplicates: equal texts grouped by a 128-bit content hash, then compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.shared import join_lookup, stored

ADDED = ("keep_id", "group_size", "kept")


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Every row of ``docs`` without its text, plus ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when their bytes are; a null text counts as empty.  Of each
    group of equal texts the row with the ``keep`` ("smallest" or "largest")
    ``doc_id`` stays; ``keep_id`` names it.  Rows that repeat its ``doc_id`` stay
    too.  Other columns are carried along; those named like an added column are
    replaced.  An empty table gives an empty result.

    Hashes are grouped first.  Repeated ones are looked up where the texts are read,
    and only those texts are then grouped by hash and text, which compares their
    bytes and collapses copies inside each task first, so a text with any number
    of copies stays cheap.  Where one hash stands for several texts, rows are
    matched by hash and text instead of by hash alone.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    docs = docs.drop(*ADDED).withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("_hash", hashed(F.col("text")))
    rows = stored(docs.drop("text"))

    def group(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    groups = stored(group(rows, "_hash"))
    repeated = groups.where("group_size > 1").select("_hash")
    by_text = group(join_lookup(docs, repeated, "_hash", F.lit(16), "left_semi"), "_hash", "text")
    collisions = stored(by_text.groupBy("_hash").count().where("count > 1").select("_hash"))
    if collisions.isEmpty():
        found = rows.join(groups, "_hash")
    else:
        several = docs.join(collisions, "_hash", "left_semi")
        found = rows.join(collisions, "_hash", "left_anti").join(groups, "_hash").unionByName(
            several.join(group(several, "_hash", "text"), ["_hash", "text"]).drop("text")
        )
    return found.drop("_hash").withColumn("kept", F.col("doc_id") == F.col("keep_id"))
