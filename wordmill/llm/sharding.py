"""A reproducible global shuffle into shards, computed from row numbers alone.

Rows are numbered by (hash bucket of doc_id, doc_id).  A Feistel network
permutes the numbers 0 to n - 1: it permutes the next larger power of four, and
numbers that land outside walk on until they land inside.  The permuted number
p gives the shard (p mod shards) and the slot within it (p div shards), so shard
sizes differ by at most one row, and any row's place can be computed, or its
number recovered, without reading the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.textbytes import mix

ROUNDS = 6
# Rows numbered together in one task; the number of buckets follows the number of rows.
BUCKET_ROWS = 20_000


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _round_keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % 2**64], np.uint64)))


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each number 0 to ``n - 1`` in a fixed permutation of them, or back again."""
    half = np.uint64(_half_bits(n))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        if inverse:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= np.uint64(n)]
    return out.astype(np.int64)


def numbered(docs: DataFrame, n: int, column: str) -> DataFrame:
    """``docs`` with the numbers 0 to ``n - 1``, the same for the same ``doc_id`` values every time."""
    buckets = max(1, -(-n // BUCKET_ROWS))
    docs = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    # One row per bucket, so this running total is over n / BUCKET_ROWS rows.
    before = docs.groupBy("_bucket").agg(F.count("*").alias("_rows")).select(
        "_bucket",
        (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_before"),
    )
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("doc_id"))
    return (
        docs.withColumn("_place", place)
        .join(before, "_bucket")
        .withColumn(column, F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_before")
    )


def sharded(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps).

    Shard sizes differ by at most one.  The same ``doc_id`` values, ``shards``
    and ``seed`` give the same places.  Texts, null or not, play no part; rows
    with equal ``doc_id`` get places of their own, in any order among them.
    Columns named ``shard`` or ``slot`` are replaced, all others are kept.
    """
    rows = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("row"))
    n = docs.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return (
        numbered(rows, n, "number")
        .withColumn("number", place("number"))
        .select(
            "row.*",
            F.pmod("number", F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("number") / F.lit(shards)).cast("long").alias("slot"),
        )
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write the result of ``sharded`` as Parquet, one folder per shard, each in slot order."""
    (
        rows.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
