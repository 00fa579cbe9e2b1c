"""Whole groups of rows inside tasks, and connected components across them.

Pairs within a group are compared in tasks that each hold at most two blocks of
it, so a group of any size is spread over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.shared import stored


def block_pairs(rows: DataFrame, key: str, member: str, size: str, limit: int) -> DataFrame:
    """Deal each group of ``key`` to tasks that see its members two blocks at a time.

    ``size`` holds the group's number of rows.  A group of up to ``limit`` rows is
    one block.  A larger one is cut into blocks by a hash of ``member``, and each
    row goes to every pair of blocks that includes its own, so any two members
    meet.  Adds ``block``, ``low`` and ``high``; (key, low, high) names a pair.
    Rows come partitioned and sorted by it.
    """
    blocks = F.ceil(F.col(size) / F.lit(limit)).cast("int")
    rows = rows.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    rows = rows.select("*", other)
    rows = rows.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
    names = [key, "low", "high"]
    return rows.drop("_other", size).repartition(*names).sortWithinPartitions(*names)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches only between groups: tables of whole groups, and where each group begins."""

    def changes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        differs = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            values = table.column(key).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(key).to_numpy()
            differs |= values[1:] != values[:-1]
        return np.flatnonzero(differs) + 1

    def bounds(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        return table, np.concatenate([[0], changes(table), [table.num_rows]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = changes(batch)
        if len(cuts):
            yield bounds([*held, batch.slice(0, cuts[-1])])
            held = [batch.slice(cuts[-1])]
        elif held and any(held[-1].column(k)[0] != batch.column(k)[0] for k in keys):
            yield bounds(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield bounds(held)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components that links a-b form, as one link from each node to its component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        least = np.minimum(label[x], label[y])
        np.minimum.at(label, x, least)
        np.minimum.at(label, y, least)
        label = label[label]
        if (label == before).all():
            break
    own = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[own], nodes[label[own]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of links ``a``-``b``.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones too.  This keeps components together and ends, after
    about log(n) rounds, with each node linked to its component's smallest.
    """

    def hang(links: DataFrame, least_from: DataFrame) -> DataFrame:
        least = least_from.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return links.join(least, "a")

    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct())
        small = hang(large, large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        small = stored(small.where("a <> b").distinct())
        # Done when nothing hangs on a node that itself hangs on another, and each hangs once.
        state = small.groupBy("a").count().agg(F.max("count")).first()[0] or 1
        if state == 1 and small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        links = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
