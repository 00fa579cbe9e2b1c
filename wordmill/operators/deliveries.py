"""Choosing one row per message of a feed that redelivers.

A feed may deliver a message several times; each redelivery carries a higher
``attempt`` and arrives later, and rows with equal id and attempt are exact
copies.  A message counts once, from its lowest attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(
    feed: DataFrame,
    columns: Sequence[str],
    key: str = "line_id",
    attempt: str = "attempt",
) -> DataFrame:
    """One row per ``key`` holding ``columns`` from its lowest ``attempt``.

    Planned as a grouped ``min`` over a struct led by the attempt, which Spark
    aggregates partially in each task before the shuffle.  A message
    delivered very many times therefore collapses locally first and cannot
    overload a single task, unlike a window that sorts every copy.
    """
    payload = [c for c in columns if c not in (key, attempt)]
    best = F.min(F.struct(F.col(attempt).alias("__attempt"), *[F.col(c) for c in payload]))
    first = feed.groupBy(key).agg(best.alias("__first"))
    out = [F.col(key)]
    for c in columns:
        if c == key:
            continue
        src = "__first.__attempt" if c == attempt else f"__first.{c}"
        out.append(F.col(src).alias(c))
    return first.select(*out)
