"""Joining a large DataFrame with a side that is usually small.

Many steps join a large table with a handful of keys: the newest snapshot of
each root, the successor of each snapshot, the newest run, quarantined files.
Spark plans such joins from size estimates, and the estimate of an aggregate
over a large table is large, so it would first shuffle the large side.  Here
the small side is measured instead: within a bound of rows and bytes it is
broadcast, so the large side is never shuffled; beyond it, the plain join (both
sides shuffled) is used.  The small side is computed twice (for the check and
for the join); it is an aggregate over a few key columns, far cheaper than
shuffling the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Rows and bytes a side may have to be broadcast.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: the length of texts, 8 for anything else."""
    size = F.lit(0).cast("bigint")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        else:
            size = size + 8
    return size


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows that hold at most ``max_bytes``.

    No more than ``max_rows + 1`` rows are measured.
    """
    size = df.select(_row_bytes(df).alias("n")).limit(max_rows + 1).agg(F.count("n"), F.sum("n")).first()
    return size[0] <= max_rows and (size[1] or 0) <= max_bytes


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it is within the bounds of ``fits_broadcast``."""
    if not fits_broadcast(small, max_rows):
        return big.join(small, on=on, how=how)
    return big.join(F.broadcast(small), on=on, how=how)
