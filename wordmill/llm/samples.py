"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    A hash of ``doc_id`` decides, so the same rows are taken every time and in
    any order of reading.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()  # one row per label
    share = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    taken = [(F.col(label) == r[0]) & (share < min(1.0, per_label / r[1])) for r in counts]
    return rows.where(reduce(or_, taken, F.lit(False)))
