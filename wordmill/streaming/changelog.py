"""Running totals published as a changelog: one partition per micro-batch.

An update-mode streaming aggregation emits, per micro-batch, only the keys it
changed, with their new values.  Each batch is written to ``batch_id=<n>``;
the current row of a key is the one from its highest batch.  A batch replayed after
a crash carries exactly the same values (Structured Streaming replays the same
input against the same state version), so appending it next to a partial or
complete earlier attempt can only repeat identical (key, batch) rows, which reading
the latest row per key absorbs.

Every ``COMPACT_AFTER`` batches the current rows are written as one table, from
which later reads start, so that they don't slow down with the stream's age.
Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sinks.fs import child_names
from wordmill.sinks.versioned import commit, current_version, read_part

COMPACT_AFTER = 100
_BATCH = "batch_id="


def write_changes(batch: DataFrame, batch_id: int, table: str, key: str = "word", compact_after: int = COMPACT_AFTER) -> None:
    """Write one micro-batch's changed rows to ``table/batch_id=<n>``."""
    # A replayed batch is written again: the state store only commits a batch that was consumed.
    batch.write.mode("append").parquet(f"{table}/{_BATCH}{batch_id}")
    if (batch_id + 1) % compact_after == 0:
        compact(batch.sparkSession, table, key)


def _changes(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The compacted rows with all later changes, and the last batch among them."""
    compacted = f"{table}/_compacted"
    version = current_version(spark, compacted)
    through = -1 if version is None else read_part(spark, compacted, "through", version).first().batch_id
    batches = [int(name[len(_BATCH):]) for name in child_names(spark, table) if name.startswith(_BATCH)]
    recent = [n for n in batches if n > through]
    reader = spark.read.option("basePath", table)
    folders = [f"{table}/{_BATCH}{n}" for n in recent]
    if version is None:
        if not recent:
            raise FileNotFoundError(f"no changes at {table}")
        return reader.parquet(*folders), max(recent)
    rows = read_part(spark, compacted, "rows", version)
    if not recent:
        return rows, through
    return rows.unionByName(reader.schema(rows.schema).parquet(*folders)), max(recent)


def current_rows(spark: SparkSession, table: str, key: str, *columns: str) -> DataFrame:
    """``key`` and ``columns`` of the latest row of every key in a changelog.

    A field of a struct, as in ``first.event_time``, comes under its own name.
    Each column is chosen by itself: Spark hashes numbers and times, but sorts all rows to choose a struct.
    """
    changes, _ = _changes(spark, table)
    return changes.groupBy(key).agg(*[F.max_by(c, "batch_id").alias(c.split(".")[-1]) for c in columns])


def compact(spark: SparkSession, table: str, key: str = "word") -> None:
    """Write the current row of every key as one table, which later reads start from."""
    changes, through = _changes(spark, table)
    values = [c for c in changes.columns if c != key]
    last = spark.createDataFrame([(through,)], "batch_id bigint")
    commit(spark, f"{table}/_compacted", {"rows": current_rows(spark, table, key, *values), "through": last})


def current_totals(spark: SparkSession, table: str, key: str = "word", value: str = "cnt") -> DataFrame:
    """Latest value of every key in a changelog."""
    return current_rows(spark, table, key, value).select(key, F.col(value).cast("bigint").alias(value))
