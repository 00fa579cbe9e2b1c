"""Reading the Parquet tables of a table directory (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``, as stored."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that is narrower than the cluster over all task slots.

    A small table stored as one Parquet row group is read by a single task,
    which then tokenizes everything alone.  When a scan has fewer partitions
    than the default parallelism it is small by construction (Spark splits
    large files by row group), so a round-robin repartition is cheap and lets
    every slot work.  Three partitions per slot even out rows of very
    different sizes.  Round-robin placement (not hashing) keeps exact copies
    of a row from piling up in one task.  A wide scan is returned untouched:
    shuffling a large corpus just to re-balance it would cost more than it
    saves.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as it is;
        # spreading only balances work, it never changes results.
        return df
    if partitions < slots:
        return df.repartition(3 * slots)
    return df
