"""A persistent file inventory kept current by merging listing snapshots.

Each snapshot is a full listing of its root.  Merging one means: paths new to
the inventory are inserted, listed paths replace their row, and paths of that
root that the newest listing no longer shows are deleted.

The table keeps every (root, path) it has seen, with the values of the newest
listing that showed it, ``listed_at`` (that listing's time) and ``first_seen``
(the earliest listing that showed it), plus the set of snapshots applied.  A
path is current when it was listed by its root's newest applied snapshot.
Merging is therefore order-free and idempotent: applying a snapshot twice, or
an older one after a newer one, leaves the current inventory unchanged.

A merge writes only the roots that its snapshots list.  The rows of other roots stay
in the version that wrote them last; each version has a small table that says which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import join_bounded
from wordmill.operators.snapshots import distinct_rows, snapshots
from wordmill.sinks.versioned import commit, current_version, read_part, version_dir

VALUES = ["is_file", "len", "modification_time", "owner", "group_name", "permission", "snapshot_id"]
CURRENT_COLUMNS = ["root", "path", *VALUES, "first_seen"]


def _places(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The version that holds each root's rows: (root, stored_in)."""
    places = read_part(spark, table, "roots", version)
    return places.select("root", F.coalesce("stored_in", F.lit(version)).alias("stored_in"))


def _rows_at(spark: SparkSession, table: str, places: DataFrame) -> DataFrame | None:
    """The rows of the roots in ``places``; None when it is empty."""
    versions = [r.stored_in for r in places.select("stored_in").distinct().collect()]  # at most one a root
    if not versions:
        return None
    rows = spark.read.parquet(*[f"{version_dir(table, v)}/paths" for v in versions])
    written_in = F.regexp_extract("_metadata.file_path", r"/v(\d{8})/paths/[^/]*$", 1).cast("int")
    return join_bounded(rows.withColumn("stored_in", written_in), places, on=["root", "stored_in"], how="left_semi")


def merge_snapshots(spark: SparkSession, table: str, listing: DataFrame) -> int:
    """Merge listing rows (any number of snapshots) into the inventory table; returns the version."""
    incoming = distinct_rows(listing).select(
        "root", "path", *VALUES,
        F.col("taken_at").alias("listed_at"),
        F.col("taken_at").alias("first_seen"),
    )
    listed = snapshots(listing).coalesce(1).cache()  # one row a snapshot
    roots = listed.select("root").distinct()
    places = roots.withColumn("stored_in", F.lit(None).cast("int"))  # null: the version being written
    applied = listed
    version = current_version(spark, table)
    if version is not None:
        known = _places(spark, table, version)
        stored = _rows_at(spark, table, known.join(roots, on="root", how="left_semi"))
        if stored is not None:
            incoming = stored.select(*incoming.columns).unionByName(incoming)
        places = known.join(roots, on="root", how="left_anti").unionByName(places)
        applied = read_part(spark, table, "snapshots", version).unionByName(listed)
    newest = F.max_by(F.struct(*VALUES, "listed_at"), "listed_at")
    merged = incoming.groupBy("root", "path").agg(newest.alias("v"), F.min("first_seen").alias("first_seen"))
    merged = merged.select("root", "path", *[F.col(f"v.{c}").alias(c) for c in [*VALUES, "listed_at"]], "first_seen")
    version = commit(spark, table, {"paths": merged, "snapshots": applied.distinct(), "roots": places})
    listed.unpersist()
    return version


def merge_history(spark: SparkSession, table: str, listing: DataFrame) -> None:
    """Merge the snapshots of a listing one after another, those of each root in ``taken_at`` order.

    Snapshots of different roots don't touch each other, so the first of every
    root are merged together, then the second ones, and so on.
    """
    turn = F.row_number().over(Window.partitionBy("root").orderBy("taken_at", "snapshot_id"))
    turns = snapshots(listing).withColumn("turn", turn).cache()
    for n in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        now = turns.where(F.col("turn") == n).select("root", "snapshot_id")
        merge_snapshots(spark, table, join_bounded(listing, now, on=["root", "snapshot_id"], how="left_semi"))
    turns.unpersist()


def current_inventory(spark: SparkSession, table: str) -> DataFrame:
    """Rows listed by their root's newest applied snapshot."""
    version = current_version(spark, table)
    rows = None if version is None else _rows_at(spark, table, _places(spark, table, version))
    if rows is None:
        raise FileNotFoundError(f"no committed inventory at {table}")
    newest = read_part(spark, table, "snapshots", version).groupBy("root").agg(F.max("taken_at").alias("listed_at"))
    return join_bounded(rows, newest, on=["root", "listed_at"], how="left_semi").select(*CURRENT_COLUMNS)
