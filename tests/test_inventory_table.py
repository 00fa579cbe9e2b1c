"""The persistent inventory: snapshot-by-snapshot merges, re-application and deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import duck, tables_dir
from wordmill.operators.inventory_table import current_inventory, merge_snapshots
from wordmill.plans.listings import INVENTORY_SNAPSHOT_UPSERT_SQL
from wordmill.sinks.versioned import committed_versions, read_part


def snapshot_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_one_snapshot_at_a_time(spark, scratch):
    d = tables_dir("sf0.01")
    listing = spark.read.parquet(f"{d}/file_status.parquet")
    order = [r.snapshot_id for r in listing.select("snapshot_id", "taken_at").distinct().orderBy("taken_at").collect()]
    table = str(scratch / "inv")
    for sid in order:
        merge_snapshots(spark, table, listing.where(F.col("snapshot_id") == sid))
    def utc(v):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v

    expected = sorted(
        (tuple(utc(v) for v in r) for r in duck("sf0.01").execute(INVENTORY_SNAPSHOT_UPSERT_SQL).fetchall()), key=repr
    )
    got = snapshot_rows(current_inventory(spark, table))
    assert sorted(got, key=repr) == expected

    # Re-applying the newest snapshot of a root changes nothing.
    merge_snapshots(spark, table, listing.where(F.col("snapshot_id") == order[-1]))
    assert snapshot_rows(current_inventory(spark, table)) == got
    assert len(committed_versions(spark, table)) == len(order) + 1


def test_out_of_order_merges_and_deletes(spark, scratch):
    d = tables_dir("sf0.01")
    listing = spark.read.parquet(f"{d}/file_status.parquet")
    order = [r.snapshot_id for r in listing.select("snapshot_id", "taken_at").distinct().orderBy("taken_at").collect()]
    forward, backward = str(scratch / "f"), str(scratch / "b")
    merge_snapshots(spark, forward, listing)
    for sid in reversed(order):
        merge_snapshots(spark, backward, listing.where(F.col("snapshot_id") == sid))
    assert snapshot_rows(current_inventory(spark, backward)) == snapshot_rows(current_inventory(spark, forward))
    # Paths of a root that its newest listing no longer shows are gone.
    newest = listing.groupBy("root").agg(F.max("taken_at").alias("taken_at"))
    latest_paths = {(r.root, r.path) for r in listing.join(newest, ["root", "taken_at"]).select("root", "path").collect()}
    current = {(r.root, r.path) for r in current_inventory(spark, forward).collect()}
    assert current == latest_paths
    ever = {(r.root, r.path) for r in listing.select("root", "path").distinct().collect()}
    assert ever - current


def test_a_merge_writes_only_the_roots_it_lists(spark, scratch):
    table = str(scratch / "inv")
    listing = spark.read.parquet(f"{tables_dir('sf0.01')}/file_status.parquet")
    roots = [r.root for r in listing.select("root").distinct().orderBy("root").collect()]
    assert len(roots) > 1
    merge_snapshots(spark, table, listing)
    before = snapshot_rows(current_inventory(spark, table))
    version = merge_snapshots(spark, table, listing.where(F.col("root") == roots[0]))
    written = read_part(spark, table, "paths", version)
    assert [r.root for r in written.select("root").distinct().collect()] == [roots[0]]
    assert snapshot_rows(current_inventory(spark, table)) == before
