"""Queries over snapshots of file-system listings (``file_status``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import snapshots as snap
from wordmill.operators.inventory_table import current_inventory, merge_history
from wordmill.sources.inventory import complete_inventory
from wordmill.sources.tables import read_table
from wordmill.storage import work_dir


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_status")


def file_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status report of every listed file of every snapshot."""
    return snap.file_report(_listing(spark, tables_dir), spark)


def directory_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes below every directory of each root's latest listing."""
    return snap.directory_sizes(_listing(spark, tables_dir)).select("root", "dir", "n_files", "total_len")


def storage_usage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File counts, bytes and roots per owner over each root's latest listing."""
    return snap.usage_by_owner(_listing(spark, tables_dir))


def inventory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added, removed or modified between consecutive listings of each root."""
    return snap.changes(_listing(spark, tables_dir))


def inventory_snapshot_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge all listing snapshots into a persistent inventory and return its current rows.

    ``table`` defaults to a new inventory under the session's checkpoint
    directory.  Snapshots are applied one after another in ``taken_at`` order;
    applying one again changes nothing.
    """
    table = table or work_dir(spark, f"inventory-{uuid.uuid4().hex}")
    listing = _listing(spark, tables_dir)
    merge_history(spark, table, listing)
    return current_inventory(spark, table)


def file_size_percentiles(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """File-size percentiles of every snapshot and of all roots' latest ones together.

    Writes a summary for each snapshot to ``table`` (default: a new one below the
    checkpoint folder) and derives every percentile from the summaries alone.
    """
    table = table or work_dir(spark, f"sizes-{uuid.uuid4().hex}")
    snap.size_summaries(_listing(spark, tables_dir)).write.parquet(table)
    return snap.size_percentiles(spark.read.parquet(table))


# Each root's latest listing, repeated rows once (shared by the SQL below).
_LATEST = """
SELECT DISTINCT f.* FROM file_status f
JOIN (SELECT root, max(taken_at) AS t FROM file_status GROUP BY root) m
  ON f.root = m.root AND f.taken_at = m.t
"""

# File reports, as DuckDB states them.
FILE_DETAIL_REPORT_SQL = """
SELECT snapshot_id, path, name, modified, len / 1048576.0 AS size_mib,
       concat_ws(chr(10), 'path: ' || path, 'isFile: true', 'name: ' || name,
                 'permission: ' || permission, 'owner: ' || owner, 'group: ' || group_name,
                 'len: ' || CAST(len AS VARCHAR), 'modificationTime: ' || modified) AS report
FROM (
  SELECT DISTINCT snapshot_id, path, regexp_extract(path, '[^/]*$') AS name,
         strftime(timezone('UTC', modification_time), '%Y-%m-%d %H:%M:%S') AS modified,
         permission, owner, group_name, len
  FROM file_status WHERE is_file
)
"""

# Directory totals, as DuckDB states them: every directory joined to the files below it.
DIRECTORY_SIZE_ROLLUP_SQL = f"""
WITH latest AS ({_LATEST}),
rel AS (SELECT root, string_split(substr(path, length(root) + 2), '/') AS parts FROM latest WHERE is_file),
anc AS (SELECT root, parts, unnest(generate_series(1, len(parts) - 1)) AS i FROM rel WHERE len(parts) > 1),
dirs AS (
  SELECT root, root AS dir FROM latest
  UNION SELECT root, path FROM latest WHERE NOT is_file
  UNION SELECT root, root || '/' || array_to_string(parts[1:i], '/') FROM anc
)
SELECT d.root, d.dir, CAST(count(f.path) AS BIGINT) AS n_files, CAST(coalesce(sum(f.len), 0) AS BIGINT) AS total_len
FROM dirs d LEFT JOIN latest f ON f.is_file AND f.root = d.root AND starts_with(f.path, d.dir || '/')
GROUP BY d.root, d.dir
"""

# Usage per owner, as DuckDB states it.
STORAGE_USAGE_BY_OWNER_SQL = f"""
SELECT owner, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(len) AS BIGINT) AS total_len,
       CAST(count(DISTINCT root) AS BIGINT) AS n_roots
FROM ({_LATEST}) WHERE is_file GROUP BY owner
"""

# Changes between consecutive listings, as DuckDB states them (a full outer join).
INVENTORY_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT root, snapshot_id, taken_at FROM file_status),
sp AS (SELECT *, lag(snapshot_id) OVER (PARTITION BY root ORDER BY taken_at, snapshot_id) AS prev_id FROM s),
f AS (SELECT DISTINCT snapshot_id, path, len, modification_time FROM file_status WHERE is_file),
cur AS (SELECT sp.root, sp.snapshot_id, sp.taken_at, f.path, f.len, f.modification_time
        FROM sp JOIN f ON f.snapshot_id = sp.snapshot_id WHERE sp.prev_id IS NOT NULL),
prv AS (SELECT sp.root, sp.snapshot_id, sp.taken_at, f.path, f.len, f.modification_time
        FROM sp JOIN f ON f.snapshot_id = sp.prev_id)
SELECT coalesce(c.root, p.root) AS root, coalesce(c.snapshot_id, p.snapshot_id) AS snapshot_id,
       coalesce(c.taken_at, p.taken_at) AS taken_at, coalesce(c.path, p.path) AS path,
       CASE WHEN p.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'removed' ELSE 'modified' END AS change,
       c.len AS len
FROM cur c FULL OUTER JOIN prv p ON c.snapshot_id = p.snapshot_id AND c.path = p.path
WHERE p.path IS NULL OR c.path IS NULL
   OR c.len IS DISTINCT FROM p.len OR c.modification_time IS DISTINCT FROM p.modification_time
"""

# The inventory after all snapshots, as DuckDB states it.
INVENTORY_SNAPSHOT_UPSERT_SQL = f"""
WITH latest AS ({_LATEST}),
seen AS (SELECT root, path, min(taken_at) AS first_seen FROM file_status GROUP BY root, path)
SELECT l.root, l.path, l.is_file, l.len, l.modification_time, l.owner, l.group_name, l.permission,
       l.snapshot_id, s.first_seen
FROM latest l JOIN seen s ON s.root = l.root AND s.path = l.path
"""


def live_file_report(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """The labelled status report of every file below ``root`` (or of one file) as it is now.

    Hidden and empty files are included: (path, name, len, size_mib, modified, report).
    """
    listing = complete_inventory(spark, root, relative_to=relative_to)
    report = snap.file_report(listing, spark).join(listing.select("path", "len"), "path")
    return report.select("path", "name", "len", "size_mib", "modified", "report")
