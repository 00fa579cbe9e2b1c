"""Operators over snapshots of recursive file-system listings.

A listing table holds one row per (snapshot_id, path); each snapshot lists one
root in full at ``taken_at``.  A row may be listed twice, identically, so every
operator first reduces to distinct (snapshot_id, path).

Per-root steps never window over all rows of a root: one root may hold a
large share of all rows.  The latest snapshot is found by aggregating the
small set of snapshots and semi-joining it back, broadcast after a size
check (see ``wordmill.operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.paths import ancestors, file_name
from wordmill.operators.joins import join_bounded


def distinct_rows(listing: DataFrame) -> DataFrame:
    """One row per (snapshot_id, path); repeated rows are identical copies."""
    return listing.dropDuplicates(["snapshot_id", "path"])


def snapshots(listing: DataFrame) -> DataFrame:
    """One row per snapshot: root, snapshot_id, taken_at."""
    return listing.select("root", "snapshot_id", "taken_at").distinct()


def latest_listing(listing: DataFrame) -> DataFrame:
    """Rows of each root's latest snapshot (greatest taken_at), repeated rows once."""
    newest = listing.groupBy("root").agg(F.max("taken_at").alias("taken_at"))
    return distinct_rows(join_bounded(listing, newest, on=["root", "taken_at"], how="left_semi"))


def file_report(listing: DataFrame, spark) -> DataFrame:
    """Labelled status report of every listed file.

    ``listing`` is a table of listing snapshots or a live listing, which has no
    ``snapshot_id``.  One row per distinct (snapshot_id, path) with ``is_file`` true: ``name``
    (text after the last ``/``, not URL-encoded), ``modified`` (UTC,
    ``yyyy-MM-dd HH:mm:ss``), ``size_mib`` and ``report``, the ``label: value``
    lines joined by LF in a fixed order, leaving out lines whose value is NULL.
    """
    from wordmill.functions.times import REPORT_TIME_FORMAT, format_utc

    key = [c for c in ("snapshot_id", "path") if c in listing.columns]
    files = listing.where(F.col("is_file")).dropDuplicates(key)
    name = file_name(F.col("path"))
    modified = format_utc(F.col("modification_time"), REPORT_TIME_FORMAT, spark)

    def labelled(label: str, value) -> F.Column:
        return F.concat(F.lit(f"{label}: "), value)

    report = F.concat_ws(
        "\n",
        labelled("path", F.col("path")),
        F.lit("isFile: true"),
        labelled("name", name),
        labelled("permission", F.col("permission")),
        labelled("owner", F.col("owner")),
        labelled("group", F.col("group_name")),
        labelled("len", F.col("len").cast("string")),
        labelled("modificationTime", modified),
    )
    return files.select(
        *key,
        name.alias("name"),
        modified.alias("modified"),
        (F.col("len") / F.lit(1 << 20)).cast("double").alias("size_mib"),
        report.alias("report"),
    )


def directory_sizes(listing: DataFrame) -> DataFrame:
    """Files and bytes below every directory of each root's latest listing.

    Directories are the root, every directory row, and every ancestor of a
    listed file up to the root.  One pass over the latest listing turns each
    file into one (directory, 1, len) entry per ancestor and each directory
    row into zero entries for itself and its root; the sums are combined in
    every task before the shuffle, so a directory holding most files is not
    a hot spot.
    """
    latest = latest_listing(listing)
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    as_file = F.transform(
        ancestors(F.col("path"), F.col("root")),
        lambda d: F.struct(d.alias("dir"), one.alias("n"), F.col("len").cast("bigint").alias("bytes")),
    )
    as_dir = F.array(
        F.struct(F.col("path").alias("dir"), zero.alias("n"), zero.alias("bytes")),
        F.struct(F.col("root").alias("dir"), zero.alias("n"), zero.alias("bytes")),
    )
    entries = latest.select("root", F.explode(F.when(F.col("is_file"), as_file).otherwise(as_dir)).alias("e"))
    return entries.groupBy("root", F.col("e.dir").alias("dir")).agg(
        F.sum("e.n").alias("n_files"), F.sum("e.bytes").alias("total_len")
    )


def usage_by_owner(listing: DataFrame) -> DataFrame:
    """Files, bytes and roots per owner over each root's latest listing; NULL owner is a group."""
    files = latest_listing(listing).where(F.col("is_file"))
    return files.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("len").cast("bigint").alias("total_len"),
        F.countDistinct("root").alias("n_roots"),
    )


def changes(listing: DataFrame) -> DataFrame:
    """Files added, removed or modified between consecutive snapshots of each root.

    The small snapshot table gives every snapshot its predecessor and
    successor.  One pass over the file rows then emits each row twice at
    most: as the "after" side of its own snapshot (when it has a
    predecessor) and as the "before" side of the successor.  Grouping by
    (later snapshot, path) puts both sides of every comparison together, so
    the listing is neither scanned twice nor joined with itself, and
    repeated rows collapse in the same step.
    """
    files = listing.where(F.col("is_file")).select("snapshot_id", "path", "len", "modification_time")
    order = Window.partitionBy("root").orderBy("taken_at", "snapshot_id")
    succ = snapshots(listing).select(
        "root", "snapshot_id", "taken_at",
        F.lag("snapshot_id").over(order).alias("prev_id"),
        F.lead("snapshot_id").over(order).alias("next_id"),
        F.lead("taken_at").over(order).alias("next_taken_at"),
    )
    row = join_bounded(files, succ, on="snapshot_id")

    def side(after: bool, sid, taken):
        return F.struct(sid.alias("snapshot_id"), taken.alias("taken_at"), F.lit(after).alias("after"))

    sides = F.filter(
        F.array(
            F.when(F.col("prev_id").isNotNull(), side(True, F.col("snapshot_id"), F.col("taken_at"))),
            F.when(F.col("next_id").isNotNull(), side(False, F.col("next_id"), F.col("next_taken_at"))),
        ),
        lambda x: x.isNotNull(),
    )
    both = row.select("root", "path", "len", "modification_time", F.explode(sides).alias("s")).select(
        "root", "s.snapshot_id", "s.taken_at", "path", "s.after", "len", "modification_time"
    )
    grouped = both.groupBy("root", "snapshot_id", "taken_at", "path").agg(
        F.max(F.when(F.col("after"), F.lit(True))).alias("in_after"),
        F.max(F.when(~F.col("after"), F.lit(True))).alias("in_before"),
        F.max(F.when(F.col("after"), F.col("len"))).alias("len_after"),
        F.max(F.when(~F.col("after"), F.col("len"))).alias("len_before"),
        F.max(F.when(F.col("after"), F.col("modification_time"))).alias("mtime_after"),
        F.max(F.when(~F.col("after"), F.col("modification_time"))).alias("mtime_before"),
    )
    change = (
        F.when(F.col("in_before").isNull(), "added")
        .when(F.col("in_after").isNull(), "removed")
        .when(
            ~F.col("len_after").eqNullSafe(F.col("len_before"))
            | ~F.col("mtime_after").eqNullSafe(F.col("mtime_before")),
            "modified",
        )
    )
    return grouped.select(
        "root", "snapshot_id", "taken_at", "path", change.alias("change"), F.col("len_after").alias("len")
    ).where(F.col("change").isNotNull())


# Items that a size summary keeps on each level: ranks are right to about 0.1 %, in some 100 KB at most.
SUMMARY_ITEMS = 4000


def size_summaries(listing: DataFrame) -> DataFrame:
    """A mergeable summary of each snapshot's file sizes: (snapshot_id, root, taken_at, n_files, sizes)."""
    size = F.when(F.col("is_file"), F.col("len"))
    return distinct_rows(listing).groupBy("snapshot_id", "root", "taken_at").agg(
        F.count(size).alias("n_files"), F.kll_sketch_agg_bigint(size, SUMMARY_ITEMS).alias("sizes")
    )


def size_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles of each summary, and of all roots' latest ones together: (snapshot_id, n_files, p50, p90, p99).

    The combined row has a null ``snapshot_id``.  Every percentile is the size of
    a file.  Snapshots without files are left out.
    """
    latest = summaries.groupBy("root").agg(F.max("taken_at").alias("taken_at"))
    filled = summaries.where("n_files > 0")
    together = join_bounded(filled, latest, ["root", "taken_at"]).agg(
        F.sum("n_files").alias("n_files"), F.kll_merge_agg_bigint("sizes", SUMMARY_ITEMS).alias("sizes")
    )
    rows = filled.select("snapshot_id", "n_files", "sizes").unionByName(together.where("n_files > 0"), allowMissingColumns=True)
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return rows.select(
        "snapshot_id", "n_files", *(F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).alias(name) for name, q in shares.items())
    )
