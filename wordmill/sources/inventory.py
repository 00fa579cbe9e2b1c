"""Listing file trees as tables.

Two listings exist:

* the default listing uses Spark's own file listing (the ``binaryFile``
  source without its ``content`` column, so no file is opened).  Like every
  Spark file scan it skips hidden names (``_`` or ``.`` first) at any level
  and empty files;
* the complete listing walks the tree one directory level per round on the
  executors and finds every file, hidden and empty ones included, with owner,
  group and permission where the storage keeps them (POSIX mounts).

Both give one row per file: path, name, len, is_file and modification_time.
"""

from __future__ import annotations

import os
import stat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.paths import file_name, has_hidden_segment, strip_scheme_text
from wordmill.sinks.fs import qualify, to_uri
from wordmill.storage import checkpoint_root

ENTRY_SCHEMA = (
    "path string, is_dir boolean, len bigint, modification_time timestamp, "
    "owner string, group_name string, permission string"
)
INVENTORY_COLUMNS = ["path", "name", "len", "is_file", "owner", "group_name", "permission", "modification_time"]


def _relative(path, base: str | None):
    if base is None:
        return path
    return F.when(path.startswith(base + "/"), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


def default_inventory(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Visible, non-empty files below ``root`` (or ``root`` itself when it is a file).

    ``path`` is the plain location text (spaces, ``+`` and accents as stored),
    relative to ``relative_to`` when given.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    top = strip_scheme_text(qualify(spark, root)).rstrip("/")
    plain = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    rel = F.substring(plain, len(top) + 2, 1 << 30)
    visible = (plain == F.lit(top)) | (plain.startswith(top + "/") & ~has_hidden_segment(rel))
    files = listed.where(visible & (F.col("length") > 0))
    base = strip_scheme_text(qualify(spark, relative_to)).rstrip("/") if relative_to else None
    path = _relative(plain, base)
    return files.select(
        path.alias("path"),
        file_name(plain).alias("name"),
        F.col("length").cast("bigint").alias("len"),
        F.lit(True).alias("is_file"),
        F.col("modificationTime").alias("modification_time"),
    )


# Entries handed back to Spark at a time, so a huge directory never sits in memory whole.
_CHUNK = 50_000
_ENTRY_COLUMNS = ["path", "is_dir", "len", "modification_time", "owner", "group_name", "permission"]


def _entries(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_ENTRY_COLUMNS)


def _arrow_lister(uri: str, top: str):
    """A function that lists directories through ``pyarrow.fs``, below the root ``top`` (``uri`` when escaped).

    Works for any file system pyarrow reaches (local, HDFS, object stores);
    owner, group and permission are not exposed there and stay NULL.
    """

    def list_children(batches):
        from pyarrow import fs as pafs

        # The root alone is read as a URI; names below it are plain text and may hold spaces or ``%``.
        filesystem, base = pafs.FileSystem.from_uri(uri)
        out = []
        for pdf in batches:
            for d in pdf["path"]:
                for info in filesystem.get_file_info(pafs.FileSelector(base.rstrip("/") + d[len(top):])):
                    is_dir = info.type == pafs.FileType.Directory
                    ns = info.mtime_ns
                    mtime = None if ns is None else pd.Timestamp(ns // 1000, unit="us", tz="UTC")
                    out.append((f"{d}/{info.base_name}", is_dir, 0 if is_dir else info.size, mtime, None, None, None))
                    if len(out) >= _CHUNK:
                        yield _entries(out)
                        out = []
        yield _entries(out)

    return list_children


def _list_children(batches):
    """Entries directly inside each directory of the batch (runs on executors)."""
    import grp
    import pwd

    def owner_of(uid):
        try:
            return pwd.getpwuid(uid).pw_name
        except KeyError:
            return str(uid)

    def group_of(gid):
        try:
            return grp.getgrgid(gid).gr_name
        except KeyError:
            return str(gid)

    out = []
    for pdf in batches:
        for d in pdf["path"]:
            with os.scandir(d) as it:
                for e in it:
                    st = e.stat(follow_symlinks=False)
                    is_dir = stat.S_ISDIR(st.st_mode)
                    out.append((
                        os.path.join(d, e.name), is_dir, 0 if is_dir else st.st_size,
                        pd.Timestamp(st.st_mtime_ns // 1000, unit="us", tz="UTC"),
                        owner_of(st.st_uid), group_of(st.st_gid), stat.filemode(st.st_mode)[1:],
                    ))
                    if len(out) >= _CHUNK:
                        yield _entries(out)
                        out = []
    yield _entries(out)


def complete_inventory(
    spark: SparkSession, root: str, relative_to: str | None = None, posix: bool | None = None
) -> DataFrame:
    """Every file below ``root``, hidden and empty ones included, walking one level per round.

    Each round lists the current directories in parallel (``mapInPandas``)
    and keeps the subdirectories it finds for the next round, until none are
    left.  Each round's result is checkpointed to the session's checkpoint
    directory, so the lineage stays one round deep and a lost executor only
    repeats the current round.  On a POSIX mount that every executor sees
    (``file:`` paths, the default there) ownership and permissions come from
    ``os.stat``; elsewhere the walk goes through ``pyarrow.fs`` and leaves
    them NULL.
    """
    qualified = qualify(spark, root).rstrip("/")
    if posix is None:
        posix = qualified.startswith("file:")
    top = strip_scheme_text(qualified) if posix else qualified
    lister = _list_children if posix else _arrow_lister(to_uri(spark, root), top)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    slots = sc.defaultParallelism
    frontier = spark.createDataFrame([(top,)], "path string")
    found = []
    if posix and os.path.isfile(top):
        st = os.stat(top)
        found.append(spark.createDataFrame(
            [(top, False, st.st_size, pd.Timestamp(st.st_mtime_ns // 1000, unit="us", tz="UTC").to_pydatetime(), None, None, None)],
            ENTRY_SCHEMA,
        ))
        frontier = frontier.limit(0)
    elif not posix:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        if status.isFile():
            changed = pd.Timestamp(status.getModificationTime(), unit="ms", tz="UTC").to_pydatetime()
            found.append(spark.createDataFrame([(top, False, status.getLen(), changed, None, None, None)], ENTRY_SCHEMA))
            frontier = frontier.limit(0)
    while True:
        entries = frontier.repartition(slots, "path").mapInPandas(lister, ENTRY_SCHEMA).checkpoint()
        found.append(entries.where(~F.col("is_dir")))
        frontier = entries.where(F.col("is_dir")).select("path")
        if frontier.isEmpty():
            break
    files = found[0]
    for part in found[1:]:
        files = files.unionByName(part)
    base = qualify(spark, relative_to).rstrip("/") if relative_to else None
    if base is not None and posix:
        base = strip_scheme_text(base)
    return files.select(
        _relative(F.col("path"), base).alias("path"),
        file_name(F.col("path")).alias("name"),
        "len",
        F.lit(True).alias("is_file"),
        "owner",
        "group_name",
        "permission",
        "modification_time",
    )


def missed_by_default(complete: DataFrame, default: DataFrame, base_depth_root: str = "") -> DataFrame:
    """Files the complete listing finds and the default one does not, with the reason.

    ``reason`` is ``hidden`` when the file's name or a directory between the
    listing root and the file starts with ``_`` or ``.``, otherwise ``empty``.
    Both listings must use the same ``path`` form; ``base_depth_root`` is the
    listing root in that form.
    """
    missing = complete.join(default.select("path"), on="path", how="left_anti")
    rel = F.substring(F.col("path"), len(base_depth_root.rstrip("/")) + 2, 1 << 30)
    reason = F.when(has_hidden_segment(rel), "hidden").otherwise("empty")
    return missing.select("path", reason.alias("reason"), "len")


def file_inventory(spark: SparkSession, root: str, complete: bool = False, relative_to: str | None = None) -> DataFrame:
    """Files below ``root`` as a table: the default listing, or the complete walk when asked."""
    if complete:
        return complete_inventory(spark, root, relative_to=relative_to)
    return default_inventory(spark, root, relative_to=relative_to)
