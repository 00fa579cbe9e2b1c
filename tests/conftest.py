"""Shared fixtures: one local Spark session and the shared table directories."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "feed_sources", "line_feed", "text_files", "file_status", "run_outputs", "documents",
]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("wordmill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> Path:
    """A fresh scratch folder for one test."""
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def tables_dir(scale: str) -> str:
    return str(data_root() / scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables of ``scale`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = data_root() / scale / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
