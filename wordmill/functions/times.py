"""Timestamps rendered or parsed in UTC, whatever the session time zone is.

Spark renders and parses TIMESTAMP values in ``spark.sql.session.timeZone``.
These helpers pin UTC explicitly so reports, dates and run stamps do not depend
on the caller's session settings.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Run directories are named by their UTC start second, two-digit year first.
RUN_STAMP_FORMAT = "yyMMddHHmmss"
RUN_STAMP_STRFTIME = "%y%m%d%H%M%S"
# Modification times in file reports.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_wall(ts: Column, spark: SparkSession) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of a TIMESTAMP."""
    # Counted from the epoch, as a local time is ambiguous in the hour that clocks repeat.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def format_utc(ts: Column, fmt: str, spark: SparkSession) -> Column:
    """Format a TIMESTAMP as UTC text."""
    return F.date_format(utc_wall(ts, spark), fmt)


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """DATE of a TIMESTAMP in UTC."""
    return F.to_date(utc_wall(ts, spark))


def parse_utc(text: Column, fmt: str, spark: SparkSession) -> Column:
    """TIMESTAMP from text that states a UTC time; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))


def run_stamp(now: datetime | None = None) -> str:
    """Run id for a run starting now: the UTC second as ``yyMMddHHmmss``."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime(RUN_STAMP_STRFTIME)
