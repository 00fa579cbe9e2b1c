"""Gzip helpers that run inside Spark tasks.

Spark has no SQL function that inflates gzip bytes, so these are Arrow-batched
pandas UDFs.  They only ever see rows whose path ends in ``.gz``; callers split
those rows off first so plain files never cross into Python.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

# Inflate in slices so a member that expands hugely never sits in memory whole
# when only validity is asked for.
_SLICE = 1 << 20


def inflate_members(data: bytes) -> bytes | None:
    """Bytes of all gzip members in ``data``; None unless every member is complete.

    Empty input holds no member and inflates to empty bytes.  A member cut
    short, a bad header, a CRC or length mismatch, or trailing bytes that do
    not start another member all make the data incomplete.
    """
    out = []
    rest = bytes(data)
    try:
        while rest:
            d = zlib.decompressobj(wbits=31)
            out.append(d.decompress(rest))
            if not d.eof:
                return None
            out.append(d.flush())
            rest = d.unused_data
    except zlib.error:
        return None
    return b"".join(out)


def members_complete(data: bytes) -> bool:
    """True when ``data`` is zero or more complete gzip members, checked in slices."""
    rest = bytes(data)
    try:
        while rest:
            d = zlib.decompressobj(wbits=31)
            pos = 0
            while not d.eof and pos < len(rest):
                buf = rest[pos:pos + _SLICE]
                pos += len(buf)
                while buf and not d.eof:
                    d.decompress(buf, _SLICE)
                    buf = d.unconsumed_tail
            if not d.eof:
                return False
            rest = d.unused_data + rest[pos:]
    except zlib.error:
        return False
    return True


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Inflated bytes of a gzip BINARY column; NULL when the data is not complete gzip."""
    return content.map(lambda b: None if b is None else inflate_members(b))


# Spark copies a deterministic function into every filter on its result, which
# would inflate each file twice.
gunzip = gunzip.asNondeterministic()


@F.pandas_udf(BooleanType())
def is_complete_gzip(content: pd.Series) -> pd.Series:
    """TRUE when a BINARY column holds only complete gzip members; NULL for NULL."""
    return content.map(lambda b: None if b is None else members_complete(b))
