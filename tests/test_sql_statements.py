"""Table-backed queries compared with the DuckDB SQL that states their results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import duck, rows, tables_dir
from wordmill.plans import documents, feed, results


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 12)
    return v


def normalized(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    d = tables_dir(scale)
    got = dict(rows(feed.approx_top_words(spark, d)))
    con = duck(scale)
    exact = dict(con.execute(f"""
        WITH m AS (SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY attempt) = 1),
        lines AS (SELECT unnest(regexp_split_to_array(regexp_replace(line, '(\\r\\n|\\r|\\n)\\z', ''), '\\r\\n|\\r|\\n')) AS line
                  FROM m WHERE line <> ''),
        w AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
        SELECT word, count(*) FROM w GROUP BY word""").fetchall())
    n = sum(exact.values())
    for w, f in exact.items():
        if f >= feed.HEAVY_SHARE * n:
            assert w in got
    for w, est in got.items():
        assert exact.get(w, 0) >= feed.LIGHT_SHARE * n
        assert abs(est - exact[w]) <= feed.ERROR_SHARE * n
    assert got
