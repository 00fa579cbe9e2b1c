"""File-size percentiles are within 1 % of the right rank, also after merging."""

from __future__ import annotations

import pytest

from wordmill.plans import listings

from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_percentiles_are_near_the_right_rank(spark, scale):
    con = duck(scale)
    con.execute("CREATE VIEW files AS SELECT DISTINCT snapshot_id, root, taken_at, path, len, is_file FROM file_status")
    sizes = dict(con.execute("SELECT snapshot_id, list(len) FROM files WHERE is_file GROUP BY 1").fetchall())
    sizes[None] = con.execute(
        "SELECT list(len) FROM files WHERE is_file AND (root, taken_at) IN (SELECT (root, max(taken_at)) FROM files GROUP BY root)"
    ).fetchone()[0]
    found = listings.file_size_percentiles(spark, tables_dir(scale)).collect()
    assert {r["snapshot_id"]: r["n_files"] for r in found} == {k: len(v) for k, v in sizes.items()}
    for r in found:
        own = sizes[r["snapshot_id"]]
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[name] in own
            assert sum(x < r[name] for x in own) <= (share + 0.01) * len(own)
            assert sum(x <= r[name] for x in own) >= (share - 0.01) * len(own)
