"""Rising words and the task report of log files, compared with SQL and plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from tests.conftest import duck, tables_dir
from wordmill.plans import feed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_words(spark, scale):
    wanted = {r[:2]: r[2:] for r in duck(scale).execute(feed.TRENDING_WORDS_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in feed.trending_words(spark, tables_dir(scale)).collect()}
    assert found.keys() == wanted.keys() and len(found) > 1000
    for key, (cnt, before, growth) in wanted.items():
        assert found[key] == (cnt, before, growth if growth is None else pytest.approx(growth))


def report(lines: list[str]) -> dict:
    """(n_tasks, n_errors, avg_ms, p95_ms) by day and worker."""
    tasks = defaultdict(list)
    for line in set(lines):
        m = re.fullmatch(r"([0-9 :-]{19}) ([A-Z]+) worker-([0-9]{1,18}) task [0-9]{1,18} finished in ([0-9]{1,18}) ms id=[0-9a-f]+", line)
        try:
            day = m and datetime.strptime(m[1], "%Y-%m-%d %H:%M:%S").date()
        except ValueError:
            continue
        if m:
            tasks[day, int(m[3])].append((int(m[4]), m[2] == "ERROR"))
    found = {}
    for key, own in tasks.items():
        times = sorted(t for t, _ in own)
        found[key] = (len(own), sum(e for _, e in own), pytest.approx(sum(times) / len(own)), times[-(-95 * len(own) // 100) - 1])
    return found
