"""Text dumps keep their line numbers however they are divided for reading, and feed the other jobs; ranks by month."""

from __future__ import annotations

import datetime
import os

import pytest

from linkrank.plans import rank_jobs
from tests.fixtures import dump_frame


def test_months_rank_the_latest_lines_so_far(spark, scratch):
    day = lambda month, day: datetime.datetime(2026, month, day)
    lines = ["A</title>[[B]]", "A</title>[[C]]", "B</title>", "C</title>[[A]]", "B</title>[[A]]", "A</title>[[A]]"]
    times = [day(1, 5), day(1, 31), None, day(3, 1), day(3, 2), day(1, 31)]
    dump_frame(spark, ["<title>" + line for line in lines], fetched=times).write.parquet(f"{scratch}/all/dump_lines.parquet")
    found = {}
    for r in rank_jobs.rank_by_month(spark, f"{scratch}/all", 3).collect():
        found.setdefault(r["month"].month, {})[r["title"]] = r["rank"]
    assert found.keys() == {1, 3}
    for month, latest in ((1, [5, 2]), (3, [5, 3, 4])):  # the line numbers of each snapshot
        dump_frame(spark, ["<title>" + lines[n] for n in latest]).write.parquet(f"{scratch}/{month}/dump_lines.parquet")
        expected = {r["title"]: r["rank"] for r in rank_jobs.pagerank(spark, f"{scratch}/{month}", 3).collect()}
        assert found[month] == pytest.approx(expected)
