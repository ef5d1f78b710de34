"""Clicks from a start page, and graph lines whose links leave out titles the files cannot hold."""

import os

from linkrank.plans import graph_jobs
from tests.fixtures import dump_frame


def page(title, *links):
    return f"<page><title>{title}</title><text>{' '.join(f'[[{t}]]' for t in links)}</text></page>"


def saved_dump(spark, scratch, lines):
    dump_frame(spark, lines).write.parquet(os.path.join(scratch, "dump_lines.parquet"))
    return scratch


def test_clicks_follow_the_shortest_way(spark, scratch):
    chain = [page(f"n{i}", f"n{i + 1}") for i in range(6)]
    lines = [page("A", "B", "B", "A", "n0"), page("B", "C", "n3"), page("C", "A"), page("n6"), page("far", "A"), *chain, chain[0]]
    folder = saved_dump(spark, scratch, lines)
    found = {r.title: r.clicks for r in graph_jobs.click_depth(spark, folder, "A").collect()}
    assert found == {"A": 0, "B": 1, "n0": 1, "C": 2, "n1": 2, "n3": 2, "n2": 3, "n4": 3, "n5": 4, "n6": 5, "far": None}
    assert {r.clicks for r in graph_jobs.click_depth(spark, folder, "absent").collect()} == {None}


def test_graph_lines_leave_out_links_to_rejected_titles(spark, scratch):
    folder = saved_dump(spark, scratch, [page("A", "B", "x|y", "B"), page("B", "x|y"), page("x|y", "A"), page("[]", "A")])
    lines = {r.title: r.line for r in graph_jobs.graph_text_lines(spark, folder, os.path.join(scratch, "out")).collect()}
    assert lines == {"A": "A\t1.0]]|B|B", "B": "B\t1.0]]|[]"}
    assert {r.title for r in spark.read.parquet(os.path.join(scratch, "out", "rejected")).collect()} == {"x|y", "[]"}
