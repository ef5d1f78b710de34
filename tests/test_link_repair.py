"""Each repair of a broken link, their order, and ranks over the repaired graph."""

from __future__ import annotations

import pytest

from linkrank.operators import pages as P
from linkrank.operators.graph import LinkGraph
from linkrank.operators.rank import pagerank
from linkrank.operators.repair import repaired_graph
from tests.fixtures import dump_frame


@pytest.fixture(scope="module")
def repaired(spark):
    lines = ["A", "b", "Cat", "cat", "C#", "Éa", " pad", "x|y"]
    links = "[[A|label]] [[A#part]] [[ A ]] [[a]] [[B]] [[cat]] [[Cat|x]] [[CAT]] [[C#]] [[C#|x]] [[éa]] [[ pad]] [[pad]] [[x|y]] [[X|y]] [[|A]] [[]] [[A| b#c]]"
    pages = [f"<title>{title}</title>" for title in lines] + [f"<title>Links</title>{links} [[A]] [[A|label]]"]
    graph = LinkGraph.from_pages(P.page_lines(dump_frame(spark, pages)))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return repaired_graph(graph.materialized())


def test_every_repair_finds_its_page(repaired):
    graph, received = repaired
    edges = {r["dst"]: r["links"] for r in graph.edges.where("src = 'Links'").collect()}
    # A: label twice, section, spaces, lower case, label with spaces, and one exact link
    assert edges == {"A": 7, "b": 1, "cat": 1, "Cat": 1, "C#": 1, " pad": 1, "x|y": 1}
    assert {r["title"]: r["repaired"] for r in received.collect()} == {"A": 6, "b": 1, "Cat": 1}


def test_ranks_follow_the_repaired_links(repaired):
    ranks = {r["title"]: r["rank"] for r in pagerank(repaired[0]).collect()}
    shared = 0.15 + 0.85 * 8 / 9
    assert ranks["A"] == pytest.approx(shared + 0.85 * 7 / 13) and ranks["Éa"] == pytest.approx(shared)
    assert sum(ranks.values()) == pytest.approx(9)
