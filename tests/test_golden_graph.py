import pytest

from linkrank.operators import pages as P
from linkrank.operators.graph import LinkGraph, extract_links
from linkrank.operators.rank import pagerank, pagerank_history, prepare
from tests.fixtures import GOLDEN_LINES, GOLDEN_RANKS, dump_frame


@pytest.fixture(scope="module")
def golden_graph(spark):
    return LinkGraph.from_pages(P.page_lines(dump_frame(spark, GOLDEN_LINES)))


def test_edges(golden_graph):
    edges = {(r.src, r.dst): r.links for r in golden_graph.edges.collect()}
    assert edges == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1, ("C", "A"): 1, ("C", "C"): 1, ("C", "D"): 1}


def test_links_are_all_occurrences(spark):
    links = extract_links(P.page_lines(dump_frame(spark, GOLDEN_LINES))).collect()
    assert len(links) == 9
    assert [r.dst for r in links if r.src == "E"] == ["A|alias"]


def test_degrees(golden_graph):
    out = {r.title: r.out_degree for r in golden_graph.out_degree().collect()}
    assert out == {"A": 3, "B": 1, "C": 3, "D": 0, "E": 0}
    dangling = sorted(r.title for r in golden_graph.dangling_pages().collect())
    assert dangling == ["D", "E"]
    orphans = {r.title: r.out_degree for r in golden_graph.orphan_pages().collect()}
    assert orphans == {"E": 0}


@pytest.mark.parametrize("iterations", [1, 2, 3, 10])
def test_golden_ranks(golden_graph, iterations):
    ranks = {r.title: r.rank for r in pagerank(golden_graph, iterations).collect()}
    for title, expected in GOLDEN_RANKS[iterations].items():
        assert ranks[title] == pytest.approx(expected, abs=1e-8)
    assert sum(ranks.values()) == pytest.approx(5.0)


def test_history_matches_runs(golden_graph):
    prepared = prepare(golden_graph)
    rows = pagerank_history(prepared, 3).collect()
    for r in rows:
        assert r.rank == pytest.approx(GOLDEN_RANKS[r.iteration][r.title], abs=1e-8)
    assert len(rows) == 15


def test_iterations_below_one_rejected(golden_graph):
    with pytest.raises(ValueError):
        pagerank(golden_graph, 0)
