"""Jobs chained through nothing but the files and tables they write."""

import pytest

from linkrank import __main__ as command
from linkrank.operators import keyed as K
from linkrank.operators import terms
from linkrank.plans import graph_jobs, rank_jobs, search_jobs, table_jobs
from tests.fixtures import GOLDEN_LINES, GOLDEN_RANKS, dump_frame

REQUESTS = [(1, "apple", 2), (2, "cherry", None), (3, "nothing", 5), (4, None, 5), (5, "apple", 0)]


@pytest.fixture
def golden_dir(spark, scratch):
    dump_frame(spark, GOLDEN_LINES).write.parquet(f"{scratch}/dump_lines.parquet")
    requests = spark.createDataFrame(REQUESTS, "request_id long, query string, k int")
    requests.write.parquet(f"{scratch}/search_requests.parquet")
    return scratch


def test_dump_to_rank_table_through_text_files(spark, golden_dir):
    edges, graph, ranked, table = (f"{golden_dir}/out/{name}" for name in ("edges", "graph", "ranked", "table"))
    graph_jobs.build_link_graph(spark, golden_dir, out_dir=edges)
    graph_jobs.build_adjacency_graph(spark, golden_dir, out_dir=graph, text_dir=edges)
    rank_jobs.resume_ranking(spark, golden_dir, 2, out_dir=ranked, text_dir=graph)
    ranks = table_jobs.load_rank_table(spark, golden_dir, table, text_dir=f"{ranked}/ranks")
    assert {r.title: r.rank for r in ranks.collect()} == pytest.approx(GOLDEN_RANKS[2], abs=1e-8)
    direct = rank_jobs.rank_saved_edges(spark, golden_dir, 3, text_dir=edges)
    assert {r.title: r.rank for r in direct.collect()} == pytest.approx(GOLDEN_RANKS[3], abs=1e-8)


def test_command_line_rejects_parameters_the_job_lacks(capsys):
    with pytest.raises(SystemExit):
        command.main(["pagerank", "/in", "/out", "--state-dir", "/state"])
    assert "pagerank has no parameter state_dir" in capsys.readouterr().err


def test_first_iteration_by_hand(spark, golden_dir):
    sent = {(r.src, r.dst): (r.edges, r.contribution) for r in rank_jobs.rank_contributions(spark, golden_dir).collect()}
    third = pytest.approx(0.85 / 3)
    assert sent == {
        ("A", "B"): (2, pytest.approx(0.85 * 2 / 3)), ("A", "C"): (1, third), ("B", "C"): (1, pytest.approx(0.85)),
        ("C", "A"): (1, third), ("C", "C"): (1, third), ("C", "D"): (1, third),
    }


def test_adjacency_and_misses_by_hand(spark, golden_dir):
    lists = {r.title: r.links for r in graph_jobs.adjacency_lists(spark, golden_dir).collect()}
    assert lists == {"A": ["B", "B", "C"], "B": ["C"], "C": ["A", "C", "D"], "D": [], "E": []}
    depth = {r.request_id: (r.matches, r.returned) for r in search_jobs.search_hit_depth(spark, golden_dir).collect()}
    assert depth[1] == (3, 2) and depth[2] == (2, 2)
    assert ("nothing", 1) in {(r["query"], r.requests) for r in search_jobs.search_misses(spark, golden_dir).collect()}


def test_stored_cells_by_hand(spark):
    lines = "line_id long, run_dir string, value string"
    ranks = K.rank_table_rows(spark.createDataFrame([(1, "r", "A\t1.0"), (2, "r", "A\t2.50"), (3, "r", "B")], lines))
    index = K.index_table_rows(spark.createDataFrame([(1, "r", "the\tA##B##")], lines))
    assert {tuple(r) for r in K.scan_cells(ranks, index).collect()} == {("ranks", "A", "pr:pagerank", "2.50"), ("index", "the", "iv:title", "A##B##")}
