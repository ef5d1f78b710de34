"""Laws of the ranking and table jobs."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import pages as P
from linkrank.operators.graph import LinkGraph
from linkrank.operators.rank import pagerank
from linkrank.plans import rank_jobs, table_jobs
from linkrank.sources import tables


@pytest.fixture(scope="module")
def dump_graph(spark, small_dir):
    return LinkGraph.from_pages(P.page_lines(tables.dump_lines(spark, small_dir)))


def test_ranks_sum_to_page_count_and_stay_above_floor(dump_graph):
    ranks = pagerank(dump_graph, 5).collect()
    assert sum(r.rank for r in ranks) == pytest.approx(len(ranks))
    assert min(r.rank for r in ranks) >= 0.15 - 1e-12


def test_a_then_b_iterations_equal_a_plus_b(dump_graph):
    first = pagerank(dump_graph, 2)
    resumed = {r.title: r.rank for r in pagerank(dump_graph, 3, initial=first).collect()}
    straight = {r.title: r.rank for r in pagerank(dump_graph, 5).collect()}
    assert resumed.keys() == straight.keys()
    for title, rank in straight.items():
        assert resumed[title] == pytest.approx(rank, rel=1e-12)


def test_partition_count_does_not_matter(spark, dump_graph):
    base = {r.title: r.rank for r in pagerank(dump_graph, 3).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = {r.title: r.rank for r in pagerank(dump_graph, 3).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    for title, rank in base.items():
        assert other[title] == pytest.approx(rank, rel=1e-12)


def test_restartable_pagerank_resumes(spark, small_dir, scratch):
    state = f"{scratch}/state"
    rank_jobs.restartable_pagerank(spark, small_dir, 2, state_dir=state).collect()
    resumed = {r.title: (r.rank, r.completed) for r in rank_jobs.restartable_pagerank(spark, small_dir, 4, state_dir=state).collect()}
    straight = {r.title: r.rank for r in rank_jobs.pagerank(spark, small_dir, 4).collect()}
    assert {c for _, c in resumed.values()} == {4}
    for title, rank in straight.items():
        assert resumed[title][0] == pytest.approx(rank, rel=1e-12)


def test_rank_text_lines_parse_back(spark, small_dir, scratch):
    lines = rank_jobs.rank_text_lines(spark, small_dir, 1, out_dir=f"{scratch}/lines")
    ranks = {r.title: r.rank for r in rank_jobs.pagerank(spark, small_dir).collect()}
    for r in lines.collect():
        title, text = r.line.split("\t")
        assert title == r.title and float(text) == ranks[title]
    written = spark.read.text(f"{scratch}/lines").count()
    assert written == lines.count()


def test_rank_pages_rejects_zero_iterations(spark, small_dir):
    with pytest.raises(ValueError):
        rank_jobs.rank_pages(spark, small_dir, 0)


def test_upsert_is_idempotent(spark, small_dir, scratch):
    first = table_jobs.table_upsert(spark, small_dir, f"{scratch}/t1").orderBy("title").collect()
    second = table_jobs.table_upsert(spark, small_dir, f"{scratch}/t1").orderBy("title").collect()
    assert first == second


def test_salted_sources_give_the_same_ranks(dump_graph):
    from linkrank.operators.rank import prepare

    plain = {r.title: r.rank for r in pagerank(dump_graph, 3).collect()}
    salted_graph = prepare(dump_graph, hot_fanout=1)
    assert salted_graph.vertices.where(F.col("salts") > 1).count() > 0
    salted = {r.title: r.rank for r in pagerank(salted_graph, 3).collect()}
    for title, rank in plain.items():
        assert salted[title] == pytest.approx(rank, rel=1e-12)


def test_iteration_moves_no_edges(dump_graph):
    from linkrank.operators.rank import prepare, seed_state, step

    prepared = prepare(dump_graph)
    out = step(prepared, seed_state(prepared).checkpoint(eager=True))
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    exchanges = [line.strip() for line in final.splitlines() if "Exchange hashpartitioning" in line]
    # The cached edges and vertices are read in place: the only shuffles on
    # their keys are the explicit repartitions (the senders, and the cached
    # frames' own), never one Spark adds to move them again.
    assert not [e for e in exchanges if ("(src" in e or "(title" in e) and "ENSURE_REQUIREMENTS" in e]
    assert "InMemoryTableScan" in final
    prepared.release()


def test_late_change_logs_merge_by_time(spark, scratch):
    import datetime

    schema = "change_id long, batch_id long, changed_at timestamp, target string, op string, row_key string, value string"
    t = datetime.datetime(2026, 2, 1)
    hour = datetime.timedelta(hours=1)
    newer = [(10, 1, t, "ranks", "put", "A", "2.0"), (11, 1, t, "index", "delete", "the", None)]
    older = [(1, 0, t - hour, "ranks", "put", "A", "1.0"), (2, 0, t - hour, "index", "put", "the", "X##")]
    tables_dir = f"{scratch}/tables"
    for i, rows in enumerate([newer, older]):
        folder = f"{scratch}/log{i}"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/table_changes.parquet")
        result = {(r.target, r.row_key): r.value for r in table_jobs.apply_table_changes(spark, folder, tables_dir).collect()}
        assert result == {("ranks", "A"): "2.0"}


def test_sort_by_rank_positions_follow_the_order(spark, small_dir):
    rows = rank_jobs.sort_by_rank(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (-r.rank, r.title.encode("utf-8")))
    assert [r.title for r in rows] == [r.title for r in expected]


def test_rank_pages_writes_lines_in_position_order(spark, small_dir, scratch):
    ranked = rank_jobs.rank_pages(spark, small_dir, 2, out_dir=f"{scratch}/ranks").orderBy("position").collect()
    ranks = [r.rank for r in ranked]
    assert all(a >= b - 1e-9 * max(abs(a), abs(b)) for a, b in zip(ranks, ranks[1:]))
    import glob

    written = []
    for part in sorted(glob.glob(f"{scratch}/ranks/part-*")):
        with open(part, encoding="utf-8") as lines:
            written += [line.rstrip("\n").split("\t")[0] for line in lines]
    assert written == [r.title for r in ranked if "\t" not in r.title and "\n" not in r.title and "\r" not in r.title]


def _power_iteration(nodes, links, iterations, d=0.85):
    """PageRank by the recurrence, in plain Python, for checking."""
    node_set = set(nodes)
    edges = [(s, t) for s, t in links if s in node_set and t in node_set]
    out = {n: 0 for n in nodes}
    for s, _ in edges:
        out[s] += 1
    rank = {n: 1.0 for n in nodes}
    for _ in range(iterations):
        mass = sum(rank[n] for n in nodes if out[n] == 0)
        incoming = {n: 0.0 for n in nodes}
        for s, t in edges:
            incoming[t] += rank[s] / out[s]
        rank = {n: (1 - d) + d * incoming[n] + d * mass / len(nodes) for n in nodes}
    return rank


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_power_iteration(spark, seed):
    import random

    from linkrank.operators.rank import prepare

    rng = random.Random(seed)
    nodes = [f"P{i}" for i in range(25)]
    # Made-up links: repeats, self-links and targets that are not pages.
    links = [(rng.choice(nodes[:18]), rng.choice(nodes + ["Missing", "p1"])) for _ in range(90)]
    node_frame = spark.createDataFrame([(n,) for n in nodes], "title string")
    link_frame = spark.createDataFrame(links, "src string, dst string")
    graph = LinkGraph.from_links(node_frame, link_frame)
    expected = _power_iteration(nodes, links, 4)
    for prepared in (graph, prepare(graph, hot_fanout=2)):
        got = {r.title: r.rank for r in pagerank(prepared, 4).collect()}
        assert got.keys() == expected.keys()
        for title, rank in expected.items():
            assert got[title] == pytest.approx(rank, rel=1e-12)
