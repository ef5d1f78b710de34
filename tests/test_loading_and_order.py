"""Known answers for loading, ordering and edge cases of whole jobs."""

import pytest
from linkrank.functions.ordering import rank_desc_title_asc, rank_sort_key
from linkrank.operators import search as Q
from linkrank.plans import graph_jobs, rank_jobs, search_jobs, table_jobs
from linkrank.streaming import jobs as S


def lines(spark, folder, name, values):
    rows = [(i, "run_x", "part-0", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "line_id long, run_dir string, part_file string, line_no long, value string").write.parquet(f"{folder}/{name}.parquet")


def dump(spark, folder, pages, parts=1):
    rows = [(i, "dump", i, None, f"<page><title>{t}</title><text>{b}</text></page>") for i, (t, b) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "line_id long, dump_file string, line_no long, fetched_at timestamp, value string")
    frame.repartition(parts).write.parquet(f"{folder}/dump_lines.parquet")


def test_nearly_equal_ranks_around_a_power_of_ten_order_by_title(spark):
    frame = spark.createDataFrame([("b", 0.9999999999999999), ("a", 1.0), ("c", 1.0000000000000002), ("d", 2.0)], "title string, rank double")
    assert [r.title for r in frame.orderBy(*rank_desc_title_asc()).collect()] == ["d", "a", "b", "c"]
    assert [r.title for r in frame.orderBy(rank_sort_key()).collect()] == ["d", "a", "b", "c"]


def test_pages_of_equal_true_rank_order_by_title(spark, scratch):
    clique = [f"A{i:02d}" for i in range(50)]
    ring = [f"Z{i}" for i in range(5)]
    pages = [(t, " ".join(f"[[{o}]]" for o in clique if o != t)) for t in clique]
    pages += [(t, f"[[{ring[(i + 1) % 5]}]]") for i, t in enumerate(ring)]
    dump(spark, scratch, pages)
    ranked = rank_jobs.rank_pages(spark, scratch, iterations=3).orderBy("position").collect()
    assert [r.title for r in ranked] == clique + ring


def test_loaded_index_lines_are_not_quarantined_and_a_second_load_does_not_repeat(spark, scratch):
    lines(spark, scratch, "index_lines", ["the\tA##B##", "cat\tA##B", "no tab"])
    for version in (1, 2):
        table = table_jobs.load_index_table(spark, scratch, f"{scratch}/table")
        assert {r.term for r in table.collect()} == {"the", "cat"}
        assert spark.read.parquet(f"{scratch}/table/_quarantine/version={version}").count() == 1


def test_every_edge_is_returned_and_unwritable_titles_are_listed(spark, scratch):
    dump(spark, scratch, [("A", "[[B]] [[T\tx]] [[[]]]"), ("B", "[[A]]"), ("T\tx", "[[A]]"), ("[]", "[[A]]")])
    edges = {(r.src, r.dst) for r in graph_jobs.build_link_graph(spark, scratch, f"{scratch}/edges").collect()}
    assert {("A", "B"), ("A", "T\tx"), ("B", "A"), ("T\tx", "A"), ("[]", "A")} <= edges
    assert {r.title for r in spark.read.parquet(f"{scratch}/edges/_rejected").collect()} == {"T\tx", "[]"}


def test_saved_ranks_of_another_dump_are_not_resumed(spark, scratch):
    dump(spark, f"{scratch}/one", [("A", "[[B]]"), ("B", "[[A]]")])
    dump(spark, f"{scratch}/two", [("A", "[[C]]"), ("C", "[[A]]")])
    state = f"{scratch}/state"
    rank_jobs.restartable_pagerank(spark, f"{scratch}/one", 1, state)
    assert {r.title for r in rank_jobs.restartable_pagerank(spark, f"{scratch}/one", 2, state).collect()} == {"A", "B"}
    with pytest.raises(ValueError, match="another dump"):
        rank_jobs.restartable_pagerank(spark, f"{scratch}/two", 3, state)


def test_a_deep_request_does_not_deepen_the_others(spark):
    postings = spark.createDataFrame([(t, f"P{i:02d}") for t in ("x", "y") for i in range(30)], "term string, title string")
    ranks = spark.createDataFrame([(f"P{i:02d}", float(i)) for i in range(30)], "title string, rank double")
    requests = spark.createDataFrame([(1, "x", 25), (2, "y", 2), (3, "y", None)], "request_id long, query string, k int")
    hits = Q.hits_for_requests(postings, ranks, requests, rank_desc_title_asc()).collect()
    assert sorted(h.position for h in hits if h["query"] == "x") == list(range(1, 26))
    assert [h.title for h in sorted((h for h in hits if h["query"] == "y"), key=lambda h: h.position)] == [f"P{i:02d}" for i in range(29, 19, -1)]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    dump(spark, scratch, [("A", "the [[B]]"), ("B", "the [[A]]"), ("C", "[[A]]")], parts=3)
    lines(spark, scratch, "rank_lines", ["A\t2.0", "B\t1.0"])
    lines(spark, scratch, "index_lines", ["the\tA##B##"])
    spark.createDataFrame([(1, None, "web", "the", 2)], "request_id long, asked_at timestamp, client string, query string, k int").write.parquet(f"{scratch}/search_requests.parquet")
    assert {tuple(r) for r in S.stream_link_graph(spark, scratch).collect()} == {("A", "B", 1), ("B", "A", 1), ("C", "A", 1)}
    assert {r.title for r in S.stream_load_rank_files(spark, scratch).collect()} == {"A", "B"}
    assert {tuple(r) for r in S.stream_search_requests(spark, scratch).collect()} == {tuple(r) for r in search_jobs.search_stored_tables(spark, scratch).collect()} != set()
