"""Parsing and graph decisions on hand-made lines with known answers."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import keyed as K
from linkrank.operators import pages as P
from linkrank.operators import terms as X
from linkrank.operators.graph import LinkGraph, extract_links
from linkrank.operators.rank import pagerank
from tests.fixtures import EDGE_CASE_TAIL_LINKS, dump_frame


def graph_of(spark, lines):
    return LinkGraph.from_pages(P.page_lines(dump_frame(spark, lines)))


@pytest.mark.parametrize("body,expected", EDGE_CASE_TAIL_LINKS)
def test_link_targets(spark, body, expected):
    line = f"<page><title>A</title><text>{body}</text></page>"
    links = extract_links(P.page_lines(dump_frame(spark, [line]))).orderBy("ordinal").collect()
    assert [r.dst for r in links] == expected
    assert [r.ordinal for r in links] == list(range(1, len(expected) + 1))


def test_links_only_after_title_and_tokens_only_in_body(spark):
    line = "[[X]]<title>A</title>[[B]]<text>hi</text>"
    pages = P.page_lines(dump_frame(spark, [line]))
    assert [r.dst for r in extract_links(pages).collect()] == ["B"]
    assert [r.term for r in X.tokenize_pages(pages).collect()] == ["hi"]


def test_lines_that_are_not_pages(spark):
    # Made-up dump lines for the test: blank, junk, empty title, title only.
    lines = ["", "   ", "junk", "<page><title></title><text>x</text></page>", "<title>A</title>"]
    dump = dump_frame(spark, lines)
    reasons = {r.line_id: r.reason for r in P.quarantine_dump_lines(dump).collect()}
    assert reasons == {0: "empty", 1: "empty", 2: "no_title", 3: "empty_title"}
    pages = P.page_lines(dump).collect()
    assert [(p.title, p.text, p.tail) for p in pages] == [("A", "", "")]


def test_text_element_with_attributes(spark):
    pages = P.page_lines(dump_frame(spark, ['<page><title>A</title><text xml:space="preserve">hi</text></page>']))
    assert [r.term for r in X.tokenize_pages(pages).collect()] == ["hi"]


def test_missing_text_end_gives_empty_body(spark):
    pages = P.page_lines(dump_frame(spark, ["<page><title>A</title><text>hi there"]))
    assert [p.text for p in pages.collect()] == [""]


def test_lines_sharing_a_title_are_one_node(spark):
    lines = [
        "<page><title>A</title><text>x [[B]]</text></page>",
        "<page><title>A</title><text>x [[B]] [[A]]</text></page>",
        "<page><title>B</title><text>y</text></page>",
    ]
    graph = graph_of(spark, lines)
    assert graph.nodes.count() == 2
    assert {(r.src, r.dst): r.links for r in graph.edges.collect()} == {("A", "B"): 2, ("A", "A"): 1}
    postings = X.distinct_postings(P.page_lines(dump_frame(spark, lines))).collect()
    assert sorted((r.term, r.title) for r in postings) == [("A", "A"), ("B", "A"), ("x", "A"), ("y", "B")]


def test_self_link_only_is_not_dangling(spark):
    graph = graph_of(spark, ["<page><title>A</title><text>[[A]]</text></page>", "<page><title>B</title></page>"])
    assert {r.title: r.out_degree for r in graph.out_degree().collect()} == {"A": 1, "B": 0}
    assert [r.title for r in graph.dangling_pages().collect()] == ["B"]


@pytest.mark.parametrize(
    "lines",
    [
        ["<title>A</title>[[B]]", "<title>B</title>[[C]]", "<title>C</title>[[A]]"],
        ["<title>A</title>", "<title>B</title>", "<title>C</title>"],
        ["<title>A</title>"],
    ],
    ids=["cycle", "no-edges", "single-page"],
)
def test_ranks_stay_at_one(spark, lines):
    ranks = pagerank(graph_of(spark, lines), 3).collect()
    assert all(r.rank == pytest.approx(1.0) for r in ranks)


def test_no_pages_gives_empty_results(spark):
    graph = graph_of(spark, ["junk"])
    assert pagerank(graph, 2).count() == 0
    assert graph.summary(graph.edges).first().pages == 0


def test_upsert_then_delete(spark):
    table = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "title string, rank double")
    updates = spark.createDataFrame([("B", 3.0), ("C", 4.0)], "title string, rank double")
    upserted = K.table_upsert(table, updates, "title")
    assert {r.title: r.rank for r in upserted.collect()} == {"A": 1.0, "B": 3.0, "C": 4.0}
    again = K.table_upsert(upserted, updates, "title")
    assert sorted(again.collect()) == sorted(upserted.collect())
    keys = spark.createDataFrame([("A",), ("Z",)], "title string")
    assert {r.title: r.rank for r in K.table_delete_keys(upserted, keys, "title").collect()} == {"B": 3.0, "C": 4.0}


def test_rank_line_rules(spark):
    # Made-up rank file lines covering each rejection rule.
    values = ["A\t0.15", "B", "C\t1\t2", "\t1.0", "D\tNaN", "E\t 1.0", "F\tInfinity", "G\t", "H\t1.2E-4", "I\tabc"]
    lines = spark.createDataFrame([(i, "run", v) for i, v in enumerate(values)], "line_id long, run_dir string, value string")
    reasons = {r.line_id: r.reason for r in K.quarantine_rank_lines(lines).collect()}
    assert reasons == {1: "no_tab", 2: "extra_field", 3: "empty_title", 4: "bad_rank", 5: "bad_rank", 6: "bad_rank", 7: "bad_rank", 9: "bad_rank"}
    table = {r.title: r.rank for r in K.rank_table(lines).collect()}
    assert table == {"A": 0.15, "H": 1.2e-4}


def test_index_line_rules(spark):
    # Made-up index file lines covering each malformed-list rule.
    values = ["a\tX##Y##", "b", "\tX##", "c\tX####Y##", "d\t##X##", "e\tX##Y", "f\tX##X##", "g\t"]
    lines = spark.createDataFrame([(i, "run", v) for i, v in enumerate(values)], "line_id long, run_dir string, value string")
    reasons = {r.line_id: r.reason for r in K.quarantine_index_lines(lines).collect()}
    assert reasons == {1: "no_tab", 2: "empty_term", 3: "empty_slot", 4: "empty_slot", 5: "no_trailer", 6: "repeated_title"}
    table = {r.term: list(r.titles) for r in K.index_table(lines).collect()}
    assert table["f"] == ["X", "X"] and table["g"] == [] and table["e"] == ["X", "Y"]


def test_latest_change_decides(spark):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    rows = [
        (1, 1, t, "ranks", "put", "A", "1.0"),
        (2, 1, t, "ranks", "delete", "A", None),
        (3, 1, t - datetime.timedelta(hours=1), "ranks", "put", "A", "5.0"),
        (4, 1, t, "ranks", "put", "B", "oops"),
        (5, 1, t, "index", "put", "the", "X##"),
        (6, 1, t, "index", "put", "the", None),
    ]
    changes = spark.createDataFrame(
        rows, "change_id long, batch_id long, changed_at timestamp, target string, op string, row_key string, value string"
    )
    result = {(r.target, r.row_key): r.value for r in K.apply_changes(changes).collect()}
    assert result == {("index", "the"): "X##"}
    rejected = {r.change_id: r.reason for r in K.quarantine_changes(changes).collect()}
    assert rejected == {4: "bad_rank", 6: "null_value"}
    conflicts = {r.row_key: (r.changes, r.tied) for r in K.batch_key_conflicts(changes).collect()}
    assert conflicts == {"A": (3, True), "the": (2, True)}


def test_upsert_with_repeated_keys_needs_an_order(spark):
    table = spark.createDataFrame([("A", 1.0)], "title string, rank double")
    updates = spark.createDataFrame([("B", 2.0, 1), ("B", 3.0, 2)], "title string, rank double, seq int")
    with pytest.raises(ValueError):
        K.table_upsert(table, updates.drop("seq"), "title")
    result = {r.title: r.rank for r in K.table_upsert(table, updates, "title", order_by="seq").collect()}
    assert result == {"A": 1.0, "B": 3.0}
