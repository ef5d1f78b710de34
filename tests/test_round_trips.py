"""Jobs without reference SQL: checked by exact round trips and brute force."""

import re

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import pages as P
from linkrank.plans import table_jobs
from linkrank.sources.text import scan_kv_text
from tests.fixtures import dump_frame

# Made-up titles that stress the text layouts: quotes, non-ASCII letters, padding.
ODD_TITLES = ['"Weird" Al', "Béla", "  padded  ", "C#", "Plain"]


def test_documents_corpus_style_summary(spark):
    lines = ["<page><title>A</title><text>the [[B]] [[B]] [[Z]]</text></page>", "<page><title>B</title><text>the</text></page>"]
    from linkrank.plans.corpus_jobs import corpus_summary

    row = corpus_summary(dump_frame(spark, lines)).first()
    assert (row.pages, row.links, row.edges, row.distinct_edges, row.dangling) == (2, 3, 2, 1, 1)
    assert (row.tokens, row.postings, row.terms, row.hot_term, row.hot_pages) == (5, 4, 3, "the", 2)


@pytest.mark.parametrize("replace", [False, True])
def test_rank_table_reload(spark, small_dir, scratch, replace):
    first = table_jobs.load_rank_table(spark, small_dir, scratch)
    again = table_jobs.load_rank_table(spark, small_dir, scratch, replace=replace)
    assert sorted(first.collect()) == sorted(again.collect())


def test_text_dump_gives_the_same_ranks(spark, small_dir, scratch):
    from linkrank.operators.rank import pagerank
    from linkrank.plans.corpus_jobs import index_dump, rank_dump
    from linkrank.sources import tables
    from linkrank.sources.text import scan_dump_text

    dump = tables.dump_lines(spark, small_dir)
    dump.where(~F.col("value").rlike("[\r\n]")).select("value").write.text(f"{scratch}/dump")
    single_lines = dump.where(~F.col("value").rlike("[\r\n]"))
    from_text = {r.title: r.rank for r in rank_dump(scan_dump_text(spark, f"{scratch}/dump")).collect()}
    from_table = {r.title: r.rank for r in pagerank(G.LinkGraph.from_pages(P.page_lines(single_lines))).collect()}
    assert from_text.keys() == from_table.keys()
    for title, rank in from_table.items():
        assert from_text[title] == pytest.approx(rank, rel=1e-12)
    assert index_dump(scan_dump_text(spark, f"{scratch}/dump")).count() == index_dump(single_lines).count()
