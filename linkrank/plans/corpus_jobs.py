"""Jobs over any DataFrame of page lines, wherever the lines come from.

They take a frame with ``line_id`` and ``value`` columns (the raw
``<page><title>T</title><text>BODY</text></page>`` lines), so a dump that is
assembled by another Spark job can be searched and measured the same way as
a dump read from its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import search as Q
from linkrank.operators import terms as X
from linkrank.operators.pages import page_lines
from linkrank.operators.rank import pagerank
from linkrank.session import work_dir


def rank_dump(dump: DataFrame, iterations: int = 1) -> DataFrame:
    """``title, rank`` after ``iterations`` PageRank rounds over the dump's link graph."""
    return pagerank(G.LinkGraph.from_pages(page_lines(dump)), iterations)


def index_dump(dump: DataFrame) -> DataFrame:
    """``term, titles, pages``: the inverted index of the dump."""
    return X.inverted_index(X.postings_by_term(page_lines(dump)))


def search_dump(dump: DataFrame, word: str = "the", k: int = Q.DEFAULT_K, iterations: int = 1) -> DataFrame:
    """``position, title, rank``: the ``k`` best-ranked pages whose body holds ``word``."""
    pages = page_lines(dump)
    ranks = pagerank(G.LinkGraph.from_pages(pages), iterations)
    return Q.search_one_word(pages, ranks, word, k)


def corpus_summary(dump: DataFrame) -> DataFrame:
    """One row with the graph's shape and the index's size.

    Columns: pages, links, edges, distinct_edges, self_links, dangling,
    no_in_link, max_in_degree, tokens, postings, terms, empty_pages,
    hot_term, hot_pages. Both halves are one-row aggregates.
    """
    work_dir(dump.sparkSession)
    pages = page_lines(dump)
    links = G.LinkGraph.from_pages(pages).materialized()
    graph = links.summary(links.links)
    index = X.index_summary(X.term_counts(pages).checkpoint())
    return graph.crossJoin(F.broadcast(index))
