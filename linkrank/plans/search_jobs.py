"""Search jobs: ranked postings, per-query and per-request answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ordering import exact_rank_desc_title_asc, rank_desc_title_asc
from linkrank.operators import keyed as K
from linkrank.operators import search as Q
from linkrank.operators import terms as X
from linkrank.operators import word_search as W
from linkrank.operators.corrections import suggest_corrections as nearest_terms
from linkrank.operators.graph import LinkGraph
from linkrank.operators.phrases import search_phrases as search_side_by_side
from linkrank.operators.rank import pagerank
from linkrank.operators.ranked_index import best_pages
from linkrank.plans.common import dump_pages
from linkrank.plans.index_jobs import build_ranked_index
from linkrank.session import work_dir
from linkrank.sources import tables
from linkrank.sources.keyed_store import KeyedStore


def _pages_and_ranks(spark: SparkSession, folder: str, iterations: int) -> tuple[DataFrame, DataFrame]:
    pages = dump_pages(spark, folder)
    return pages, pagerank(LinkGraph.from_pages(pages), iterations)


def attach_ranks(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``term, title, rank`` for every distinct posting."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    return Q.attach_ranks(X.distinct_postings(pages, parts=True), ranks)


def search_top_k(spark: SparkSession, folder: str, k: int = Q.DEFAULT_K, iterations: int = 1) -> DataFrame:
    """``query, position, title, rank``: the ``k`` best pages for each distinct logged query."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    requests = tables.search_requests(spark, folder)
    return Q.search_top_k(X.distinct_postings(pages, parts=True), ranks, requests, k)


def search_one_word(spark: SparkSession, folder: str, word: str = "the", iterations: int = 1) -> DataFrame:
    """``position, title, rank``: the ten best-ranked pages whose body holds ``word``."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    return Q.search_one_word(pages, ranks, word)


def answer_search_requests(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``request_id, position, title, rank`` for every logged request."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    requests = tables.search_requests(spark, folder)
    hits = Q.hits_for_requests(X.distinct_postings(pages, parts=True), ranks, requests, rank_desc_title_asc())
    return Q.answer_requests(hits, requests)


def search_with_operators(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``request_id, position, title, rank``: answers to requests of several words with ``AND``, ``OR`` and ``-word``."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    return W.search_with_operators(pages, ranks, tables.search_requests(spark, folder))


def search_by_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """``request_id, position, title, score, terms``: the pages most relevant to each request, whatever their rank."""
    work_dir(spark)
    return W.search_by_relevance(dump_pages(spark, folder), tables.search_requests(spark, folder))


def search_phrases(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``request_id, position, title, rank, line_id, offset``: the best-ranked pages that hold each request's words side by side, and where."""
    pages, ranks = _pages_and_ranks(spark, folder, iterations)
    return search_side_by_side(pages, ranks, tables.search_requests(spark, folder))


def suggest_corrections(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """``query, suggestion, edits, pages``: for each logged query that finds no page, the indexed word most likely meant."""
    work_dir(spark)
    frequency = X.document_frequency(X.distinct_postings(dump_pages(spark, folder))).checkpoint()
    return nearest_terms(frequency, tables.search_requests(spark, folder), max_edits)


def search_ranked_index(spark: SparkSession, folder: str, word: str = "the", k: int = Q.DEFAULT_K, table_dir: str | None = None) -> DataFrame:
    """``position, title``: the ``k`` best pages with ``word``, from the first blocks of its list in the
    table that ``build_ranked_index`` wrote to ``table_dir``, or else writes now."""
    if not table_dir:
        return best_pages(build_ranked_index(spark, folder), word, k)
    blocks = KeyedStore(spark, table_dir, ["term", "block"]).read()
    if blocks is None:
        raise ValueError(f"no index has been written to {table_dir}")
    return best_pages(blocks, word, k)


def search_misses(spark: SparkSession, folder: str) -> DataFrame:
    """``query, requests``: requests that find no page, per query text."""
    pages = dump_pages(spark, folder)
    return Q.search_misses(tables.search_requests(spark, folder), X.distinct_postings(pages))


def stored_hits(index: DataFrame, ranks: DataFrame, requests: DataFrame) -> DataFrame:
    """``query, position, title, rank`` from an index table and a rank table.

    The index rows of the logged queries are fetched by key, their titles
    deduplicated and joined to ranks; titles without a rank are omitted."""
    wanted = requests.select(F.col("query").alias("term")).where(F.col("term").isNotNull()).distinct()
    postings = K.table_lookup(index, wanted, "term").select(
        "term", F.explode(F.array_distinct("titles")).alias("title")
    )
    return Q.hits_for_requests(postings, ranks, requests, exact_rank_desc_title_asc())


def search_stored_tables(
    spark: SparkSession, folder: str, index_dir: str | None = None, rank_dir: str | None = None
) -> DataFrame:
    """Answer logged requests from the index and rank tables.

    ``index_dir`` and ``rank_dir`` name tables committed by ``load_index_table``
    and ``load_rank_table``, of which only the rows asked for are read. A table
    that is not named is made from the folder's text lines."""
    requests = tables.search_requests(spark, folder)
    if index_dir:
        index = KeyedStore(spark, index_dir, "term").lookup_all(requests.select("query")).select("term", "titles")
    else:
        index = K.index_table(tables.index_lines(spark, folder))
    if rank_dir:
        asked = K.table_lookup(index, requests.select(F.col("query").alias("term")), "term")
        ranks = KeyedStore(spark, rank_dir, "title").lookup_all(asked.select(F.explode("titles"))).select("title", "rank")
    else:
        ranks = K.rank_table(tables.rank_lines(spark, folder))
    hits = stored_hits(index, ranks, requests)
    return Q.answer_requests(hits, requests)


def search_hit_depth(spark: SparkSession, folder: str) -> DataFrame:
    """``request_id, query, k, matches, returned``: how deep each request's result list could go."""
    pages = dump_pages(spark, folder)
    return Q.hit_depth(tables.search_requests(spark, folder), X.distinct_postings(pages))
