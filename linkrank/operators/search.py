"""Keyword search: the best-ranked pages whose body holds a word.

A query matches a term only when it is equal byte for byte: no trimming and
no case folding, so multi-word, empty and null queries match nothing. Hits are
ordered by rank, highest first, with near-equal ranks ordered by title.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ordering import rank_desc_title_asc
from linkrank.operators.order import top_k, top_k_per_group, top_per_shallow_group
from linkrank.operators.terms import PAGE_PARTS, document_frequency
from linkrank.session import shared_if_few

DEFAULT_K = 10
_SINGLE_TERM = re.compile(r"[A-Za-z]+")


def attach_ranks(postings: DataFrame, ranks: DataFrame, *others: str) -> DataFrame:
    """``term, title, rank``, ``others``: each posting with its page's rank and other columns of ``ranks``; unranked titles are dropped.

    Postings that come with their ``part`` are far more than the ranks and stay in place: a copy
    of the ranks goes to every part."""
    ranks = ranks.select("title", "rank", *others)
    if "part" not in postings.columns:
        return postings.join(ranks, "title").select("term", "title", "rank", *others)
    tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = ranks.select("*", F.explode(F.sequence(F.lit(0), F.lit(PAGE_PARTS - 1))).alias("part"))
    copies = copies.repartition(tasks, "title", "part").hint("shuffle_hash")
    return postings.join(copies, ["title", "part"]).select("term", "title", "rank", *others)


def pages_with_word(pages: DataFrame, word: str) -> DataFrame:
    """``title`` of pages whose body holds ``word`` as a whole term.

    The body is tested with one boundary-anchored pattern, so no page is
    tokenized. A word that is not a single run of ASCII letters can never be
    a term and gives no pages."""
    if not _SINGLE_TERM.fullmatch(word or ""):
        return pages.select("title").limit(0)
    pattern = f"(?<![A-Za-z]){word}(?![A-Za-z])"
    return pages.where(F.col("text").rlike(pattern)).select("title").distinct()


def search_one_word(pages: DataFrame, ranks: DataFrame, word: str, k: int = DEFAULT_K) -> DataFrame:
    """``position, title, rank``: the ``k`` best-ranked pages holding ``word``."""
    hits = pages_with_word(pages, word).join(ranks.select("title", "rank"), "title")
    return top_k(hits, rank_desc_title_asc(), k).select("position", "title", "rank")


def query_postings(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, title``: postings whose term is one of the distinct ``query`` values."""
    wanted = queries.select(F.col("query").alias("term")).where(F.col("term").isNotNull()).distinct()
    return postings.join(shared_if_few(wanted), "term", "left_semi").withColumnRenamed("term", "query")


def search_top_k(postings: DataFrame, ranks: DataFrame, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``query, position, title, rank``: the ``k`` best pages for each distinct query."""
    hits = attach_ranks(query_postings(postings, queries).withColumnRenamed("query", "term"), ranks).withColumnRenamed("term", "query")
    return top_k_per_group(hits, ["query"], rank_desc_title_asc(), k).select("query", "position", "title", "rank")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Identical request rows (retries) are answered once."""
    return requests.select("request_id", "query", "k").distinct()


def answer_requests(hits_by_query: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, position, title, rank`` for each request from per-query hits.

    ``hits_by_query`` holds ``query, position, title, rank`` with at least as
    many positions as any request asks for. ``k`` null means the default, 0
    (or less) means none.
    """
    wanted = distinct_requests(requests).select(
        "request_id", "query", F.coalesce("k", F.lit(DEFAULT_K)).alias("k")
    ).where(F.col("k") > 0)
    return (
        wanted.join(hits_by_query, "query")
        .where(F.col("position") <= F.col("k"))
        .select("request_id", "position", "title", "rank")
    )


def query_depths(requests: DataFrame) -> DataFrame:
    """``query, depth``: the most hits any request for a query asks for (``k`` null means the default)."""
    deepest = requests.groupBy("query").agg(F.max(F.coalesce("k", F.lit(DEFAULT_K))).alias("depth"))
    return deepest.where(F.col("query").isNotNull() & (F.col("depth") > 0))


def hits_for_requests(postings: DataFrame, ranks: DataFrame, requests: DataFrame, order: list[Column]) -> DataFrame:
    """``query, position, title, rank``: for each query its best pages, as many as a request for it asks for.

    ``postings`` holds ``term, title``; one deep request does not deepen the others."""
    depths = shared_if_few(query_depths(requests))
    deepest = depths.agg(F.max("depth")).first()[0] or 0
    asked = postings.join(depths.select(F.col("query").alias("term")), "term", "left_semi")
    wanted = attach_ranks(asked, ranks).withColumnRenamed("term", "query").join(depths, "query")
    hits = top_per_shallow_group(wanted, ["query"], order, "depth", "title", deepest)
    return hits.select("query", "position", "title", "rank")


def search_misses(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """``query, requests``: requests whose query finds no page, counted per query text.

    A request misses when its query is null or empty, matches no term, or asks
    for 0 hits. Requests count by distinct ``request_id``."""
    unique = distinct_requests(requests)
    known = query_postings(postings, unique).select("query").distinct().withColumn("known", F.lit(True))
    flagged = unique.join(known, "query", "left")
    miss = (
        F.col("query").isNull()
        | (F.col("query") == "")
        | F.col("known").isNull()
        | (F.coalesce("k", F.lit(DEFAULT_K)) <= 0)
    )
    return flagged.where(miss).groupBy("query").agg(F.count_distinct("request_id").alias("requests"))


def hit_depth(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """``request_id, query, k, matches, returned`` for every distinct request.

    ``matches`` is how many pages hold the query as a term (every page has a
    rank, so all of them are candidates); ``returned`` is how many of them a
    request for ``k`` hits gets. Postings are counted per term before anything
    is joined to them, so only one row a term and task moves."""
    unique = distinct_requests(requests).select(
        "request_id", "query", F.coalesce("k", F.lit(DEFAULT_K)).alias("k")
    )
    matches = document_frequency(postings).select(F.col("term").alias("query"), F.col("df").alias("matches"))
    return unique.join(matches, "query", "left").select(
        "request_id",
        "query",
        F.col("k").cast("int").alias("k"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.least(F.greatest(F.col("k"), F.lit(0)).cast("long"), F.coalesce("matches", F.lit(0))).cast("long").alias("returned"),
    )
