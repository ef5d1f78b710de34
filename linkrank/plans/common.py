"""Building blocks shared by the jobs: pages, graph and ranks of a dump folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import LinkGraph
from linkrank.operators.pages import page_lines
from linkrank.operators.rank import pagerank
from linkrank.session import work_dir
from linkrank.sources import tables


def dump_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page lines of the dump with ``title``, ``text`` and ``tail``."""
    return page_lines(tables.dump_lines(spark, folder))


def dump_graph(spark: SparkSession, folder: str) -> LinkGraph:
    """The resolved link graph of the dump, materialized.

    Nodes and edges are both derived from one parse of the dump, which is
    checkpointed, so jobs that need both read the dump once."""
    work_dir(spark)
    return LinkGraph.from_pages(dump_pages(spark, folder)).materialized()


def dump_ranks(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``title, rank`` after ``iterations`` PageRank rounds over the dump's graph."""
    return pagerank(dump_graph(spark, folder), iterations)
