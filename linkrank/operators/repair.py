"""Links whose targets are repaired instead of dropped.

A target that is no page may still name one: with a label (``Page|label``), a section
(``Page#section``), outer spaces or another case of its first letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, resolve_links


def candidates(target: Column) -> Column:
    """The titles that a broken target may mean, best first: it without label, section and outer
    spaces, then that with the case of a first letter A-Z changed."""
    cut = F.trim(F.split(target, r"[|#]")[0])
    first = F.substring(cut, 1, 1)
    other = F.when(first.rlike("[a-z]"), F.upper(first)).when(first.rlike("[A-Z]"), F.lower(first))
    return F.array_compact(F.array(cut, F.concat(other, F.substr(cut, F.lit(2)))))


def repaired_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``src, dst, links`` of the links that match no node as they are but do after repair.

    Every distinct target is looked up once, however many pages use it."""
    broken = links.join(nodes.select(F.col("title").alias("dst")), "dst", "left_anti")
    tried = broken.select("dst").distinct().select("dst", F.posexplode(candidates(F.col("dst"))).alias("choice", "title"))
    meant = tried.join(nodes, "title").groupBy("dst").agg(F.min_by("title", "choice").alias("title")).checkpoint()
    return broken.join(meant, "dst").groupBy("src", F.col("title").alias("dst")).agg(F.sum("links").alias("links"))


def repaired_graph(graph: LinkGraph) -> tuple[LinkGraph, DataFrame]:
    """A materialized graph with its broken links repaired, and ``title, repaired``: how many repaired links a page gets."""
    repaired = repaired_links(graph.links, graph.nodes).checkpoint()
    edges = resolve_links(graph.links, graph.nodes).select("src", "dst", "links").unionByName(repaired)
    edges = edges.groupBy("src", "dst").agg(F.sum("links").alias("links"))
    received = repaired.groupBy(F.col("dst").alias("title")).agg(F.sum("links").alias("repaired"))
    return LinkGraph(graph.nodes, edges), received
