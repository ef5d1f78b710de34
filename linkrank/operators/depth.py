"""How many clicks pages lie from a start page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph


def click_depths(graph: LinkGraph, start: str) -> DataFrame:
    """``title, clicks``: the fewest links that lead from ``start`` to each page, null where none do.

    A breadth-first search over the materialized graph. Each round follows the
    links of the pages reached last and checkpoints one row per page, so the
    plan stays the same size however deep the graph is."""
    graph = graph.materialized()
    links = graph.edges.where("src != dst").select("src", "dst")
    clicks = F.when(F.col("title") == start, 0).cast("long")
    state, depth = graph.nodes.select("title", clicks.alias("clicks")).checkpoint(), 0
    while not state.where(F.col("clicks") == depth).isEmpty():
        latest = state.where(F.col("clicks") == depth).select(F.col("title").alias("src"))
        reached = links.join(latest, "src", "left_semi").select(F.col("dst").alias("title")).distinct().withColumn("reached", F.lit(True))
        depth += 1
        clicks = F.coalesce("clicks", F.when(F.col("reached"), depth)).cast("long")
        state = state.join(reached, "title", "left").select("title", clicks.alias("clicks")).checkpoint()
    return state
