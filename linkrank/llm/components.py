"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link, from a table of two ``bigint`` columns.

    ``component`` is the smallest node reachable. Links are rewired towards
    smaller nodes in alternating steps until every node points at its
    component's smallest one; the number of steps grows with the logarithm of
    the component size. Each step is two map-side combined minimums and two
    joins, so a node with very many links is never gathered in one place, and
    ends in a reliable checkpoint."""
    work_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct()
    links, state = links.checkpoint(), None
    while state != (state := _state(links)) and state[0]:
        links = _to_smallest(_raise(links)).checkpoint()
    return links.select("node", F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _raise(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the node's smallest neighbour or itself."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), "low").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("to"))
    moved = links.join(smallest, "node").where("low != to").select("low", "to")
    return moved.union(smallest).distinct().toDF("node", "low")
