"""The page-link graph.

Nodes are distinct page titles. Links are the raw ``[[target]]`` occurrences
after ``</title>``; edges are links whose target equals a node byte for byte.
The graph is a multigraph: repeated links and self-links all count.

Every operator works on *pre-aggregated* edges, ``(src, dst, links)`` with
``links`` the multiplicity, so a hub that many pages link to costs one row per
linking page instead of one row per link, and partial aggregation shrinks the
data before each shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.session import work_dir


def extract_links(pages: DataFrame) -> DataFrame:
    """``line_id, ordinal, src, dst``: one row per link occurrence, before resolution."""
    return pages.select(
        "line_id",
        F.col("title").alias("src"),
        F.posexplode(markup.link_targets(F.col("tail"))).alias("pos", "dst"),
    ).select("line_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "src", "dst")


def page_nodes(pages: DataFrame) -> DataFrame:
    """``title``: every distinct page title, including pages without links or body."""
    return pages.select("title").distinct()


def link_counts(pages: DataFrame) -> DataFrame:
    """``src, dst, links``: raw link occurrences counted per pair, targets not yet resolved."""
    return (
        pages.select(F.col("title").alias("src"), F.explode(markup.link_targets(F.col("tail"))).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def resolve_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep links whose target is a node: a left semi-join on ``dst = title``."""
    return links.join(nodes.select(F.col("title").alias("dst")), "dst", "left_semi")


def broken_link_counts(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``dst, links, sources`` for targets that match no node (from :func:`link_counts`)."""
    return (
        links.join(nodes.select(F.col("title").alias("dst")), "dst", "left_anti")
        .groupBy("dst")
        .agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("sources"))
    )


@dataclass(frozen=True)
class LinkGraph:
    """A resolved link multigraph.

    ``nodes``: ``title``, one row per page. ``edges``: ``src, dst, links``, one
    row per distinct resolved pair with its multiplicity. ``parsed``, when
    known, is the one projection of the input (``title, targets``) that both
    are derived from, so that materializing the graph reads the input once.
    ``links``, when known, counts every raw link per ``(src, dst)``, broken
    ones included.
    """

    nodes: DataFrame
    edges: DataFrame
    parsed: DataFrame | None = None
    checkpointed: bool = False
    links: DataFrame | None = None

    @classmethod
    def from_pages(cls, pages: DataFrame) -> LinkGraph:
        return cls.from_targets(pages.select("title", markup.link_targets(F.col("tail")).alias("targets")))

    @classmethod
    def from_targets(cls, parsed: DataFrame) -> LinkGraph:
        """From ``title`` and ``targets``, the list of its raw link targets."""
        nodes, links = cls._derive(parsed)
        return cls(nodes, resolve_links(links, nodes), parsed, links=links)

    @staticmethod
    def _derive(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        nodes = parsed.select("title").distinct()
        links = (
            parsed.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))
            .groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("links"))
        )
        return nodes, links

    def materialized(self) -> LinkGraph:
        """The same graph with its parts checkpointed.

        The input is parsed once into ``title, targets`` (the bodies are
        dropped, so this is far smaller than the input); nodes and edges are
        then derived from that and checkpointed in turn. A graph that is
        already materialized is returned as it is."""
        if self.checkpointed:
            return self
        if self.parsed is None:
            nodes = self.nodes.checkpoint(eager=True)
            return LinkGraph(nodes, self.edges.checkpoint(eager=True), checkpointed=True)
        parsed = self.parsed.checkpoint(eager=True)
        nodes, links = self._derive(parsed)
        nodes = nodes.checkpoint(eager=True)
        links = links.checkpoint(eager=True)
        edges = resolve_links(links, nodes).checkpoint(eager=True)
        return LinkGraph(nodes, edges, checkpointed=True, links=links)

    @classmethod
    def from_links(cls, nodes: DataFrame, links: DataFrame) -> LinkGraph:
        """From ``title`` nodes and raw ``src, dst`` links (repeats are repeated edges).

        Links whose source or target is not a node are dropped. Nodes and
        counted links are checkpointed, so that the joins can split the links
        of a much-linked page over several tasks."""
        work_dir(nodes.sparkSession)
        titles = nodes.select("title").distinct().checkpoint()
        counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")).checkpoint()
        edges = resolve_links(counted, titles).join(
            titles.select(F.col("title").alias("src")), "src", "left_semi"
        )
        return cls(titles, edges)

    def out_degree(self) -> DataFrame:
        """``title, out_degree``: resolved out-links, repeats and self-links included, 0 if none."""
        out = self.edges.groupBy("src").agg(F.sum("links").alias("out_degree"))
        return self.nodes.join(out.withColumnRenamed("src", "title"), "title", "left").select(
            "title", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")
        )

    def in_degree(self) -> DataFrame:
        """``title, in_degree, sources``: incoming edges and distinct linking titles, 0 if none."""
        incoming = self.edges.groupBy("dst").agg(
            F.sum("links").alias("in_degree"), F.count(F.lit(1)).alias("sources")
        )
        return self.nodes.join(incoming.withColumnRenamed("dst", "title"), "title", "left").select(
            "title",
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
        )

    def dangling_pages(self) -> DataFrame:
        """``title`` of nodes without an out-edge: a left anti-join."""
        return self.nodes.join(self.edges.select(F.col("src").alias("title")), "title", "left_anti")

    def orphan_pages(self) -> DataFrame:
        """``title, out_degree`` of nodes that no other title links to (self-links do not count)."""
        linked = self.edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("title"))
        return self.out_degree().join(linked, "title", "left_anti")

    def self_links(self) -> DataFrame:
        """``title, self_links`` for nodes with at least one edge to themselves."""
        return self.edges.where(F.col("src") == F.col("dst")).select(
            F.col("src").alias("title"), F.col("links").cast("long").alias("self_links")
        )

    def adjacency_lists(self) -> DataFrame:
        """``title, rank, links``: each node's edge targets in ascending byte order,
        repeats kept, empty when dangling, with seed rank 1.0.

        Targets are grouped as ``(dst, multiplicity)`` pairs and expanded after
        the shuffle, so repeated links travel once.
        """
        grouped = self.edges.groupBy("src").agg(
            F.sort_array(F.collect_list(F.struct("dst", "links"))).alias("pairs")
        )
        expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["dst"], p["links"].cast("int"))))
        lists = grouped.select(F.col("src").alias("title"), expanded.alias("links"))
        return self.nodes.join(lists, "title", "left").select(
            "title",
            F.lit(1.0).alias("rank"),
            F.coalesce("links", F.array().cast("array<string>")).alias("links"),
        )

    def summary(self, links: DataFrame) -> DataFrame:
        """One row describing the graph; ``links`` is :func:`link_counts` output.

        Every part is a global aggregate with one row, so the cross joins that
        put them side by side are bounded.
        """
        total_links = links.agg(F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("links"))
        edge_stats = self.edges.agg(
            F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("edges"),
            F.count(F.lit(1)).alias("distinct_edges"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("links"))), F.lit(0))
            .cast("long")
            .alias("self_links"),
        )
        degrees = self.nodes.join(
            self.edges.groupBy("src").agg(F.sum("links").alias("out")).withColumnRenamed("src", "title"),
            "title",
            "left",
        ).join(
            self.edges.groupBy("dst").agg(F.sum("links").alias("inc")).withColumnRenamed("dst", "title"),
            "title",
            "left",
        )
        node_stats = degrees.agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("out").isNull()).alias("dangling"),
            F.count_if(F.col("inc").isNull()).alias("no_in_link"),
            F.coalesce(F.max("inc"), F.lit(0)).cast("long").alias("max_in_degree"),
        )
        return (
            node_stats.crossJoin(F.broadcast(total_links))
            .crossJoin(F.broadcast(edge_stats))
            .select(
                "pages", "links", "edges", "distinct_edges", "self_links", "dangling", "no_in_link", "max_in_degree"
            )
        )


def edge_text_lines(graph: LinkGraph) -> DataFrame:
    """``line``: ``src<TAB>dst`` once per edge occurrence, for edge files."""
    return graph.edges.select(
        F.explode(F.array_repeat(F.concat_ws("\t", "src", "dst"), F.col("links").cast("int"))).alias("line")
    )
