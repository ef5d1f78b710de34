"""Jobs that build, describe and save the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.kv import has_line_break
from linkrank.operators import graph as G
from linkrank.operators import saved as S
from linkrank.operators.depth import click_depths
from linkrank.plans.common import dump_graph, dump_pages
from linkrank.session import scratch_dir
from linkrank.sources import tables
from linkrank.sources.text import write_text_lines


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link occurrence on every page line, before resolution."""
    return G.extract_links(dump_pages(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that match no page title, with occurrences and distinct sources."""
    graph = dump_graph(spark, folder)
    return G.broken_link_counts(graph.links, graph.nodes)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the size and shape of the dump's link graph."""
    graph = dump_graph(spark, folder)
    return graph.summary(graph.links)


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with no resolved out-link; their rank is pooled and shared by every page."""
    return dump_graph(spark, folder).dangling_pages()


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved out-links per page, repeats and self-links included, 0 for dangling pages."""
    return dump_graph(spark, folder).out_degree()


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming resolved links per page and how many distinct pages they come from."""
    return dump_graph(spark, folder).in_degree()


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages no other page links to (self-links do not count), with their out-degree."""
    return dump_graph(spark, folder).orphan_pages()


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link to themselves and how many times."""
    return dump_graph(spark, folder).self_links()


def click_depth(spark: SparkSession, folder: str, start: str = "Wiki Sandbox") -> DataFrame:
    """Fewest clicks from the page ``start`` to every page, null for pages it does not lead to."""
    return click_depths(dump_graph(spark, folder), start)


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's sorted out-links with seed rank 1.0, the input of a ranking run."""
    return dump_graph(spark, folder).adjacency_lists()


def scan_edge_text(spark: SparkSession, folder: str) -> DataFrame:
    """Saved edge file lines read back as source and target, without marker lines."""
    return S.scan_edge_text(tables.edge_lines(spark, folder))


def scan_graph_text(spark: SparkSession, folder: str) -> DataFrame:
    """Saved graph file lines read back as title, rank and links, without the root line."""
    return S.scan_graph_text(tables.graph_lines(spark, folder))


def saved_graph_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in saved graph files: malformed lines, unreadable ranks, links to absent pages."""
    return S.saved_graph_check(tables.graph_lines(spark, folder))


def _unwritable_edge_title(title: F.Column) -> F.Column:
    return title.contains("\t") | has_line_break(title) | (title == S.ROOT)


def edge_file_lines(graph: G.LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Lines of edge files and the titles rejected from them.

    Edge files hold ``src<TAB>dst`` once per edge occurrence and the marker
    lines ``T<TAB>[]`` and ``[]<TAB>T`` for every page, so that pages
    without edges survive the round trip. Titles holding a tab or a line break
    cannot be written."""
    rejected = graph.nodes.where(_unwritable_edge_title(F.col("title")))
    nodes = graph.nodes.join(rejected, "title", "left_anti")
    edges = graph.edges.where(~_unwritable_edge_title(F.col("src")) & ~_unwritable_edge_title(F.col("dst")))
    markers = nodes.select(
        F.explode(
            F.array(F.concat("title", F.lit("\t" + S.ROOT)), F.concat(F.lit(S.ROOT + "\t"), "title"))
        ).alias("line")
    )
    return G.edge_text_lines(G.LinkGraph(nodes, edges)).unionByName(markers), rejected


def build_link_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole graph build: dump -> resolved multigraph -> edge files in ``out_dir``.

    The earlier content of ``out_dir`` is replaced. Titles the files cannot hold
    are listed in ``out_dir/_rejected``. Returns ``src, dst, links`` of every
    edge, those of rejected titles included."""
    out_dir = out_dir or scratch_dir(spark, "edges")
    graph = dump_graph(spark, folder)
    lines, rejected = edge_file_lines(graph)
    write_text_lines(lines, out_dir)
    rejected.select("title").write.mode("overwrite").parquet(f"{out_dir}/_rejected")
    return graph.edges.select("src", "dst", "links")


def build_adjacency_graph(
    spark: SparkSession, folder: str, out_dir: str | None = None, text_dir: str | None = None
) -> DataFrame:
    """Second graph step: edge files -> one adjacency row per page with seed rank 1.0.

    Writes graph text lines ``title<TAB>1.0]]|L1|L2`` (``]]|[]`` when
    dangling) to ``out_dir``; titles the layout cannot hold are left out of
    the files. The edges come from the edge files in ``text_dir`` where it is
    given. Returns ``title, rank, links, out_degree``."""
    out_dir = out_dir or scratch_dir(spark, "graph")
    adjacency = S.saved_edge_graph(tables.edge_lines(spark, folder, text_dir)).adjacency_lists()
    adjacency = adjacency.withColumn("out_degree", F.size("links").cast("long")).checkpoint(eager=True)
    writable = adjacency.where(~S.unwritable_graph_title(F.col("title")))
    write_text_lines(writable.select(S.graph_text_line().alias("line")), out_dir)
    return adjacency


def graph_text_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``title, line``: the dump's graph as graph text lines a ranking run can resume from.

    Lines go to ``out_dir/lines`` (replaced). Titles holding a tab, ``|``,
    ``]]`` or a line break, and the root's ``[]``, cannot be written; they get
    no row, are left out of other pages' links and are listed in
    ``out_dir/rejected``."""
    out_dir = out_dir or scratch_dir(spark, "graph-lines")
    graph, bad = dump_graph(spark, folder), S.unwritable_graph_title
    kept = G.LinkGraph(graph.nodes.where(~bad(F.col("title"))), graph.edges.where(~bad(F.col("dst"))))
    lines = kept.adjacency_lists().select("title", S.graph_text_line().alias("line")).checkpoint(eager=True)
    write_text_lines(lines, f"{out_dir}/lines")
    graph.nodes.where(bad(F.col("title"))).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return lines
