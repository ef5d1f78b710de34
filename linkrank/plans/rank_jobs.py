"""Ranking jobs: PageRank over the dump, over saved files, and its parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.kv import has_line_break
from linkrank.functions.markup import link_targets
from linkrank.functions.ordering import exact_rank_desc_title_asc, rank_desc_title_asc, rank_sort_key
from linkrank.operators import rank as R
from linkrank.operators import saved as S
from linkrank.operators.graph import LinkGraph
from linkrank.operators.keyed import rank_table
from linkrank.operators.order import top_k, with_positions
from linkrank.operators.repair import repaired_graph
from linkrank.plans.common import dump_graph, dump_pages
from linkrank.session import scratch_dir, work_dir
from linkrank.sources import tables
from linkrank.sources.keyed_store import KeyedStore
from linkrank.sources.text import write_text_lines


def pagerank(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``title, rank`` after ``iterations`` rounds over the dump's graph."""
    return R.pagerank(dump_graph(spark, folder), iterations)


def rank_repaired_links(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``title, rank, repaired``: ranks over the dump's graph with its labelled, sectioned, padded or
    differently capitalised links repaired, and how many repaired links each page gets."""
    graph, received = repaired_graph(dump_graph(spark, folder))
    ranks = R.pagerank(graph, iterations).join(received, "title", "left")
    return ranks.select("title", "rank", F.coalesce("repaired", F.lit(0)).cast("long").alias("repaired"))


def rank_by_month(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``month, title, rank``: ranks over the dump as it stood at the end of each month in which a page was fetched.

    A month's snapshot has each title's latest line so far, with lines of unknown time as the
    earliest. The pages are parsed once, into what snapshots need of them."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    work_dir(spark)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("day")  # in UTC
    pages = dump_pages(spark, folder).select("title", "fetched_at", day, "line_id", link_targets(F.col("tail")).alias("targets")).checkpoint()
    month = F.trunc("day", "month").alias("month")
    parts = []
    for (first,) in pages.where("day is not null").select(month).distinct().orderBy("month").collect():
        so_far = pages.where(F.col("day").isNull() | (F.col("day") < F.add_months(F.lit(first), 1)))
        newest = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "line_id")
        latest = so_far.groupBy("title").agg(F.max_by("targets", newest).alias("targets"))
        ranks = R.pagerank(LinkGraph.from_targets(latest), iterations)
        parts.append(ranks.select(F.lit(first).alias("month"), "title", "rank"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "month date, title string, rank double")


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst, edges, contribution`` of the first iteration from seed ranks."""
    graph = R.prepare(dump_graph(spark, folder), materialize=False)
    return R.contributions(graph, R.seed_state(graph))


def accumulate_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``title, partial_rank`` of the first iteration, before dangling rank is shared."""
    graph = R.prepare(dump_graph(spark, folder), materialize=False)
    return R.accumulate(graph, R.seed_state(graph)).select("title", "partial_rank")


def dangling_mass(spark: SparkSession, folder: str, iterations: int = 0) -> DataFrame:
    """One row ``n, dangling, mass`` for the ranks after ``iterations`` rounds (0: seed ranks)."""
    graph = R.prepare(dump_graph(spark, folder))
    state = R.seed_state(graph).checkpoint(eager=True)
    if iterations > 0:
        for _, state in R.iterate(graph, iterations, materialize_last=True):
            pass
    graph.release()
    return state.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("mass"),
    )


def redistribute_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """``title, partial_rank, share, rank``: one full iteration from seed ranks."""
    graph = R.prepare(dump_graph(spark, folder), materialize=False)
    seed = R.seed_state(graph)
    partial = R.accumulate(graph, seed)
    share = R.dangling_share(seed)
    return partial.crossJoin(F.broadcast(share)).select(
        "title", "partial_rank", "share", (F.col("partial_rank") + F.col("share")).alias("rank")
    )


def pagerank_history(spark: SparkSession, folder: str, iterations: int = 1, out_dir: str | None = None) -> DataFrame:
    """``iteration, title, rank`` after every iteration, written to ``out_dir`` as
    Parquet partitioned by iteration and read back from there."""
    out_dir = out_dir or scratch_dir(spark, "history")
    history = R.pagerank_history(dump_graph(spark, folder), iterations)
    history.write.mode("overwrite").partitionBy("iteration").parquet(out_dir)
    saved = spark.read.parquet(out_dir)
    return saved.select(F.col("iteration").cast("int").alias("iteration"), "title", "rank")


def rank_change_per_iteration(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """``iteration, total_change, max_change, top_title`` for every iteration."""
    graph = R.prepare(dump_graph(spark, folder))
    previous = R.seed_state(graph).select("title", F.col("rank").alias("before"))
    rows = []
    for i, state in R.iterate(graph, iterations, materialize_last=True):
        moved = state.join(previous, "title").select("title", "rank", F.abs(F.col("rank") - F.col("before")).alias("change"))
        rows.append(
            moved.agg(
                F.lit(i).cast("int").alias("iteration"),
                F.sum("change").alias("total_change"),
                F.max("change").alias("max_change"),
                F.min_by("title", rank_sort_key()).alias("top_title"),
            )
        )
        previous = state.select("title", F.col("rank").alias("before"))
    graph.release()
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result


def top_ranked_pages(spark: SparkSession, folder: str, k: int = 10, iterations: int = 1) -> DataFrame:
    """``position, title, rank`` of the ``k`` best-ranked pages."""
    ranks = R.pagerank(dump_graph(spark, folder), iterations)
    return top_k(ranks, rank_desc_title_asc(), k).select("position", "title", "rank")


def sort_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``position, title, rank``: the loaded rank table ordered by rank, highest first."""
    ranks = rank_table(tables.rank_lines(spark, folder))
    return with_positions(ranks, exact_rank_desc_title_asc()).select("position", "title", "rank")


def _rank_line(title: str = "title", rank: str = "rank") -> F.Column:
    return F.concat(F.col(title), F.lit("\t"), F.col(rank).cast("string"))


def _writable_rank_title(title: F.Column) -> F.Column:
    return ~(title.contains("\t") | has_line_break(title))


def rank_text_lines(spark: SparkSession, folder: str, iterations: int = 1, out_dir: str | None = None) -> DataFrame:
    """``position, title, line``: rank file lines ``title<TAB>rank`` in rank order.

    Titles with a tab or a line break are rejected. The rank text is Spark's
    shortest decimal form of the double, which parses back to the same value.
    The lines are written to ``out_dir`` in position order: the positioned
    frame is range-partitioned and materialized, so part files follow each
    other in order without funnelling the lines through one task."""
    out_dir = out_dir or scratch_dir(spark, "rank-lines")
    ranks = R.pagerank(dump_graph(spark, folder), iterations).where(_writable_rank_title(F.col("title")))
    ordered = with_positions(ranks, rank_desc_title_asc()).select("position", "title", _rank_line().alias("line"))
    write_text_lines(ordered, out_dir)
    return ordered


def rank_pages(spark: SparkSession, folder: str, iterations: int = 1, out_dir: str | None = None) -> DataFrame:
    """Whole ranking job: dump -> graph -> ``iterations`` rounds -> sorted rank files.

    Rejects ``iterations`` below 1. Writes ``title<TAB>rank`` lines in
    position order to ``out_dir`` (part files in order). Returns
    ``position, title, rank``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    out_dir = out_dir or scratch_dir(spark, "ranks")
    ordered = with_positions(R.pagerank(dump_graph(spark, folder), iterations), rank_desc_title_asc())
    write_text_lines(ordered.where(_writable_rank_title(F.col("title"))).select(_rank_line().alias("line")), out_dir)
    return ordered.select("position", "title", "rank")


def resume_ranking(
    spark: SparkSession, folder: str, iterations: int = 1, out_dir: str | None = None, text_dir: str | None = None
) -> DataFrame:
    """Resume PageRank from saved graph files: their ranks are the start, their links the graph.

    Rejected graph lines are written to ``out_dir/quarantine`` and the new
    ranks as ``title<TAB>rank`` lines to ``out_dir/ranks``. The graph files in
    ``text_dir`` are read where it is given. Returns ``title, rank``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    out_dir = out_dir or scratch_dir(spark, "resume")
    lines = tables.graph_lines(spark, folder, text_dir)
    S.quarantine_graph_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    graph, start = S.saved_rank_graph(lines)
    ranks = R.pagerank(graph, iterations, initial=start).checkpoint(eager=True)
    write_text_lines(ranks.where(_writable_rank_title(F.col("title"))).select(_rank_line().alias("line")), f"{out_dir}/ranks")
    return ranks


def rank_saved_edges(spark: SparkSession, folder: str, iterations: int = 1, text_dir: str | None = None) -> DataFrame:
    """``title, rank``: PageRank over the graph stored in edge files, those in ``text_dir`` where it is given."""
    return R.pagerank(S.saved_edge_graph(tables.edge_lines(spark, folder, text_dir)), iterations)


def rank_nodes_and_links(nodes: DataFrame, links: DataFrame, iterations: int = 1) -> DataFrame:
    """``title, rank`` over any graph given as ``title`` nodes and ``src, dst`` links.

    Repeated links are repeated edges; links whose ends are not both nodes
    (nulls included) are broken and dropped."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    return R.pagerank(LinkGraph.from_links(nodes, links), iterations)


def restartable_pagerank(
    spark: SparkSession, folder: str, iterations: int = 1, state_dir: str | None = None
) -> DataFrame:
    """PageRank that saves every iteration and resumes from the last complete one.

    Each iteration's ranks are written to ``state_dir`` as a complete table
    version and committed only once fully written, so a stopped run never
    leaves a half-written iteration and two iterations are never mixed. A
    rerun with the same ``state_dir`` starts after the newest committed
    iteration (the graph is rebuilt from the dump; it is deterministic). The
    state belongs to the dump it was computed from: with another dump the job
    raises an error instead of mixing the two. Returns ``title, rank, completed``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    state_dir = state_dir or scratch_dir(spark, "pagerank-state")
    store = KeyedStore(spark, state_dir, "title")
    lines = tables.dump_lines(spark, folder)
    digest = lines.agg(F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_id", "value")).alias("digest"))
    if not store.latest_version():
        digest.write.mode("overwrite").parquet(f"{state_dir}/_input")
    elif digest.first() != spark.read.parquet(f"{state_dir}/_input").first():
        raise ValueError(f"the ranks saved in {state_dir} belong to another dump; choose another folder to start afresh")
    done = min(store.latest_version(), iterations)
    if done < iterations:
        graph = R.prepare(dump_graph(spark, folder))
        initial = store.read(done).select("title", "rank") if done else None

        def save(state: DataFrame, i: int) -> DataFrame:
            """Commit iteration ``i`` as table version ``i`` and continue from what was written."""
            store.write(state)
            return store.read(i)

        for _ in R.iterate(graph, iterations, initial=initial, materialize=save, start=done, materialize_last=True):
            pass
        graph.release()
    return store.read(iterations).select("title", "rank", F.lit(iterations).cast("int").alias("completed"))
