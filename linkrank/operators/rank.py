"""PageRank over a resolved link multigraph.

With N nodes, damping d and out(u) the number of edges leaving u::

    r0(v) = 1.0
    D     = sum of r(u) over nodes u without out-edges
    r'(v) = (1 - d) + d * sum over edges u->v of r(u) / out(u) + d * D / N

Ranks sum to N.

Layout. The graph is prepared once: each distinct edge carries its weight
``links / out(src)`` and is hash-partitioned by ``(src, salt)``; the nodes are
hash-partitioned by title. Both are cached (memory, then disk), which keeps
their partitioning visible to later plans; a lost block is recomputed from the
checkpointed graph. An iteration moves only the rank state (one row per node)
to the edges, never the edges to the state: the state is repartitioned the
same way and joined partition by partition, and the only other shuffle is the
sum of contributions by target, which Spark combines map-side first and joins
to the cached nodes in place.

Skew. A source with a very large fan-out would put all its edges in one
task. Such a source gets ``salts > 1``: its edges are spread over that many
partitions by a hash of the target, and its rank row is copied once per salt.
The copies cost one row each, so the state that moves stays about N rows.

Scalars. N and D are computed inside the plan as a one-row aggregate that is
broadcast (its size is fixed), so an iteration needs no round trip through
the driver. Every state is checkpointed, which keeps the plan the same size
however many iterations run and lets a run survive lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph
from linkrank.session import work_dir

DAMPING = 0.85
# A source whose distinct out-edges exceed this many times the average
# partition's share of edges is split over several salts.
HOT_FACTOR = 4
HOT_FLOOR = 100_000
# Rounds after which settling ranks are compared with the round before, and how often rounds are mixed.
ROUNDS_BETWEEN_CHECKS = 5
MOST_MIXES = 12


@dataclass(frozen=True)
class RankGraph:
    """A link graph prepared for ranking.

    ``vertices``: ``title, out_degree, salts``, partitioned by ``title``.
    ``edges``: ``src, salt, dst, links, weight`` with ``weight = links /
    out_degree(src)``, partitioned by ``(src, salt)``. Both have
    ``partitions`` parts and are cached when materialized.
    """

    vertices: DataFrame
    edges: DataFrame
    partitions: int
    materialized: bool

    def release(self) -> None:
        """Drop the cached vertices and edges; plans that still use them recompute them."""
        if self.materialized:
            self.vertices.unpersist()
            self.edges.unpersist()


def prepare(
    graph: LinkGraph,
    partitions: int | None = None,
    materialize: bool = True,
    hot_fanout: int | None = None,
) -> RankGraph:
    """Weight, salt, partition and (unless ``materialize`` is false) checkpoint a graph.

    ``hot_fanout`` is the number of distinct out-edges above which a source
    is split; by default it is ``HOT_FACTOR`` times the average number of
    edges per partition, and never below ``HOT_FLOOR``. Single-pass uses,
    such as one iteration's contributions, skip the checkpoints."""
    spark = graph.nodes.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if materialize:
        work_dir(spark)
        graph = graph.materialized()
    fanout = graph.edges.groupBy("src").agg(
        F.sum("links").alias("out_degree"), F.count(F.lit(1)).alias("fanout")
    )
    if hot_fanout is None:
        if materialize:
            fanout = fanout.checkpoint(eager=True)
            total = fanout.agg(F.coalesce(F.sum("fanout"), F.lit(0)).alias("e")).first()["e"]
            hot_fanout = max(HOT_FLOOR, math.ceil(HOT_FACTOR * total / parts))
        else:
            hot_fanout = HOT_FLOOR
    salts = F.when(
        F.col("fanout") > hot_fanout, F.least(F.ceil(F.col("fanout") / F.lit(hot_fanout)), F.lit(parts))
    ).otherwise(F.lit(1))
    vertices = graph.nodes.join(fanout.withColumnRenamed("src", "title"), "title", "left").select(
        "title",
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce(salts, F.lit(1)).cast("int").alias("salts"),
    )
    if materialize:
        vertices = _cached(vertices.repartition(parts, "title"))
    senders = vertices.where(F.col("out_degree") > 0).select(F.col("title").alias("src"), "out_degree", "salts")
    edges = graph.edges.join(senders, "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt"),
        "dst",
        "links",
        (F.col("links") / F.col("out_degree")).alias("weight"),
    )
    if materialize:
        edges = _cached(edges.repartition(parts, "src", "salt"))
    return RankGraph(vertices, edges, parts, materialize)


def _cached(frame: DataFrame) -> DataFrame:
    """Cache ``frame`` in memory and on disk; the first plan that reads it fills the cache."""
    return frame.persist(StorageLevel.MEMORY_AND_DISK)


def seed_state(graph: RankGraph, initial: DataFrame | None = None) -> DataFrame:
    """``title, out_degree, salts, rank`` before the first iteration: 1.0, or ``initial`` ranks."""
    if initial is None:
        return graph.vertices.withColumn("rank", F.lit(1.0))
    start = initial.select("title", F.col("rank").cast("double").alias("rank"))
    return graph.vertices.join(start, "title", "left").select(
        "title", "out_degree", "salts", F.coalesce("rank", F.lit(1.0)).alias("rank")
    )


def _senders(graph: RankGraph, state: DataFrame) -> DataFrame:
    """``src, salt, rank``: one row per salt of every node with out-edges,
    partitioned like the edges so that the join moves no edge."""
    rows = state.where(F.col("out_degree") > 0).select(
        F.col("title").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        "rank",
    )
    return rows.repartition(graph.partitions, "src", "salt") if graph.materialized else rows


def contributions(graph: RankGraph, state: DataFrame, d: float = DAMPING) -> DataFrame:
    """``src, dst, edges, contribution``: the damped rank each distinct edge carries."""
    return graph.edges.join(_senders(graph, state), ["src", "salt"]).select(
        "src",
        "dst",
        F.col("links").cast("long").alias("edges"),
        (F.lit(d) * F.col("weight") * F.col("rank")).alias("contribution"),
    )


def accumulate(graph: RankGraph, state: DataFrame, d: float = DAMPING) -> DataFrame:
    """``title, out_degree, salts, partial_rank``: ``(1 - d) + d * sum of r(u)/out(u)``
    over in-edges, for every node, including those nothing links to.

    The sums are joined to the cached vertices, which are partitioned by
    title, so only the summed contributions move."""
    incoming = (
        graph.edges.join(_senders(graph, state), ["src", "salt"])
        .groupBy("dst")
        .agg(F.sum(F.col("weight") * F.col("rank")).alias("incoming"))
        .withColumnRenamed("dst", "title")
    )
    return graph.vertices.join(incoming, "title", "left").select(
        "title",
        "out_degree",
        "salts",
        (F.lit(1.0 - d) + F.lit(d) * F.coalesce("incoming", F.lit(0.0))).alias("partial_rank"),
    )


def totals(state: DataFrame) -> DataFrame:
    """One row: ``n`` nodes and ``mass``, the summed rank of nodes without out-edges."""
    return state.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("mass"),
    )


def dangling_share(state: DataFrame, d: float = DAMPING) -> DataFrame:
    """One row: ``share = d * D / N``, the part of the dangling rank each node receives."""
    return totals(state).select(
        F.when(F.col("n") > 0, F.lit(d) * F.col("mass") / F.col("n")).otherwise(F.lit(0.0)).alias("share")
    )


def step(graph: RankGraph, state: DataFrame, d: float = DAMPING) -> DataFrame:
    """One iteration: ``title, out_degree, salts, rank``."""
    share = dangling_share(state, d)
    return (
        accumulate(graph, state, d)
        .crossJoin(F.broadcast(share))
        .select("title", "out_degree", "salts", (F.col("partial_rank") + F.col("share")).alias("rank"))
    )


Materialize = Callable[[DataFrame, int], DataFrame]


def checkpointed(state: DataFrame, iteration: int) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's work folder."""
    return state.checkpoint(eager=True)


def iterate(
    graph: RankGraph,
    iterations: int,
    d: float = DAMPING,
    initial: DataFrame | None = None,
    materialize: Materialize = checkpointed,
    start: int = 0,
    materialize_last: bool = False,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(i, state_i)`` for i = start+1 .. iterations.

    Every yielded state except the last has been materialized, so later
    plans start from it; ``materialize_last`` materializes the last one too."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    state = seed_state(graph, initial)
    for i in range(start + 1, iterations + 1):
        state = step(graph, state, d)
        if i < iterations or materialize_last:
            state = materialize(state, i)
        yield i, state


def pagerank(
    graph: LinkGraph | RankGraph,
    iterations: int = 1,
    d: float = DAMPING,
    initial: DataFrame | None = None,
) -> DataFrame:
    """``title, rank`` after ``iterations`` rounds (at least 1), from 1.0 or ``initial`` ranks.

    The graph is parsed and checkpointed once, also for a single round:
    that is cheaper than letting one long plan re-read the input for its
    nodes, its edges and its totals."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    prepared = graph if isinstance(graph, RankGraph) else prepare(graph)
    state = None
    for _, state in iterate(prepared, iterations, d, initial, materialize_last=True):
        pass
    if prepared is not graph:
        prepared.release()
    return state.select("title", "rank")


def _side_by_side(rounds: list[DataFrame]) -> DataFrame:
    """``title, out_degree, salts, rank_0, rank_1, ...``: each page's ranks in successive rounds."""
    numbered = reduce(DataFrame.unionByName, [state.withColumn("round", F.lit(i)) for i, state in enumerate(rounds)])
    ranks = [F.max(F.when(F.col("round") == i, F.col("rank"))).alias(f"rank_{i}") for i in range(len(rounds))]
    return numbered.groupBy("title", "out_degree", "salts").agg(*ranks).checkpoint()


def _last_change(together: DataFrame, rounds: int) -> tuple[float, np.ndarray | None]:
    """The largest relative change of the last round, and the weights, adding up to 1, with which the
    changes of all rounds cancel out best: the least sum of squares, relative to the ranks."""
    moves = [(F.col(f"rank_{i}") - F.col(f"rank_{i - 1}")) / F.col(f"rank_{rounds}") for i in range(1, rounds + 1)]
    products = [F.sum(a * b) for a in moves for b in moves]
    change, *sums = together.agg(F.max(F.abs(F.col(f"rank_{rounds}") / F.col(f"rank_{rounds - 1}") - 1)), *products).first()
    if not change:
        return 0.0, None
    products = np.array(sums, float).reshape(rounds, rounds)
    weights = np.linalg.lstsq(products + np.eye(rounds) * 1e-14 * np.trace(products), np.ones(rounds), rcond=None)[0]
    return change, weights / weights.sum() if np.isfinite(weights).all() and weights.sum() else None


def settled_ranks(graph: LinkGraph | RankGraph, tolerance: float = 1e-4, d: float = DAMPING, initial: DataFrame | None = None) -> DataFrame:
    """``title, rank``: the ranks that further rounds no longer change, each within about ``tolerance`` of its limit.

    Starts from ``initial`` ranks (1.0 for pages without one); the closer they are, the fewer
    rounds it takes. What is still to come after a round is at most ``d / (1 - d)`` times its
    change, so rounds end when no rank changes by more than half the tolerance over that.

    Pages that link mainly to each other settle slowly. Between checks the last rounds are therefore
    mixed so that their changes cancel out as far as they can; after ``MOST_MIXES`` plain rounds finish the work."""
    prepared = graph if isinstance(graph, RankGraph) else prepare(graph)
    state, mixes = seed_state(prepared, initial).checkpoint(), 0
    while True:
        rounds = [state]
        for _ in range(ROUNDS_BETWEEN_CHECKS):
            rounds.append(step(prepared, rounds[-1], d).checkpoint())
        state, together = rounds[-1], _side_by_side(rounds)
        change, weights = _last_change(together, len(rounds) - 1)
        if change <= tolerance * (1 - d) / d / 2:
            break
        if mixes < MOST_MIXES and weights is not None:
            last = F.col(f"rank_{len(weights)}")
            mixed = sum((F.lit(float(w)) * F.col(f"rank_{i}") for i, w in enumerate(weights, 1)), F.lit(0.0))
            state = together.select("title", "out_degree", "salts", F.when(mixed > 0, mixed).otherwise(last).alias("rank")).checkpoint()
            mixes += 1
    if prepared is not graph:
        prepared.release()
    return state.select("title", "rank")


def pagerank_history(graph: LinkGraph | RankGraph, iterations: int = 1, d: float = DAMPING) -> DataFrame:
    """``iteration, title, rank`` for every iteration 1..iterations."""
    prepared = graph if isinstance(graph, RankGraph) else prepare(graph)
    parts = [
        state.select(F.lit(i).cast("int").alias("iteration"), "title", "rank")
        for i, state in iterate(prepared, iterations, d, materialize_last=True)
    ]
    if prepared is not graph:
        prepared.release()
    history = parts[0]
    for part in parts[1:]:
        history = history.unionByName(part)
    return history
