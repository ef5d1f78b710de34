"""A manifest that proves each row of a dataset by hashes: trees of rows, one per group, under one root.

Every eight neighbouring nodes of a level hash to one node of the next. The root
stands for the whole dataset, and a row's proof is the list of hashes beside its
path to the root, so anybody who knows the root can check one row without the others.

Proofs come from pointer jumping. Each run of eight nodes starts with a pointer to
the run above it and the hashes beside that one step. A self-join then replaces
every pointer by its target's pointer and appends the target's hashes, which
doubles the distance covered, so a tree of any height takes a handful of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.order import with_positions
from linkrank.session import work_dir

#: How many neighbouring nodes hash to one.
WIDTH = 8
#: The number of the tree whose leaves are the roots of all others.
TOP = -1
#: Joins send their targets to every task up to so many rows, each of at most a few kilobytes.
FEW_RUNS = 4096
#: Runs for which a task is worth starting. Upper levels have few, whatever the number of partitions.
RUNS_PER_TASK = 20_000


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row's fields as lowercase hex. A null counts as ``-``, any other value as its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``tree`` (its group's number), ``place`` in the group and the group's ``size``, counted from 0.

    ``rows`` has ``group``, ``order`` and ``hash``. The sort deals a large group out to
    many tasks; places come from the few stretches that groups form in partitions."""
    rows = rows.checkpoint()  # the sort reads its input twice
    ordered = rows.orderBy(F.asc_nulls_first("group"), F.asc_nulls_first("order"), "hash").checkpoint()
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    stretches = ordered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    groups = stretches.groupBy(F.col("group").alias("name")).agg(F.sum("rows").alias("size"))
    groups = with_positions(groups, [F.asc_nulls_first("name")], "tree")
    earlier = F.sum("rows").over(Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = stretches.withColumn("shift", F.coalesce(earlier, F.lit(0)) - F.col("first"))
    shifts = shifts.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("name", F.col("part").alias("of"), "shift", "size", (F.col("tree") - 1).alias("tree"))
    found = ordered.join(shifts, (F.col("part") == F.col("of")) & F.col("group").eqNullSafe(F.col("name")))
    return found.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "hash", "item")


def levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level of all trees in ``nodes``, lowest first.

    ``nodes`` has ``tree, place, size, hash, item``. A run has its own ``id`` (tree, height, place),
    the ``nodes`` in it (``hash, item``), its ``hash``, whether it is ``last`` in its tree, and ``size``,
    the number of nodes on its level. A tree of one node has one run, which takes that node's hash."""
    found = []
    most, total = nodes.groupBy("tree").agg(F.max("size").alias("size")).agg(F.max("size"), F.sum("size")).first()
    most, total = most or 0, total or 0
    while not found or most > 1:
        member = F.struct(F.col("place").alias("at"), "hash", "item")
        runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("run")).agg(F.sort_array(F.collect_list(member)).alias("nodes"))
        own = F.when(F.col("size") == 1, F.col("nodes")[0]["hash"]).otherwise(F.sha2(F.array_join("nodes.hash", ""), 256))
        name = F.struct("tree", F.lit(len(found)).alias("height"), F.col("run").alias("place"))
        found.append(runs.select(name.alias("id"), "nodes", own.alias("hash"), (F.col("size") <= WIDTH).alias("last"), "size"))
        total = -(-total // WIDTH)
        found[-1] = found[-1].coalesce(1 + total // RUNS_PER_TASK).checkpoint()
        above = found[-1].where("not last")
        nodes = above.select("id.tree", "id.place", F.ceil(F.col("size") / WIDTH).alias("size"), "hash", F.col("id").alias("item"))
        most = -(-most // WIDTH)
    return found


def members(runs: DataFrame) -> DataFrame:
    """``run, item, hash, steps``: each node of the runs, with the hashes beside it as a path of one step.

    The only node of a tree is its root already: its path has no step."""
    hashes = F.col("nodes.hash")

    def beside(node: Column, i: Column) -> Column:
        sides = F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"), F.array_join(F.slice(hashes, i + 2, F.lit(WIDTH)), "").alias("right")
        return F.struct(node["item"].alias("item"), node["hash"].alias("hash"), F.struct(*sides).alias("step"))

    each = runs.select("id", "size", "last", F.explode(F.transform("nodes", beside)).alias("node"))
    steps = F.when(F.col("size") == 1, F.expr("slice(array(node.step), 1, 0)")).otherwise(F.array("node.step"))
    return each.select(F.col("id").alias("run"), "last", "node.item", "node.hash", steps.alias("steps"))


def paths(runs: DataFrame) -> DataFrame:
    """``id, subroot, steps`` for every run below the root: the whole path from its hash to the root.

    ``runs`` holds those that have runs as their nodes. Pointers to the root are left out, so a
    path is done when its pointer ``up`` is null."""
    top = F.col("run.tree") == TOP
    subroot = F.when(top & (F.col("item.tree") != TOP), F.col("hash"))
    state = members(runs).select(F.col("item").alias("id"), F.when(~(top & F.col("last")), F.col("run")).alias("up"), subroot.alias("subroot"), "steps").checkpoint()
    distance, tasks = 1, 1 + state.count() // RUNS_PER_TASK
    while not state.where("up is not null").isEmpty():
        far = state.where((F.col("id.height") >= distance) | (F.col("id.tree") == TOP))
        far = far.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("subroot").alias("above"), F.col("steps").alias("more"))
        if far.limit(FEW_RUNS + 1).count() <= FEW_RUNS:  # few runs that many paths lead to
            far = F.broadcast(far)
        jumped = state.join(far, "up").select("id", F.col("next").alias("up"), F.coalesce("subroot", "above").alias("subroot"), F.concat("steps", "more").alias("steps"))
        state, distance = state.where("up is null").unionByName(jumped).coalesce(tasks).checkpoint(), 2 * distance
    return state.select("id", "subroot", "steps")


def proofs(rows: DataFrame, leaf: Column, group: Column, order: Column, **kept: Column) -> DataFrame:
    """One row per row of ``rows``: the ``kept`` columns, ``leaf``, ``subroot``, ``root`` and ``steps``.

    ``leaf`` is the row's hash. Rows of one ``group`` form a tree in ascending ``order``, with null
    first and equal values by their hash; the groups' subroots, ordered by group, form the top tree.
    ``steps`` lists the hashes left and right of the path from leaf to root, as joined text.
    An empty table has no rows and no root."""
    work_dir(rows.sparkSession)
    item = F.struct(*[column.alias(name) for name, column in kept.items()])
    leaves, *inner = levels(placed(rows.select(group.alias("group"), order.alias("order"), leaf.alias("hash"), item.alias("item"))))
    roots = [level.where("last").select("id", "hash") for level in (leaves, *inner)]
    subroots = reduce(DataFrame.union, roots)
    subroots = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("id.tree").alias("place"), "hash", F.col("id").alias("item")).checkpoint()
    top = levels(subroots.withColumn("size", F.lit(subroots.count())))
    root = top[-1].first()
    ways = paths(reduce(DataFrame.union, inner + top)).select(F.col("id").alias("run"), "subroot", F.col("steps").alias("more"))
    whole = F.concat("steps", "more").alias("steps")
    found = members(leaves).join(ways, "run")
    return found.select("item.*", F.col("hash").alias("leaf"), "subroot", F.lit(root and root["hash"]).cast("string").alias("root"), whole)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's hash leads to along ``steps``; it is the dataset's root only if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_text(steps: Column) -> Column:
    """All hashes of a proof, from leaf to root and left to right, as one text."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")
