"""Global order with positions, and top-k.

A total sort is range-partitioned by Spark, so no single task receives all
rows. Positions are then numbered without a single-partition window: the
sorted rows are checkpointed (so every later read sees the same partitions),
each partition's row count is fetched (one number per partition), and a row's
position is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import work_dir


#: Parts in which a group is thinned out before its rows meet.
PARTS = 64


def with_positions(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``bigint`` position following ``order`` (which must be total)."""
    work_dir(frame.sparkSession)
    ordered = frame.orderBy(*order).checkpoint(eager=True)
    counts = {
        r["pid"]: r["rows"]
        for r in ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    parts = ordered.rdd.getNumPartitions()
    offsets = [0, *itertools.accumulate(counts.get(p, 0) for p in range(parts))][:parts]
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1) if parts else F.lit(0)
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ordered.withColumn(name, (offset + local + 1).cast("long"))


def top_k(frame: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``int`` position.

    Spark plans ``orderBy().limit()`` as a distributed partial top-k; only the
    ``k`` survivors meet in one task to be numbered."""
    if k <= 0:
        return frame.limit(0).withColumn(name, F.lit(None).cast("int"))
    best = frame.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(frame: DataFrame, group: list[str], order: list[Column], depth: str, spread: str, name: str = "position") -> DataFrame:
    """The first rows of each group, as many as its own column ``depth`` says, with a 1-based ``int`` position.

    Each group is first thinned out in parts dealt by the column ``spread``, so
    the task that numbers a group gets no more than ``PARTS`` times its depth."""
    part = F.pmod(F.xxhash64(spread), F.lit(PARTS)).alias("part")
    place = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    thinned = frame.withColumn(name, place.cast("int")).where(F.col(name) <= F.col(depth))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return thinned.withColumn(name, place.cast("int")).where(F.col(name) <= F.col(depth))


#: Depths up to which each task drops rows too deep for any group before they move.
SHALLOW = 1000


def top_per_shallow_group(frame: DataFrame, group: list[str], order: list[Column], depth: str, spread: str, deepest: int, name: str = "position") -> DataFrame:
    """As :func:`top_per_group`, for a known largest ``depth``.

    Every task keeps the ``deepest`` first rows of a group alone, so hardly more than the result
    moves. Groups deeper than ``SHALLOW`` are thinned out in parts, without deepening the others."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    few = frame.where(F.col(depth) <= SHALLOW).withColumn(name, place).where(F.col(name) <= min(deepest, SHALLOW))
    few = few.where(F.col(name) <= F.col(depth))
    if deepest <= SHALLOW:
        return few
    return few.unionByName(top_per_group(frame.where(F.col(depth) > SHALLOW), group, order, depth, spread, name))


def top_k_per_group(frame: DataFrame, group: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``int`` position.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group holding most rows still sends only ``k`` rows per task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return frame.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
