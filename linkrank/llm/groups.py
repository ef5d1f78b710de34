"""Pair search inside groups of rows that share a key, without unbounded groups.

A group with more than ``block`` rows is cut into blocks by a hash of its rows,
and every two blocks meet as a group of their own. No task ever holds more than
two blocks of a key, however many rows share it, and every pair of rows still
meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2000


def paired_blocks(rows: DataFrame, key: str, member: str, block: int = BLOCK) -> DataFrame:
    """Rows of keys held by two or more rows, with a new ``key`` of bounded groups.

    ``rows`` is read twice, so it should be materialized or cheap to make.
    ``member`` tells rows of one key apart. The new column ``half`` is 2 where a
    group has one block, else 0 or 1: only rows of different halves are to be
    compared there, as rows of one block meet elsewhere."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("long")
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    spread = rows.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
    pair = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    half = F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    spread = spread.withColumn("half", half).withColumn(key, F.when(F.col("_blocks") == 1, F.col(key)).otherwise(pair))
    return spread.drop("_size", "_blocks", "_own", "_other")


def gathered(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt out and sorted by ``key``, so that each group lies together in one partition."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from a partition sorted by ``key``, none of which cuts a group."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if count < rows or keys[0] == keys[-1]:
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        held[-1] = batch.slice(0, cut)
        yield pa.Table.from_batches(held)
        held, count = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def pairs_by_lag(keys: np.ndarray, half: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of row numbers to compare among equal sorted ``keys``, one distance between the two rows at a time."""
    ends = np.searchsorted(keys, keys, side="right")
    left, lag = np.arange(len(keys)), 1
    while len(left := left[left + lag < ends[left]]):
        apart = (half[left] == 2) | (half[left] != half[left + lag])
        yield left[apart], left[apart] + lag
        lag += 1


class Forest:
    """Rows connected by links; ``label`` is the smallest row number that each row is connected with."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Connect rows. In each turn every tree with a link to a lower one hangs itself below it."""
        while len(left):
            a, b = self.label[left], self.label[right]
            fresh = a != b
            left, right, a, b = left[fresh], right[fresh], a[fresh], b[fresh]
            if len(left):
                root = np.arange(len(self.label))
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                self.label = root[self.label]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link for each row that is not the smallest of its tree, to that one."""
        rows = np.flatnonzero(self.label != np.arange(len(self.label)))
        return rows, self.label[rows]
