"""Near-duplicate vectors by a pigeonhole join over blocks of rotated dimensions.

Two unit vectors of cosine ``c`` lie at squared distance ``2 - 2c``. After a
rotation their dimensions are split into blocks, and in at least one block the
squared distance is at most the block's proportional share. Each block is range
joined under that share on a grid, and every pair found is verified by its full
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.groups import BLOCK, Forest, gathered, paired_blocks, pairs_by_lag, whole_groups
from linkrank.session import work_dir

#: Blocks of dimensions, and how many dimensions of a block the grid cuts.
BLOCKS, GRID_DIMENSIONS = 4, 6
#: Rows from which on a group is compared by matrix products, and rows compared with the others at once.
LARGE_GROUP, STRIPE = 24, 256
#: A cosine from a matrix product that is this close to the limit is worked out again for its pair alone.
DOUBT = 1e-9


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation; it spreads distances evenly over all dimensions."""
    return np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, dimensions)))[0]


def unit_rows(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones padded with zeros."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.diff(offsets)
    rows = np.zeros((len(vectors), dimensions))
    rows[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Grid:
    """Grid cells of each block of dimensions for pairs within ``squared`` distance of each other."""

    def __init__(self, dimensions: int, squared: float):
        self.blocks = np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))
        self.columns = np.full((len(self.blocks), max(map(len, self.blocks))), -1)
        for row, block in zip(self.columns, self.blocks, strict=True):
            row[: len(block)] = block
        self.reach = [np.sqrt(squared * len(b) / dimensions) + 1e-9 for b in self.blocks]
        self.width = max(2 / np.sqrt(dimensions), 2 * max(self.reach))

    def keys(self, group: np.ndarray, block: int, cells: np.ndarray) -> np.ndarray:
        key = group * np.int64(31) + block
        for column in cells.T:
            key = key * np.int64(6364136223846793005) + column + np.int64(1442695040888963407)
        return key

    def cell(self, values: np.ndarray) -> np.ndarray:
        return np.floor(values / self.width + 0.5).astype(np.int64)

    def cells(self, group: np.ndarray, turned: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, cell keys and ``guest``; a row near the upper edge of its cell is a guest in the next one too.

        ``guest`` has a bit for each dimension in which the row is one. Two rows within reach share the
        cell of the larger of their coordinates, the only one where no dimension has both as guests."""
        values = turned[:, self.blocks[block][:GRID_DIMENSIONS]]
        low, high = self.cell(values), self.cell(values + self.reach[block])
        rows, chosen, guest = np.arange(len(values)), low, np.zeros(len(values), np.int32)
        for d in range(values.shape[1]):
            more = np.flatnonzero(high[rows, d] > low[rows, d])
            extra = chosen[more].copy()
            extra[:, d] = high[rows[more], d]
            rows, chosen = np.concatenate([rows, rows[more]]), np.concatenate([chosen, extra])
            guest = np.concatenate([guest, guest[more] | 1 << d])
        return rows, self.keys(group[rows], block, chosen), guest

    def first_met(self, number: np.ndarray, turned: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that are within reach in no block before their ``number``, so that each pair counts in one block."""
        for block, values in enumerate(np.array_split(turned, len(self.blocks), axis=1)[:-1]):
            first = (number[left] <= block) | (squared_distance(values, left, right) > self.reach[block] ** 2)
            left, right = left[first], right[first]
        return left, right


def squared_distance(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    apart = values[left] - values[right]
    return np.einsum("ij,ij->i", apart, apart)


def similar_pairs(
    keys: np.ndarray, half: np.ndarray, guest: np.ndarray, values: np.ndarray, squared: np.ndarray, unit: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that meet among equal sorted ``keys``, with ``values`` within ``squared`` distance and ``unit`` vectors of at least this ``cosine``.

    Small groups are compared together, large ones by a matrix product each, some rows at a time."""
    begins, ends = np.searchsorted(keys, keys), np.searchsorted(keys, keys, side="right")
    few = np.flatnonzero(ends - begins <= LARGE_GROUP)
    exact = lambda left, right: np.einsum("ij,ij->i", unit[left], unit[right])
    for left, right in pairs_by_lag(keys[few], half[few]):
        left, right = few[left], few[right]
        met = guest[left] & guest[right] == 0
        left, right = left[met], right[met]
        near = squared_distance(values, left, right) <= squared[left]
        left, right = left[near], right[near]
        near = exact(left, right) >= cosine
        yield left[near], right[near]
    for begin in np.unique(begins[ends - begins > LARGE_GROUP]):
        for at in range(begin, ends[begin], STRIPE):
            product = unit[at : min(at + STRIPE, ends[begin])] @ unit[at : ends[begin]].T
            left, right = np.nonzero(np.triu(product >= cosine - DOUBT, 1))
            near = product[left, right] >= cosine + DOUBT
            left, right = left + at, right + at
            near[~near] = exact(left[~near], right[~near]) >= cosine
            near &= ((half[left] == 2) | (half[left] != half[right])) & (guest[left] & guest[right] == 0)
            left, right = left[near], right[near]
            near = squared_distance(values, left, right) <= squared[begin]
            yield left[near], right[near]


def vector_links(classes: DataFrame, dimensions: int, cosine: float, block: int = BLOCK) -> DataFrame:
    """``a, b, links`` between the distinct vectors of ``classes`` (``node, group, copies, embedding``).

    Rows without ``b`` hold how many rows ``a`` links with; rows with ``b`` are
    links that connect all that is connected. Pairs themselves are not returned."""
    grid = Grid(dimensions, 2 - 2 * cosine)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, group = batch["node"].to_numpy(), batch["group"].to_numpy()
            turned = unit_rows(batch["embedding"], dimensions) @ rotation(dimensions)
            for number in range(len(grid.blocks)):
                rows, keys, guest = grid.cells(group, turned, number)
                part = [pa.array(node[rows]), pa.array(keys), pa.array(guest), pa.array(np.full(len(rows), number, np.int32))]
                yield pa.RecordBatch.from_arrays(part, ["node", "key", "guest", "block"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 5_000):
            node, group, number, copies = (table[c].to_numpy() for c in ("node", "group", "block", "copies"))
            unit = unit_rows(table["embedding"].combine_chunks(), dimensions)
            turned = unit @ rotation(dimensions)
            columns = grid.columns[number]
            own = np.where(columns >= 0, np.take_along_axis(turned, columns, 1), 0.0)
            reach = np.array(grid.reach)[number] ** 2
            forest, linked = Forest(len(node)), np.zeros(len(node), np.int64)
            key, half, guest = (table[c].to_numpy() for c in ("key", "half", "guest"))
            for left, right in similar_pairs(key, half, guest, own, reach, unit, cosine):
                same = group[left] == group[right]
                left, right = grid.first_met(number, turned, left[same], right[same])
                np.add.at(linked, left, copies[right])
                np.add.at(linked, right, copies[left])
                forest.join(left, right)
            left, right = forest.links()
            if len(left):
                yield batch(node[left], node[right], np.zeros(len(left), np.int64))
            some = np.flatnonzero(linked)
            if len(some):
                yield batch(node[some], None, linked[some])

    def batch(a: np.ndarray, b: np.ndarray | None, count: np.ndarray) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
        return pa.RecordBatch.from_arrays([pa.array(a), other, pa.array(count)], ["a", "b", "links"])

    found = classes.select("node", "group", "embedding").mapInArrow(cells, "node long, key long, guest int, block int").checkpoint()
    met = gathered(paired_blocks(found, "key", "node", block).join(classes, "node"), "key")
    return met.mapInArrow(links, "a long, b long, links long")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows of equal, non-null label and length link when their cosine is at least
    ``cosine``; equal vectors link too. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable and ``kept`` marks
    the row that carries it. Null, empty and zero vectors and those with null or
    non-finite components link with nothing. Repeated rows count as rows of
    their own. An empty table gives an empty result; other columns are ignored."""
    work_dir(vectors.sparkSession)
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    good = rows.where("usable")
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = classes.withColumn("node", F.coalesce("first", F.xxhash64("label", "embedding")))
    classes = classes.withColumn("group", F.xxhash64("label", F.size("embedding"))).checkpoint()
    dimensions = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    found = vector_links(classes.select("node", "group", "copies", "embedding"), dimensions, cosine).checkpoint()
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b is not null").select("a", "b"))
    classes = (
        classes.join(counts, F.col("node") == F.col("a"), "left")
        .drop("a")
        .join(parts.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
        .checkpoint()
    )
    single = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.union(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
