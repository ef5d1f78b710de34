"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.groups import BLOCK, Forest, gathered, paired_blocks, pairs_by_lag, whole_groups
from linkrank.session import work_dir

#: Shingles whose bits are summed at once.
SUMMED = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle counts as one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    width = min(shingle, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    counts, shingles = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, shingles, SUMMED):
        to = min(at + SUMMED, shingles)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > shingles).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a string column as ``bigint``."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def covering_masks(distance: int, seed: int = 7) -> list[int]:
    """Bit masks such that any two 64-bit values within ``distance`` bits agree under at least one.

    Every bit position gets a random non-zero vector of ``distance + 1`` bits.
    Every non-zero vector gives one mask: the positions whose vector is not
    orthogonal to it. The vectors of at most ``distance`` differing positions
    cannot span the space, so some mask leaves all of them out."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 1 << (distance + 1)) for _ in range(64)]
    masks = [
        sum(1 << bit for bit, vector in enumerate(vectors) if (vector & table).bit_count() % 2)
        for table in range(1, 1 << (distance + 1))
    ]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between distinct fingerprints within ``distance`` bits that connect all that are connected.

    ``prints`` has one ``bigint`` column ``fingerprint`` of distinct values and
    should be materialized. Each member of a group is linked with one other at
    most, so a dense group gives no more links than it has members."""
    masked = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(m)) for i, m in enumerate(covering_masks(distance))]
    rows = prints.select("fingerprint", F.explode(F.array(*masked)).alias("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            values = table["fingerprint"].to_numpy()
            forest = Forest(len(values))
            for left, right in pairs_by_lag(table["key"].to_numpy(), table["half"].to_numpy()):
                near = np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= distance
                forest.join(left[near], right[near])
            left, right = forest.links()
            if len(left):
                yield pa.RecordBatch.from_arrays([pa.array(values[left]), pa.array(values[right])], ["a", "b"])

    return gathered(paired_blocks(rows, "key", "fingerprint", block), "key").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a ``bigint``. Documents link when their fingerprints
    differ in at most ``distance`` bits; ``component_id`` is the smallest
    ``doc_id`` reachable by links, its own included. Null, empty and blank texts
    have fingerprint 0 and link like any other. Repeated rows stay as they are.
    A null ``doc_id`` is kept and never becomes a component id unless a
    component has nothing else. An empty table gives an empty result; columns
    of other names are ignored."""
    work_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(fingerprint_links(prints.select("fingerprint"), distance))
    prints = prints.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    first = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(prints.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def representatives(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns unchanged: that of the smallest ``doc_id``.

    Of repeated rows with that id one stays. Rows without an id stay, as nothing
    tells which of them to keep."""
    groups = near_duplicates(docs, doc_id, text, shingle, distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.join(kept, docs[doc_id] == kept["_kept"], "left_semi").dropDuplicates([doc_id])
    return named.unionByName(docs.where(F.col(doc_id).isNull()))
