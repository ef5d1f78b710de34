"""Token ids as compressed files: a range coder with one frequency table for the whole dataset.

Ids are coded by a static asymmetric numeral system (rANS). Every block holds whole
documents and is coded by itself, its ids dealt in turn to ``LANES`` coder states
whose output words interleave. At regular steps a block notes its states and its place in
the words, so that its parts can be decoded side by side, and a checksum guards its ids.

The files are Parquet with one row per block, so they can lie in any store that Spark
reaches, and a lost task rewrites only its own file. Beside them lie the frequency
table and the number of ids in each file, by which a reader finds where a file starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_dir

#: Frequencies add up to two to this power, which bounds the number of different ids.
BITS = 20
#: States a block's ids are dealt to, and the steps between two notes of them.
LANES, NOTE_STEPS = 32, 512
#: Ids from which on a block is closed, and blocks that are coded side by side.
BLOCK_IDS, BLOCKS = 65_536, 16
#: Texts whose ids are held in Python at once.
TEXTS_AT_ONCE = 500
#: States stay at or above this; below it, a word of 32 bits is read.
LOW = np.uint64(1 << 31)
WORD, SCALE = np.uint64(32), np.uint64(BITS)

BLOCK_TYPE = "part int, start long, ids long, doc_ids array<long>, lengths array<long>, crc32 long, states binary, places binary, words binary"
ENCODED_TYPE = "doc_id long, ids binary"
DECODED_TYPE = "part int, place long, doc_id long, ids binary"


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts``, adding up to ``2 ** BITS``: at least 1 where an id occurs, else 0."""
    counts = np.asarray(counts, float)
    used = counts > 0
    if used.sum() > 1 << BITS:
        raise ValueError(f"more than {1 << BITS} different ids")
    spare = (1 << BITS) - int(used.sum())
    found = used + np.floor(counts * (spare / max(counts.sum(), 1))).astype(np.int64)
    if used.any():
        found[np.argmax(counts)] += (1 << BITS) - found.sum()
    return found.astype(np.uint64)


class Coder:
    """Codes ids whose frequencies are ``scaled``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = np.append(np.asarray(frequencies, np.uint64), np.uint64(1 << BITS))  # the last one codes nothing: it keeps the state
        self.start = np.append(np.cumsum(self.frequency[:-1]) - self.frequency[:-1], 0).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(frequencies), dtype=np.uint32), self.frequency[:-1].astype(np.int64))

    def encode(self, blocks: list[np.ndarray]) -> list[tuple[bytes, bytes, bytes]]:
        """``states, places, words`` of each block of ids, all blocks coded side by side."""
        steps = max(-(-len(ids) // LANES) for ids in blocks)
        table = np.full((len(blocks), steps * LANES), len(self.frequency) - 1, np.uint32)
        for row, ids in zip(table, blocks, strict=True):
            row[: len(ids)] = ids
        table = table.reshape(len(blocks), steps, LANES)
        if (self.frequency == 0)[table].any():
            raise ValueError("an id has no frequency")
        state = np.full((len(blocks), LANES), LOW, np.uint64)
        words, written = np.zeros(table.shape, "<u4"), np.zeros(table.shape, bool)
        states = np.zeros((len(blocks), -(-steps // NOTE_STEPS), LANES), "<u8")
        for step in range(steps - 1, -1, -1):
            size, start = self.frequency[table[:, step]], self.start[table[:, step]]
            full = state >= size << np.uint64(63 - BITS)  # one more id would not fit
            words[:, step], written[:, step] = state & np.uint64(0xFFFFFFFF), full
            state = np.where(full, state >> WORD, state)
            rounds = state // size
            state = (rounds << SCALE) + (state - rounds * size) + start
            if step % NOTE_STEPS == 0:
                states[:, step // NOTE_STEPS] = state
        found = []
        for ids, own, wrote, noted in zip(blocks, words, written, states, strict=True):
            notes = -(-len(ids) // (LANES * NOTE_STEPS))
            places = np.concatenate([[0], np.cumsum(wrote.sum(axis=1))])[: notes * NOTE_STEPS : NOTE_STEPS]
            found.append((noted[:notes].tobytes(), places.astype("<u8").tobytes(), own[wrote].tobytes()))
        return found

    def decode(self, blocks: list[tuple[int, bytes, bytes, bytes]]) -> list[np.ndarray]:
        """The ids of blocks given as ``count, states, places, words``; all stretches between notes are decoded side by side."""
        stretches = [len(places) // 8 for _, _, places, _ in blocks]
        state = np.frombuffer(b"".join(b[1] for b in blocks), "<u8").reshape(-1, LANES).astype(np.uint64)
        words = np.frombuffer(b"".join(b[3] for b in blocks), "<u4").astype(np.uint64)
        words = np.append(words, np.zeros(LANES, np.uint64))  # what a lane past its last id may read
        first = np.repeat(np.cumsum([0, *(len(b[3]) // 4 for b in blocks[:-1])]), stretches)
        place = first + np.frombuffer(b"".join(b[2] for b in blocks), "<u8").astype(np.int64)
        found = np.zeros((len(state), NOTE_STEPS, LANES), "<u4")
        for step in range(min(NOTE_STEPS, max((-(-b[0] // LANES) for b in blocks), default=0))):
            slot = state & np.uint64((1 << BITS) - 1)
            ids = self.slots[slot]
            found[:, step] = ids
            state = self.frequency[ids] * (state >> SCALE) + slot - self.start[ids]
            empty = state < LOW
            at = place[:, None] + np.cumsum(empty, axis=1) - 1
            state = np.where(empty, state << WORD | words[np.clip(at, 0, len(words) - 1)], state)
            place = place + empty.sum(axis=1)
        ends = np.cumsum([0, *stretches])
        return [found[a:b].reshape(-1)[:count] for a, b, (count, *_) in zip(ends[:-1], ends[1:], blocks, strict=True)]


def narrowed(ids: bytes) -> bytes:
    """32-bit ids in half the room where 16 bits hold them all; a first byte says how many bytes each takes."""
    found = np.frombuffer(ids, "<u4")
    return b"\4" + ids if len(found) and found.max() >= 1 << 16 else b"\2" + found.astype("<u2").tobytes()


def widened(texts: list[bytes]) -> list[np.ndarray]:
    """The ids of ``narrowed`` texts."""
    return [np.frombuffer(ids, "<u2" if ids[0] == 2 else "<u4", offset=1) for ids in texts]


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a partition."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.concatenate([np.zeros(0, "<u2"), *widened(batch.column("ids").to_pylist())]))
        counts, own = (counts, own) if len(counts) >= len(own) else (own, counts)
        counts[: len(own)] += own
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "count"])


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The ``doc_id`` and ``ids`` of documents that share a block: as many as fill it, and one at least."""
    names, texts, size = [], [], 0
    for batch in batches:
        for name, ids in zip(batch.column("doc_id").to_pylist(), widened(batch.column("ids").to_pylist()), strict=True):
            names.append(name)
            texts.append(ids)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield names, texts
                names, texts, size = [], [], 0
    if names:
        yield names, texts


def encoded(batches: Iterator[pa.RecordBatch], frequencies: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A sorted partition of documents as rows of a token file."""
    from pyspark import TaskContext

    coder, part, start = Coder(frequencies), TaskContext.get().partitionId(), 0
    columns = [c.split()[0] for c in BLOCK_TYPE.split(", ")]
    for group in side_by_side(whole_blocks(batches), lambda block: sum(map(len, block[1]))):
        rows, joined = [], [np.concatenate(texts).astype("<u4") for _, texts in group]
        coded = coder.encode(joined)
        for (names, texts), ids, parts in zip(group, joined, coded, strict=True):
            rows.append((part, start, len(ids), names, [len(t) for t in texts], zlib.crc32(ids), *parts))
            start += len(ids)
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], columns)


def side_by_side(blocks: Iterable, size: Callable[[Any], int]) -> Iterator[list]:
    """Blocks in groups of ``BLOCKS``; one far longer than usual, which holds a single long document, stays alone."""
    group = []
    for block in blocks:
        alone = size(block) > 2 * BLOCK_IDS
        if group and (alone or len(group) == BLOCKS):
            yield group
            group = []
        if alone:
            yield [block]
        else:
            group.append(block)
    if group:
        yield group


def decoded(batches: Iterator[pa.RecordBatch], frequencies: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The documents of token file rows, each with its place among the ids of its file."""
    coder = Coder(frequencies)
    for group in side_by_side((row for batch in batches for row in batch.to_pylist()), lambda row: row["ids"]):
        found = coder.decode([(r["ids"], r["states"], r["places"], r["words"]) for r in group])
        for row, ids in zip(group, found, strict=True):
            if zlib.crc32(ids.tobytes()) != row["crc32"]:
                raise ValueError(f"the block at {row['start']} of part {row['part']} is damaged")
            ends = np.cumsum([0, *row["lengths"]])
            texts = [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            columns = [pa.array([row["part"]] * len(texts), pa.int32()), pa.array(row["start"] + ends[:-1], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row["doc_ids"], pa.int64()), pa.array(texts, pa.binary())], ["part", "place", "doc_id", "ids"])


def tokenized(docs: DataFrame, encode: Callable[[list[str]], list[bytes]], end: int | None = None, text: str = "text", narrow: bool = False) -> DataFrame:
    """``doc_id, ids``: each text's token ids as little-endian 32-bit integers, then the id ``end``. A null text counts as empty.

    With ``narrow``, ids are ``narrowed``."""
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in parts:
            ids = [found + last for found in encode([t or "" for t in batch.column("text").to_pylist()])]
            ids = [narrowed(own) for own in ids] if narrow else ids
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, ENCODED_TYPE)


def write(tokens: DataFrame, path: str) -> None:
    """Write ``doc_id, ids`` to the folder ``path``, in ascending ``doc_id`` order (null first, equal ids by content).

    ``path/blocks`` holds the blocks, one file for each range of documents, ``path/frequencies`` the
    table that all of them share, and ``path/parts`` the number of ids in each file. ``tokens`` is
    read twice, so it should be a table rather than a computation. Its different ids are bounded by
    the vocabulary, and so is the table of their counts that the driver scales."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [narrowed(own) for own in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    write_narrowed(tokens.select("doc_id", "ids").mapInArrow(run, ENCODED_TYPE), path)


def write_narrowed(tokens: DataFrame, path: str) -> None:
    """As :func:`write`, for ids that are ``narrowed``, so that sorting moves about half as much."""
    spark = tokens.sparkSession
    rows = tokens.select("ids").mapInArrow(counted, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["count"]
    table = [(i, int(f)) for i, f in enumerate(scaled(counts)) if f]
    spark.createDataFrame(table, "id long, frequency long").coalesce(1).write.mode("overwrite").parquet(f"{path}/frequencies")
    ordered = tokens.repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "ids")
    ordered.mapInArrow(partial(encoded, frequencies=read_frequencies(spark, path)), BLOCK_TYPE).write.mode("overwrite").parquet(f"{path}/blocks")
    sizes = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("ids").alias("ids"))
    sizes.coalesce(1).write.mode("overwrite").parquet(f"{path}/parts")


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    frequencies = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for row in rows:
        frequencies[row["id"]] = row["frequency"]
    return frequencies


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``path``; ``start`` counts the ids of all documents before it.

    A block whose ids do not match their checksum is an error."""
    blocks = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks")
    docs = blocks.mapInArrow(partial(decoded, frequencies=read_frequencies(spark, path)), DECODED_TYPE)
    earlier = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = spark.read.parquet(f"{path}/parts").select("part", F.coalesce(earlier, F.lit(0)).alias("before"))  # one row a file
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")


def write_texts(docs: DataFrame, encode: Callable[[list[str]], list[bytes]], path: str, end: int | None = None, text: str = "text") -> None:
    """Tokenize ``docs`` once and write them to ``path``; the ids are kept in the session's work folder in between."""
    kept = scratch_dir(docs.sparkSession, "token-ids")
    tokenized(docs, encode, end, text, narrow=True).write.option("compression", "zstd").parquet(kept)
    write_narrowed(docs.sparkSession.read.parquet(kept), path)
