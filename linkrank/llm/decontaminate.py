"""Find benchmark passages inside documents.

Every window of a document that is about as long as a benchmark item gets a
64-bit SimHash of its word pairs. Fingerprints are cut into four blocks; one within
``distance`` bits of an item's agrees with it in some block up to a quarter of
those bits, so looking up every block's close values finds all of them.

A passage may be alike enough and still have a fingerprint further off. But it
can't lack more than a certain share of the item's word shingles, so wherever one
of slightly more than that share occurs, the item is looked for as well. Around
each place found, every passage of the item's length is compared with the item by
the weighted overlap of their shingles, so no passage alike enough is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import BASE, hashed_words, mix, texts_of_words
from linkrank.session import work_dir

#: Texts are searched about this many bytes at a time, windows this many words at a time.
CHUNK, STRETCH = 1 << 20, 4096
#: Bytes of items searched for in one pass over the documents; more items take more passes.
PASS_BYTES = 4 << 20

LEAKS = "array<struct<item_id:bigint,similarity:double>>"


def window_size(pairs: int) -> int:
    """Word pairs in the windows searched for an item: its own, from 8 on rounded down to a multiple of 8.

    From 256 on the multiples grow with the item, so that long items of many lengths share few sizes."""
    return pairs if pairs < 8 else pairs - pairs % max(8, (1 << pairs.bit_length()) >> 5)


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of adjacent words, which tell passages apart where single common words would not."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


def window_prints(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``size, start, fingerprints`` of all windows of the given sizes, a stretch of starts at a time."""
    stretch = max(STRETCH, *sizes)
    for start in range(0, len(hashes), stretch):
        part = hashes[start : start + stretch + max(sizes) - 1]
        sums = {1: np.unpackbits(part.view(np.uint8)).reshape(-1, 64)}
        while 2 * max(sums) <= min(max(sizes), len(part)):
            half = max(sums)
            sums[2 * half] = np.add(sums[half][:-half], sums[half][half:], dtype=np.min_scalar_type(2 * half))
        for size in sizes:
            count = min(stretch, len(part) - size + 1)
            if count <= 0:
                continue
            at, total = 0, None
            for width, own in sums.items():
                if size & width:
                    total = own[at : at + count] if total is None else total + own[at : at + count]
                    at += width
            yield size, start, np.packbits(total > size // 2, axis=1).view(np.uint64)[:, 0]


def shingle_hashes(words: np.ndarray, shingle: int) -> np.ndarray:
    """Hashes of all runs of ``shingle`` words."""
    count = max(len(words) - shingle + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(shingle):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mix(total)


def best_overlap(text: np.ndarray, values: np.ndarray, counts: np.ndarray, starts: int, left: int) -> float:
    """Highest shared over joint weight of an item's shingles and those of an equally long passage of ``text``.

    The item has each of the sorted ``values`` as often as ``counts`` says. The
    first ``starts`` shingles of ``text`` are tried as the passage's start; it ends
    early where the document does, ``left`` shingles on."""
    length = int(counts.sum())
    kind = np.minimum(np.searchsorted(values, text), len(values) - 1)
    place = np.flatnonzero(values[kind] == text)
    place = place[np.argsort(kind[place], kind="stable")]
    kind = kind[place]
    # A shingle counts for passages that hold it, unless they hold as many equal ones before it as the item has.
    before = np.arange(len(place)) - counts[kind]
    full = np.where((before >= 0) & (kind[before] == kind), place[before], -1)
    first = np.maximum(full, place - length) + 1
    change = np.bincount(np.maximum(first, 0), minlength=len(text) + 1) - np.bincount(place + 1, minlength=len(text) + 1)
    shared = np.cumsum(change)[:starts]
    return float((shared / (length + np.minimum(length, left - np.arange(starts)) - shared)).max())


class Items:
    """Benchmark items indexed by the blocks of their fingerprints and by some of their shingles."""

    def __init__(self, items: list[tuple[int, bytes]], distance: int, shingle: int, similarity: float):
        self.distance, self.shingle, self.similarity = distance, shingle, similarity
        self.ids, self.shingles, self.prints, by_size, signs = [], [], [], {}, [np.zeros(0, np.uint64)]
        for item, text in items:
            words = hashed_words(text)[1]
            if len(words) >= shingle:
                pairs = word_pairs(words)
                size = window_size(len(pairs))
                by_size.setdefault(size, []).append(len(self.ids))
                self.ids.append(item)
                shingles = shingle_hashes(words, shingle)
                self.shingles.append(np.unique(shingles, return_counts=True))
                # A passage alike enough lacks at most a share of 1 - similarity, so it holds one of these.
                signs.append(np.unique(shingles[: int((1 - similarity) * len(shingles) + 1e-6) + 1]))
                self.prints.append(next(window_prints(pairs[:size], [size]))[2][0])
        self.lengths = np.array([counts.sum() for _, counts in self.shingles], np.int64)
        self.prints = np.array(self.prints, np.uint64)
        owners, signs = np.repeat(np.arange(-1, len(self.ids)), [len(own) for own in signs]), np.concatenate(signs)
        order = np.argsort(signs, kind="stable")
        self.signs, self.owners = signs[order], owners[order]
        self.some = np.zeros(1 << 20, bool)
        self.some[signs >> np.uint64(44)] = True
        flips = [sum(1 << b for b in bits) for n in range(distance // 4 + 1) for bits in combinations(range(16), n)]
        self.tables = {size: self._blocks(np.array(rows), np.array(flips, np.uint16)) for size, rows in by_size.items()}

    def _blocks(self, rows: np.ndarray, flips: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of 16 bits: whether a value is close to some item's, where its items start, the items."""
        tables = []
        for block in self.prints[rows].view(np.uint16).reshape(-1, 4).T:
            values = (block[:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange(65537))
            tables.append((np.diff(starts) > 0, starts, np.repeat(rows, len(flips))[order]))
        return tables

    def close(self, size: int, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window numbers and items whose fingerprints differ in at most ``distance`` bits, some of them repeatedly."""
        blocks = np.ascontiguousarray(prints.view(np.uint16).reshape(-1, 4).T)
        for values, (some, starts, items) in zip(blocks, self.tables[size], strict=True):
            windows = np.flatnonzero(some[values])
            first = starts[values[windows]]
            counts = starts[values[windows].astype(np.int64) + 1] - first
            windows = np.repeat(windows, counts)
            item = items[np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts - first, counts)]
            near = np.bitwise_count(prints[windows] ^ self.prints[item]) <= self.distance
            yield windows[near], item[near]

    def sharing(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the shingles that items are looked up by, and the items."""
        places = np.flatnonzero(self.some[shingles >> np.uint64(44)])
        first, last = (np.searchsorted(self.signs, shingles[places], side=side) for side in ("left", "right"))
        counts = last - first
        return np.repeat(places, counts), self.owners[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)]

    def places(self, words: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers near which an item may be found, and the items."""
        found = [self.sharing(shingles)]
        for size, at, prints in window_prints(word_pairs(words), sorted(self.tables)):
            found += ((at + windows, item) for windows, item in self.close(size, prints))
        places, items = map(np.concatenate, zip(*found, strict=True))
        return places, items


def leaks_in(texts: Iterator[tuple[int, bytes]], items: Items) -> dict[int, dict[int, float]]:
    """For each text's key, the items found in it with the best similarity of each."""
    found: dict[int, dict[int, float]] = {}
    if not items.ids:
        return found
    for keys, words, text in texts_of_words(texts, CHUNK):
        begins, ends = (np.searchsorted(text, np.arange(len(keys)), side=side) for side in ("left", "right"))
        shingles = shingle_hashes(words, items.shingle)
        place, item = items.places(words, shingles)
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        apart = (np.diff(item) != 0) | (np.diff(text[place]) != 0) | (np.diff(place) > items.lengths[item[1:]])
        firsts, lasts = (np.flatnonzero(edge[: len(place)]) for edge in (np.append(True, apart), np.append(apart, True)))
        for first, last in zip(firsts, lasts, strict=True):
            own, length = text[place[first]], items.lengths[item[first]]
            low, end = max(begins[own], place[first] - length), ends[own] - items.shingle + 1
            high = min(end, place[last] + length)
            if low < high:
                alike = best_overlap(shingles[low : min(end, high + length)], *items.shingles[item[first]], high - low, end - low)
                if alike >= items.similarity:
                    leaks = found.setdefault(keys[own], {})
                    leaks[items.ids[item[first]]] = max(alike, leaks.get(items.ids[item[first]], 0))
    return found


def benchmark_leaks(
    text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", similarity: float = 0.8, distance: int = 11, shingle: int = 5
) -> list[Callable[[], Column]]:
    """Makers of columns of ``array<struct<item_id, similarity>>``: the benchmark items found in ``text``.

    There is one for each ``PASS_BYTES`` of items, which reads its items when called.
    Finish the job of one column before making the next, and neither the driver nor a
    task holds more of them. An item is found where a passage shares ``similarity`` of
    the weight of its ``shingle``-word shingles. Items with fewer words than a
    shingle can't be told from ordinary prose and are left out. Words are
    compared without case and punctuation. Null and empty texts hold nothing."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.lower(F.col(item_text)).cast("binary").alias("text"))
    items = items.where("text is not null").distinct()
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) + 1

    def search(number: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        part, index = [(r["id"], bytes(r["text"])) for r in rows], []

        @F.arrow_udf(LEAKS)
        def found(texts: pa.Array) -> pa.Array:
            if not index:
                index.append(Items(part, distance, shingle, similarity))
            rows = ((i, t.as_py()) for i, t in enumerate(texts) if t.is_valid)
            leaks = leaks_in(rows, index[0])
            lists = [[{"item_id": k, "similarity": v} for k, v in leaks.get(i, {}).items()] for i in range(len(texts))]
            return pa.array(lists, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])))

        return found(F.lower(text).cast("binary"))

    return [partial(search, number) for number in range(passes)]


def finished(rows: DataFrame, passes: int) -> DataFrame:
    """The rows; where there are several passes computed now, so that the next one runs without this one's items."""
    if passes == 1:
        return rows
    work_dir(rows.sparkSession)
    return rows.checkpoint()


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity``: a row for each document row and benchmark item found in it.

    With a benchmark of several passes, the search runs when this is called."""
    searches, found = benchmark_leaks(F.col(text), benchmark), []
    for leaks in searches:
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.explode(leaks()).alias("leak")).select("doc_id", "leak.item_id", "leak.similarity")
        found.append(finished(rows, len(searches)))
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, columns unchanged.

    With a benchmark of several passes, the search runs when this is called. The documents are
    then written once, with a number for each row; a pass keeps only the numbers of rows in which it finds an item."""
    searches = benchmark_leaks(F.col(text), benchmark)
    if len(searches) == 1:
        return docs.where(F.size(searches[0]()) == 0)
    work_dir(docs.sparkSession)
    row = "_" + max(docs.columns, key=len)  # a name that no column has
    docs = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    found = [docs.where(F.size(leaks()) > 0).select(row).checkpoint() for leaks in searches]
    return docs.join(reduce(DataFrame.union, found), row, "left_anti").drop(row)
