"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes. Where both end a token at the same byte, the text
falls into groups of tokens that correspond. Most groups hold one token of each, so
the two lists of token ends mostly run in step at some shift between their indexes.
The alignment compares ever longer stretches of both lists at the current shift and
jumps over all that are equal; only where they part does it step through single
tokens until the ends meet again, which gives the next shift.

Both tokenizers end a token before a single space between words. So texts are aligned
word by word, and each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokenizers_by_chunk import LONGEST, REMEMBERED, SPACED_WORDS, WHITE, chunk_tokenizer
from linkrank.session import scratch_dir, work_dir

#: Pairs with more than this share of all links are at most as many as its inverse, so they fit every task.
COMMON_PAIRS = 200_000
#: Documents that are tokenized at a time.
DOCUMENTS = 200
#: How many token ends are first compared at once; most stretches are about so long.
STEP = 8

#: A word with the space before it. What lies between other white space stays with the word before.
SPACED_CHUNKS = rf"(?s) [^{WHITE}]++(?= [^{WHITE}]|\Z)|.+?(?:(?<=[^{WHITE}])(?= [^{WHITE}])|\Z)"

ALIGNED_TYPE = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<struct<pair:long,links:int>>"


@dataclass
class Pieces:
    """What each token id stands for: its bytes, their number, and its decimal text."""

    texts: list[bytes]
    sizes: np.ndarray = field(init=False)
    names: list[str] = field(init=False)

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.texts])
        self.names = [str(i) for i in range(len(self.texts))]


@cache
def byte_level_pieces(path: str) -> Pieces:
    """The tokens of a byte-level tokenizer, whose entries write every byte as one letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from 256 on
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    entries = chunk_tokenizer(path, SPACED_WORDS, True).tokenizer.get_vocab()
    texts = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        texts[number] = bytes(byte[letter] for letter in entry) if all(letter in byte for letter in entry) else entry.encode()
    return Pieces(texts)


@cache
def sentence_model(path: str):
    """A sentence-piece model and its tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    named = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return model, Pieces([bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in named])


def stretches(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Where two ascending lists with the same last value run in step: the indexes into both, and for how long."""
    found, i, j = [], 0, 0
    while i < len(a):
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        run, width = 0, STEP
        while width >= STEP and i + run < len(a):
            stretch = a[i + run : i + run + width]
            if stretch == b[j + run : j + run + width]:
                run += len(stretch)
                width *= 2
            else:
                width = STEP if width > STEP else 0
        if i + run < len(a):  # they part within the next few
            while a[i + run] == b[j + run]:
                run += 1
        found.append((i, j, run))
        i, j = i + run, j + run
    return found


def matching_ends(steps: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of indexes that ``stretches`` covers."""
    starts_a, starts_b, runs = np.array(steps, np.int64).reshape(-1, 3).T
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(starts_a, runs) + within, np.repeat(starts_b, runs) + within


def groups_text(names_a: list[str], names_b: list[str], steps: list[tuple[int, int, int]]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, given where the token ends run in step."""
    found, i, j = [], 0, 0
    for x, y, run in steps:
        found.append(",".join(names_a[i : x + 1]) + "|" + ",".join(names_b[j : y + 1]))
        i, j = x + run, y + run
        found += [one + "|" + other for one, other in zip(names_a[x + 1 : i], names_b[y + 1 : j], strict=True)]
    return ";".join(found)


class Aligner:
    """Aligns texts by the byte-level tokenizer in ``byte_path`` and the sentence-piece model in ``piece_path``."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encode, self.pieces_a = chunk_tokenizer(byte_path, SPACED_WORDS, True).encode, byte_level_pieces(byte_path)
        self.model, self.pieces_b = sentence_model(piece_path)
        across = any(b" " in piece.lstrip(b" ") for piece in self.pieces_b.texts)  # a token may hold the end of one word and the next
        self.chunks = (lambda text: [text]) if across else re.compile(SPACED_CHUNKS).findall
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """``n_a, n_b, n_groups, groups`` of each text, its different pairs and how often each is linked."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        divided = [self.chunks(" " + text) if text else [] for text in texts]
        fresh = list(set(chain.from_iterable(divided)).difference(self.known))
        self.known.update(zip(fresh, self.aligned(fresh), strict=True))
        found = []
        for chunks in divided:
            own = [self.known[chunk] for chunk in chunks]
            groups, pairs, n_a, n_b = zip(*own, strict=True) if own and None not in own else ((), (), (), ())
            pairs, links = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
            found.append((sum(n_a), sum(n_b), int(links.sum()), ";".join(groups), pairs, links))
        for chunk in fresh:
            if len(chunk) > LONGEST:
                del self.known[chunk]
        return found

    def aligned(self, chunks: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """Groups, pairs and numbers of tokens of each chunk, or None where a tokenizer does not give back its bytes."""
        tokens = zip(chunks, self.encode(chunks), self.model.encode([chunk[1:] for chunk in chunks], num_threads=1), strict=True)
        whole = {}
        for chunk, a, b in tokens:
            ids = np.frombuffer(a, "<u4").tolist()
            text = chunk.encode()
            if b"".join([self.pieces_a.texts[i] for i in ids]) == text == b"".join([self.pieces_b.texts[i] for i in b]):
                whole[chunk] = ids, b
        if not whole:
            return [None] * len(chunks)
        ids_a, ids_b = (list(chain.from_iterable(own)) for own in zip(*whole.values(), strict=True))
        a, b = np.array(ids_a), np.array(ids_b)
        steps = stretches(np.cumsum(self.pieces_a.sizes[a]).tolist(), np.cumsum(self.pieces_b.sizes[b]).tolist())
        at_a, at_b = matching_ends(steps)
        groups = groups_text([self.pieces_a.names[i] for i in ids_a], [self.pieces_b.names[i] for i in ids_b], steps).split(";")
        pairs = (a[at_a] << 32 | b[at_b]).tobytes()
        last = np.cumsum([len(own) for own, _ in whole.values()]) - 1  # a chunk's last token ends its last group
        ends = [0, *(np.searchsorted(at_a, last) + 1).tolist()]
        for (chunk, (own_a, own_b)), (start, end) in zip(whole.items(), pairwise(ends), strict=True):
            whole[chunk] = ";".join(groups[start:end]), pairs[8 * start : 8 * end], len(own_a), len(own_b)
        return [whole.get(chunk) for chunk in chunks]


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_path, piece_path)


def align(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, pairs`` for every document.

    A is the byte-level tokenizer in ``byte_path``, applied to a space and the text; B is the
    sentence-piece model in ``piece_path``, which adds that space itself. ``pairs`` counts the
    tokens of A and B that end together, each pair as ``a * 2**32 + b``. A text that is null or
    empty, or that one of the tokenizers does not give back byte for byte, has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                rows = aligner(byte_path, piece_path).align([t or "" for t in part.column("text").to_pylist()])
                n_a, n_b, n_groups, groups, pairs, links = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                counted = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(links).astype(np.int32))], ["pair", "links"])
                columns = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)] + [pa.array(groups), pa.ListArray.from_arrays(ends, counted)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, ALIGNED_TYPE)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each pair in all documents, and whether no other pair of its B token has more."""
    work_dir(aligned.sparkSession)
    counts = aligned.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.links").alias("count")).checkpoint()
    piece = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("most"))  # a row for each entry of B's vocabulary
    return counts.join(most, piece == F.col("piece")).select("pair", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()


def with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best``: the counts of a document's links, added up, and how many links are the best of their B token.

    ``aligned`` is written to the session's work folder and read from there, as it takes several looks."""
    spark = aligned.sparkSession
    kept = scratch_dir(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(kept)
    aligned = spark.read.parquet(kept)
    counts = pair_counts(aligned)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    common = F.col("count") * COMMON_PAIRS > total
    links = aligned.select("_row", F.explode("pairs").alias("p")).select("_row", "p.pair", "p.links")
    sums = [F.sum(F.col("count") * F.col("links")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best")]
    parts = [links.join(F.broadcast(counts.where(common)), "pair")]  # no pair of the other part is common enough to fill a task
    if not counts.where(~common).isEmpty():
        rare = links.join(F.broadcast(counts.where(common).select("pair")), "pair", "left_anti")
        parts.append(rare.join(counts.where(~common), "pair"))
    found = parts[0].groupBy("_row").agg(*sums)
    for part in parts[1:]:
        found = found.unionByName(part.groupBy("_row").agg(*sums))
    found = found.groupBy("_row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(found, "_row", "left").drop("_row").fillna(0, ["count_sum", "n_best"])
