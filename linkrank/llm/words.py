"""Vectorized word splitting and hashing over many texts at once, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that belong to words in lower-cased UTF-8 text: digits, a-z and every non-ASCII byte.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible shift-multiply mix)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(data: bytes, *prefixes: int) -> tuple[np.ndarray, ...]:
    """Start offset and 64-bit hash of every word in lower-cased UTF-8 ``data``.

    For each length in ``prefixes``, hashes of the words cut to so many bytes follow."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = WORD_BYTES[codes]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(codes)), out=total[1:])
    scale = _power_table(BASE_INVERSE, len(codes) + 1)[starts]
    cuts = [ends, *(np.minimum(ends, starts + length) for length in prefixes)]
    return starts, *(mix((total[cut] - total[starts]) * scale) for cut in cuts)


def chunks(rows: Iterator[tuple[object, bytes]], size: int, overlap: int) -> Iterator[tuple[list, bytes, np.ndarray]]:
    """Join texts into blocks of about ``size`` bytes.

    Yields the keys, the joined bytes and the offset at which each text starts.
    A longer text is cut at spaces into several pieces under its own key, each
    repeating the last ``overlap`` bytes of the one before."""
    keys, parts, total = [], [], 0
    for key, text in rows:
        at = 0
        while True:
            end = len(text) if len(text) - at <= size + overlap else text.rfind(b" ", at + size, at + size + overlap)
            end = at + size + overlap if end < 0 else end
            keys.append(key)
            parts.append(text[at:end])
            total += end - at + 1
            if total >= size:
                yield keys, b"\n".join(parts), _offsets(parts)
                keys, parts, total = [], [], 0
            if end >= len(text):
                break
            at = end - overlap
    if keys:
        yield keys, b"\n".join(parts), _offsets(parts)


def texts_of_words(rows: Iterator[tuple[object, bytes]], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, so many texts at a time that they take about ``size`` bytes.

    Yields the texts' keys, the hashes, and for each word the number of its text. A
    longer text comes alone; its words are hashed a piece at a time, cut between words."""
    keys, parts, total = [], [], 0

    def joined() -> tuple[list, np.ndarray, np.ndarray]:
        starts, words = hashed_words(b"\n".join(parts))
        return keys, words, np.searchsorted(_offsets(parts), starts, side="right") - 1

    for key, text in rows:
        if len(text) > size:
            words = np.concatenate([hashed_words(piece)[1] for piece in _pieces(text, size)])
            yield [key], words, np.zeros(len(words), np.int64)
            continue
        keys.append(key)
        parts.append(text)
        total += len(text) + 1
        if total >= size:
            yield joined()
            keys, parts, total = [], [], 0
    if keys:
        yield joined()


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in pieces of ``size`` bytes or slightly more, none of which cuts a word."""
    at = 0
    while at < len(text):
        between = NO_WORD.search(text, at + size)
        end = between.start() if between else len(text)
        yield text[at:end]
        at = end


def _offsets(parts: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return np.cumsum(lengths) - lengths
