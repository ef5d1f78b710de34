"""Tokenize texts chunk by chunk, each distinct chunk once.

A chunk is a piece of text that the tokenizer treats alike wherever it stands, such
as a word. Most chunks of a corpus are repeats, so remembering their ids saves most
of the tokenizer's work without changing its result.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from functools import cache

#: White space as tokenizers see it. Python's own class holds four control characters more.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: For tokenizers that drop white space: every run of other characters.
WORDS = rf"[^{WHITE}]+"
#: For byte-level tokenizers: such a run with the space before it, and white space as they divide it.
SPACED_WORDS = rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
#: A word without the plain punctuation behind it, then the rest. An apostrophe may belong to the
#: letters after it and a mark to the letter before, so words with these stay whole.
PARTS = r"(?s) ?[^\W\d_]++(?=[!-&(-/:-@\[-`{-~]*+\Z)|.+"
#: How many chunks a worker remembers before it starts afresh, and the longest it remembers.
REMEMBERED, LONGEST = 500_000, 64
#: Characters that Python's ``split`` takes for white space, but tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def words(text: str) -> list[str]:
    """What ``WORDS`` finds, sooner."""
    return re.findall(WORDS, text) if any(sign in text for sign in SEPARATORS) else text.split()


class ChunkTokenizer:
    """The tokenizer in ``path``, applied to the chunks that ``pattern`` finds.

    Strings of special tokens inside texts are plain text where ``plain`` is set. ``lower`` says
    that the tokenizer ignores case, so that a word is tokenized once for all its spellings."""

    def __init__(self, path: str, pattern: str, plain: bool = False, lower: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.chunks = words if pattern == WORDS else re.compile(pattern).findall
        self.known = Chunks(self.tokenizer, lower)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers, without special tokens."""
        found = []
        for text in texts:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found.append(b"".join(map(self.known.__getitem__, self.chunks(text))))
        return found


class Chunks(dict):
    """The token ids of chunks, found when they are first asked for.

    Preparing a text costs a tokenizer more than dividing it into tokens. How it prepares Latin
    letters is therefore looked up once for each letter, and words of these go straight to its model."""

    def __init__(self, tokenizer, lower: bool):
        super().__init__()
        self.tokenizer, self.divide, self.lower, self.parts = tokenizer, tokenizer.model.tokenize, lower, re.compile(PARTS).findall
        prepared = {letter: self.prepared(letter) for letter in map(chr, range(0x41, 0x250)) if letter.isalpha()}
        self.letters = {ord(letter): pieces[0] for letter, pieces in prepared.items() if len(pieces) == 1}
        self.is_word = re.compile(f" ?[{''.join(map(chr, self.letters))}]+").fullmatch if self.letters else lambda chunk: None
        spaced = self.prepared(" a")
        if len(spaced) == 1 and ord("a") in self.letters:
            self.letters[ord(" ")] = spaced[0].removesuffix(self.letters[ord("a")])

    def prepared(self, text: str) -> list[str]:
        """The pieces of ``text`` that the tokenizer's model gets to see."""
        normalizer, divider = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in divider.pre_tokenize_str(text)] if divider else [text]

    def __missing__(self, chunk: str) -> bytes:
        if self.is_word(chunk):
            spelled = chunk.lower() if self.lower else chunk
            found = self[spelled] if spelled != chunk else packed([token.id for token in self.divide(chunk.translate(self.letters))])
        elif len(parts := self.parts(chunk)) > 1:
            found = b"".join([self[part] for part in parts])
        else:
            found = packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(chunk) <= LONGEST:
            self[chunk] = found
        return found


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def chunk_tokenizer(path: str, pattern: str, plain: bool = False, lower: bool = False) -> ChunkTokenizer:
    """One tokenizer for all tasks of a worker."""
    return ChunkTokenizer(path, pattern, plain, lower)


def encode_chunks(texts: Iterable[str], path: str, pattern: str, plain: bool = False, lower: bool = False) -> list[bytes]:
    """Each text's token ids by the tokenizer in ``path``; see :class:`ChunkTokenizer`."""
    return chunk_tokenizer(path, pattern, plain, lower).encode(texts)
