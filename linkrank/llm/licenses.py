"""Find license wording in texts by matching marked-up templates.

A template's words are mandatory unless marked: ``[[ ... ]]`` may be left out,
``{n}`` stands for up to ``n`` words of any kind, such as a holder's name. Each
template is compiled into a token automaton; a text has the license when the
automaton accepts a run of its words, so every mandatory word must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.llm.words import WORD_BYTES

#: Short phrases that name a license: label and words.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Longer wording with optional and replaceable parts: label and template.
TEMPLATES = (
    ("gpl", "licensed under the [[terms of the]] gnu general public license"),
    ("gpl-2", "gnu general public license [[as published by the free software foundation either]] version 2"),
    ("gpl-3", "gnu general public license [[as published by the free software foundation either]] version 3"),
    ("lgpl", "licensed under the [[terms of the]] gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license [[v]] 2 0"),
    ("cc-by-nc", "licensed under [[a]] creative commons attribution noncommercial {3} license"),
    ("cc-by", "licensed under [[a]] creative commons attribution [[{2} international]] license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files [[the software]] to deal in the software without restriction",
    ),
    ("isc", "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
    ),
)

#: Lower-cases A-Z and turns every byte outside words into a space.
TO_WORDS = bytes(b if WORD_BYTES[b] else 0x20 for b in (c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)))

SCAN = "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,score:double>"


class Automaton:
    """Token automaton of one template. State ``i`` waits for step ``i``; passing the last step accepts."""

    def __init__(self, label: str, template: str):
        self.label, self.steps, self.skips, opened = label, [], {}, []
        for token in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
            if token == "[[":
                opened.append(len(self.steps))
            elif token == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
            elif token[0] == "{":
                for _ in range(int(token[1:-1])):
                    self.skips.setdefault(len(self.steps), []).append(len(self.steps) + 1)
                    self.steps.append(None)
            else:
                self.steps.append(token.encode())
        fixed = next((i for i, step in enumerate(self.steps) if step is None or i in self.skips), len(self.steps))
        if not fixed:
            raise ValueError(f"a template must begin with a mandatory word: {template!r}")
        #: The words before the first marked part; a match can only begin where they stand.
        self.head = b" " + b" ".join(self.steps[:fixed]) + b" "
        self.fixed = fixed

    def reach(self, states: set[int]) -> set[int]:
        """The given states and those reached from them by leaving out optional parts."""
        waiting = list(states)
        while waiting:
            for target in self.skips.get(waiting.pop(), ()):
                if target not in states:
                    states.add(target)
                    waiting.append(target)
        return states

    def accepts(self, words: list[bytes], start: int) -> int | None:
        """How many words the match takes whose head stands at ``start``; None without a match."""
        states, at = self.reach({self.fixed}), start + self.fixed
        while len(self.steps) not in states:
            if not states or at == len(words):
                return None
            states = self.reach({s + 1 for s in states if self.steps[s] in (None, words[at])})
            at += 1
        return at - start

    def matches(self, words: list[bytes], text: bytes) -> list[tuple[int, int]]:
        """First word and number of words of every match; ``text`` has the words between single spaces."""
        found, word, seen, at = [], 0, 0, text.find(self.head)
        while at >= 0:
            word, seen = word + text.count(b" ", seen, at), at
            taken = self.accepts(words, word)
            if taken:
                found.append((word, taken))
            at = text.find(self.head, at + 1)
        return found


def scan(text: bytes | None, phrases: Sequence[Automaton], templates: Sequence[Automaton]) -> dict:
    """What ``license_scan`` returns for one text."""
    words = (text or b"").translate(TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    base = [(label.label, *match) for label in phrases for match in label.matches(words, joined)]
    more = [(label.label, *match) for label in templates for match in label.matches(words, joined)]
    covered = {word for _, start, count in base + more for word in range(start, start + count)}
    starts = [start for _, start, _ in base]
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted({label for label, *_ in base})),
        "labels": ",".join(sorted({label for label, *_ in base + more})),
        "score": len(covered) / max(len(words), 1),
    }


def license_scan(text: Column, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> Column:
    """License wording in a whole text, as a struct.

    ``n_words`` counts words (runs of digits, letters and non-ASCII characters,
    A-Z lower-cased); ``n_base``, ``first_word`` and ``last_word`` count and
    place the ``phrases``; ``base_labels`` and ``labels`` list what phrases, and
    phrases or templates, found; ``score`` is the share of the words that belong
    to license wording. A null or empty text has no words, no labels and score 0."""
    base, more = [Automaton(*p) for p in phrases], [Automaton(*t) for t in templates]

    @F.arrow_udf(SCAN)
    def scanned(texts: pa.Array) -> pa.Array:
        kinds = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
        kinds += [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
        return pa.array([scan(t.as_py(), base, more) for t in texts], pa.struct(kinds))

    return scanned(text.cast("binary"))
