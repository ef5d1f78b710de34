"""Searches of several words against a plain search over the same pages, one request at a time."""

from __future__ import annotations

import math
import random
import re

from linkrank.operators import pages as P
from linkrank.operators.corrections import suggest_corrections
from tests.fixtures import dump_frame

#: Made-up words and queries, with cases, signs and words that are no terms.
WORDS = ["a", "b", "The", "the", "car", "Béla", "x1"]
QUERIES = [
    None, "", "  ", "the", "THE  ", "\tthe a", "a AND b", "a OR b", "a -b", "-b", "-a OR b", "a OR OR b AND", "AND", "OR", "b a b", "car -the OR a b -car",
    "Béla", "la", "x1", "x", "or", "and OR a", "a -", "a --b", "a,b", "the K",
]


def made_up(spark):
    draw = random.Random(5)
    bodies = [(f"P{draw.randrange(25)}", " ".join(draw.choices([*WORDS, "and", "or", "k"], k=draw.randrange(12)))) for _ in range(60)]
    pages = P.page_lines(dump_frame(spark, [f"<title>{title}</title><text>{body}</text>" for title, body in bodies] + ["<title>Bare</title>"]))
    terms = {"Bare": []}
    for title, body in bodies:
        terms.setdefault(title, []).extend(t.lower() for t in re.findall("[a-zA-Z]+", body))
    rows = [(i, q, draw.choice([None, 0, -1, 1, 3, 100])) for i, q in enumerate(QUERIES * 3)]
    requests = spark.createDataFrame([*rows, rows[5], rows[5]], "request_id long, query string, k int")
    return pages, terms, rows, requests


def fold(word: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


def satisfied(query: str | None, terms: set[str]) -> bool:
    options, words = [], []
    for word in (query or "").split():
        if word == "OR":
            options.append(words)
            words = []
        elif word != "AND":
            words.append(fold(word))
    for words in [*options, words]:
        plain = [w for w in words if not w.startswith("-")]
        if plain and all(w in terms for w in plain) and not any(w[1:] in terms for w in words if w.startswith("-")):
            return True
    return False


def limit(k: int | None) -> int:
    return 10 if k is None else max(k, 0)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_a_comparison_with_every_term(spark):
    draw = random.Random(7)
    word = lambda most: "".join(draw.choice("abcAB") for _ in range(draw.randint(1, most)))
    terms = {word(9): draw.randint(1, 5) for _ in range(150)}
    queries = [None, "", " ", "é", "abcé", "\tabc ", "a b", *[word(10) for _ in range(150)], *[f" {t}\n" for t in list(terms)[:5]]]
    frequency = spark.createDataFrame(list(terms.items()), "term string, df long").checkpoint()
    requests = spark.createDataFrame([(i, q) for i, q in enumerate(queries * 2)], "request_id long, query string")
    for most in (0, 1, 2):
        expected = []
        for query in {q for q in queries if q is not None and q not in terms}:
            asked = query.strip(" \t\r\n").lower()
            near = [(n, -pages, term) for term, pages in terms.items() if (n := edits(asked, term.lower())) <= most and n < len(asked)]
            if near:
                n, pages, term = min(near)
                expected.append((query, term, n, -pages))
        assert sorted(map(tuple, suggest_corrections(frequency, requests, most).collect())) == sorted(expected) and expected
