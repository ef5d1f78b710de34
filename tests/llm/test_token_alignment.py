"""Token groups of two tokenizers against a plain comparison of all token ends."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm import token_alignment as A

#: Made up to hold several scripts, bytes without a token of their own, and signs that a tokenizer changes.
TEXTS = [
    None, "", " ", "a", "Two  spaces\n\nand a line", "unbelievable, isn't it?", "naïve Straße ελληνικά 漢字 😀", "a▁b", "<|endoftext|> <s> <0x41>",
    "repeated words repeated words repeated words", "tab\tand\x00null", "word " * 5000, "repeated words",
]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70))
@settings(max_examples=300, deadline=None)
def test_matching_ends_are_the_common_values(a, b, end):
    a, b = sorted(a | {end}), sorted(b | {end})
    at_a, at_b = A.matching_ends(A.stretches(a, b))
    assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def test_long_stretches_are_followed_to_their_ends():
    for length in (1, 7, 8, 9, 24, 25, 500):
        a = [*range(length), length + 2, *range(length + 3, 3 * length + 5)]
        b = [*range(length), length + 1, *range(length + 3, 3 * length + 5)]
        assert A.stretches(a, b) == [(0, 0, length), (length + 1, length + 1, 2 * length + 2)]


def expected(texts: list, byte_path: str, piece_path: str) -> list[tuple]:
    """Counts and groups of each text, from the texts that single tokens decode to."""
    tokenizer, model = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    tokenizer.encode_special_tokens = True
    pieces_a, pieces_b = A.byte_level_pieces(byte_path).texts, A.sentence_model(piece_path)[1].texts
    found, counts = [], Counter()
    for text in texts:
        a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(pieces_a[i] for i in a) != whole or b"".join(pieces_b[i] for i in b) != whole:
            found.append((0, 0, [], ""))
            continue
        ends = [list(accumulate(len(p[i]) for i in ids)) for p, ids in ((pieces_a, a), (pieces_b, b))]
        groups, links, i, j = [], [], 0, 0
        where = {end: n for n, end in enumerate(ends[1])}
        for n, end in enumerate(ends[0]):
            if end in where:
                links.append((a[n], b[where[end]]))
                groups.append(",".join(map(str, a[i : n + 1])) + "|" + ",".join(map(str, b[j : where[end] + 1])))
                i, j = n + 1, where[end] + 1
        counts.update(links)
        found.append((len(a), len(b), links, ";".join(groups)))
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(count, best.get(b, 0))
    return [(n_a, n_b, len(links), groups, sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links)) for n_a, n_b, links, groups in found]


def test_groups_and_counts_equal_a_plain_comparison(spark, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    for common in (A.COMMON_PAIRS, 3):  # all pairs common, and nearly none
        monkeypatch.setattr(A, "COMMON_PAIRS", common)
        found = A.with_support(A.align(docs, *paths)).orderBy("doc_id").collect()
        assert [(r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["count_sum"], r["n_best"]) for r in found] == expected(TEXTS, *paths)
    assert A.with_support(A.align(docs.limit(0), *paths)).count() == 0


def test_a_repeated_word_is_aligned_once(monkeypatch):
    aligner = A.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    seen, aligned = [], aligner.aligned
    monkeypatch.setattr(aligner, "aligned", lambda chunks: seen.extend(chunks) or aligned(chunks))
    first = aligner.align(["one word and one more", "and one \n  word more"])
    assert sorted(seen) == [" and", " more", " one", " one \n  word", " word"]
    again = aligner.align(["one word and one more", "and one \n  word more"])
    assert len(seen) == 5 and [row[:4] for row in again] == [row[:4] for row in first]
