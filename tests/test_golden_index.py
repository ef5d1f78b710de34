import math

import pytest

from linkrank.operators import pages as P
from linkrank.operators import terms as X
from tests.fixtures import GOLDEN_INDEX, GOLDEN_LINES, dump_frame


@pytest.fixture(scope="module")
def golden_pages(spark):
    return P.page_lines(dump_frame(spark, GOLDEN_LINES))


def test_inverted_index(golden_pages):
    index = {r.term: list(r.titles) for r in X.inverted_index(X.distinct_postings(golden_pages)).collect()}
    assert index == GOLDEN_INDEX


def test_tf_idf(spark, golden_pages):
    scores = {(r.term, r.title): r.score for r in X.tf_idf(X.term_counts(golden_pages)).collect()}
    assert scores[("apple", "D")] == pytest.approx(0.439310036, abs=1e-9)
    assert scores[("apple", "A")] == pytest.approx(0.219655018, abs=1e-9)
    assert scores[("apple", "D")] == pytest.approx(2 * math.log(5 / 3) * 0.43)


def test_tokens_and_offsets(spark):
    dump = dump_frame(spark, ["<page><title>A</title><text> Béla, the the</text></page>"])
    pages = P.page_lines(dump)
    tokens = [r.term for r in X.tokenize_pages(pages).orderBy("ordinal").collect()]
    assert tokens == ["B", "la", "the", "the"]
    offsets = {r.term: list(r.offsets) for r in X.term_offsets(pages).collect()}
    assert offsets == {"B": [1], "la": [3], "the": [7, 11]}


def test_entities_and_apostrophes(spark):
    dump = dump_frame(spark, ["<page><title>A</title><text>Béla don't x2y &amp; The the</text></page>"])
    tokens = [r.term for r in X.tokenize_pages(P.page_lines(dump)).orderBy("ordinal").collect()]
    assert tokens == ["B", "la", "don", "t", "x", "y", "amp", "The", "the"]


def test_index_summary(golden_pages):
    row = X.index_summary(X.term_counts(golden_pages)).first()
    assert row.terms == 10
    assert row.hot_term == "C" and row.hot_pages == 3
    assert row.empty_pages == 0
