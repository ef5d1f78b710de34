"""Page markup parsing against a plain Python statement of the same rules, on random lines."""

import random
import re

from pyspark.sql import functions as F

from linkrank.functions import markup

# Made-up markup fragments for random test lines, including broken and nested markup.
FRAGMENTS = [
    "<title>", "</title>", "<text>", "</text>", '<text xml:space="preserve">', "<textarea>", "[[", "]]",
    "A", "b", "Béla", " ", "|", "#", "x2y", "\t", "&amp;", "don't", "<page>", "</page>",
]
BODY = re.compile(r"(?s)<text(?:\s[^>]*)?>(.*?)</text>", re.ASCII)


def expected(value):
    start = value.find("<title>")
    if start < 0:
        return None
    end = value.find("</title>", start + len("<title>"))
    if end < 0 or end == start + len("<title>"):
        return None
    title = value[start + len("<title>"):end]
    tail = value[end + len("</title>"):]
    found = BODY.search(value)
    body = found.group(1) if found else ""
    links = [piece.split("]]")[0] for piece in tail.split("[[")[1:]]
    return title, tail, body, links, re.findall("[a-zA-Z]+", body)


def test_random_lines_parse_as_stated(spark):
    rng = random.Random(7)
    values = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    values += ["<title>T</title>" + v for v in values[:200]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    value = F.col("value")
    got = frame.select(
        "line_id",
        markup.is_page(value).alias("page"),
        markup.title_of(value).alias("title"),
        markup.tail_of(value).alias("tail"),
        markup.body_of(value).alias("body"),
        markup.link_targets(markup.tail_of(value)).alias("links"),
        markup.terms_of(markup.body_of(value)).alias("terms"),
    ).collect()
    pages = 0
    for row in got:
        want = expected(values[row.line_id])
        assert row.page == (want is not None), values[row.line_id]
        if want is not None:
            pages += 1
            assert (row.title, row.tail, row.body, list(row.links), list(row.terms)) == want, values[row.line_id]
    assert pages > 100
