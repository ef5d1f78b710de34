"""Terms, postings and the inverted index.

Terms are maximal runs of ASCII letters in a page body, case kept; titles are
not indexed. Lines sharing a title form one page. The terms of a line travel
together in a few lists (:func:`page_terms`), so that bringing a page's terms
into one place moves about as much as its text, not a title with every term.
Only :func:`inverted_index` builds per-term lists, because that is its output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.session import shared_if_few

TF_IDF_FACTOR = 0.43  # fixed factor of the TF-IDF score; deliberately not 1 / ln 10


#: Parts into which the terms of a page are dealt, so that no task gets all lines of a title that very many share.
PAGE_PARTS = 8


def page_terms(pages: DataFrame, terms: Column, *others: str, blank: bool = False) -> DataFrame:
    """``title``, ``others``, ``part, term``: a row for each of ``terms``, those of one title and part in one task.

    Equal terms of a page are in the same part, so grouping by ``title, part, term`` takes no
    further shuffle. Terms hold letters only, so they move as one text. With ``blank``, a line without terms has one row with a null ``term``."""
    lines = pages.select("title", *others, F.coalesce(terms, F.array().cast("array<string>")).alias("terms"))
    own = lambda part: F.array_join(F.filter("terms", lambda term: F.pmod(F.xxhash64(term), F.lit(PAGE_PARTS)) == part), " ")
    parts = F.transform(F.sequence(F.lit(0), F.lit(PAGE_PARTS - 1)), lambda part: F.struct(part.alias("part"), own(part).alias("some")))
    dealt = lines.select("title", *others, (F.size("terms") == 0).alias("bare"), F.inline(parts))
    dealt = dealt.where((F.col("some") != "") | (F.col("bare") & (F.col("part") == 0)) if blank else F.col("some") != "")
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.select("title", *others, "part", "some").repartition(tasks, "title", "part")
    some = F.when(F.col("some") != "", F.split("some", " "))
    return dealt.select("title", *others, "part", (F.explode_outer if blank else F.explode)(some).alias("term"))


def tokenize_pages(pages: DataFrame) -> DataFrame:
    """``line_id, ordinal, title, term``: one row per term occurrence in a body."""
    return pages.select(
        "line_id", "title", F.posexplode(markup.terms_of(F.col("text"))).alias("pos", "term")
    ).select("line_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "title", "term")


def distinct_postings(pages: DataFrame, parts: bool = False) -> DataFrame:
    """``term, title``: one posting per term and page.

    Terms are deduplicated within each line before they move. With ``parts``, also ``part``:
    the postings of one title and part are in one task, so what joins them there need not move them."""
    found = page_terms(pages, F.array_distinct(markup.terms_of(F.col("text")))).distinct()
    return found.select("term", "title", *(["part"] if parts else []))


def postings_by_term(pages: DataFrame) -> DataFrame:
    """:func:`distinct_postings`, those of one term in one task, so that grouping them by term moves nothing more."""
    lines = pages.select(F.explode(F.array_distinct(markup.terms_of(F.col("text")))).alias("term"), "title")
    return gathered(lines)


def gathered(postings: DataFrame) -> DataFrame:
    """The distinct ``term, title`` of ``postings``, those of one term in one task."""
    return postings.select("term", "title").repartition("term").distinct()


def inverted_index(postings: DataFrame) -> DataFrame:
    """``term, titles, pages``: each term's distinct titles in ascending byte order."""
    return postings.groupBy("term").agg(F.sort_array(F.collect_list("title")).alias("titles")).select(
        "term", "titles", F.size("titles").cast("long").alias("pages")
    )


def document_frequency(postings: DataFrame) -> DataFrame:
    """``term, df``: how many distinct pages contain each term."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_frequency(pages: DataFrame) -> DataFrame:
    """``term, title, tf``: occurrences per term and page (lines sharing a title pool)."""
    counted = page_terms(pages, markup.terms_of(F.col("text"))).groupBy("title", "part", "term").agg(F.count(F.lit(1)).alias("tf"))
    return counted.select("term", "title", "tf")


def term_counts(pages: DataFrame) -> DataFrame:
    """``term, title, tf`` for every term and page, plus one row with a null
    ``term`` for each page line without terms.

    One pass over the pages gives every statistic of the index, including
    the pages that hold no term; it is aggregated per ``(term, title)``, so it
    is the thing to store."""
    counted = page_terms(pages, markup.terms_of(F.col("text")), blank=True).groupBy("title", "part", "term").agg(F.count(F.lit(1)).alias("tf"))
    return counted.select("term", "title", "tf")


def tf_idf(counts: DataFrame) -> DataFrame:
    """``term, title, tf, df, score`` with ``score = tf * ln(n / df) * 0.43``.

    ``counts`` is :func:`term_counts` output; ``n`` is its number of distinct
    titles, pages without terms included. ``n`` is a one-row aggregate
    (broadcast); tf and df meet in a join on ``term``. df is computed first, so
    that the join can leave tf in place, or split the postings of a term found on most pages.
    """
    tf = counts.where(F.col("term").isNotNull())
    df = shared_if_few(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    n_pages = counts.agg(F.count_distinct("title").alias("n"))
    return (
        tf.join(df, "term")
        .crossJoin(F.broadcast(n_pages))
        .select(
            "term",
            "title",
            "tf",
            "df",
            (F.col("tf") * F.log(F.col("n") / F.col("df")) * F.lit(TF_IDF_FACTOR)).alias("score"),
        )
    )


_TERM = re.compile(markup.TERM_PATTERN)
#: Lines whose offsets are held in Python at once.
LINES_AT_ONCE = 50


def term_offsets(pages: DataFrame) -> DataFrame:
    """``line_id, title, term, offsets``: sorted character offsets of each term in each page line.

    Offsets are counted in Unicode characters from the start of the body.
    No shuffle: each line is scanned where it lies. Offsets are a running sum over
    the body, which Spark's array functions can only express in quadratic time, so a
    small helper scans each body once and hands on the terms of a few lines at a time."""
    types = {"line_id": pa.int64(), "title": pa.string(), "term": pa.string(), "offsets": pa.list_(pa.int64())}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, LINES_AT_ONCE):
                rows = []
                for line_id, title, body in zip(*(column.to_pylist() for column in batch.slice(start, LINES_AT_ONCE).columns), strict=True):
                    found: dict[str, list[int]] = {}
                    for match in _TERM.finditer(body or ""):
                        found.setdefault(match.group(), []).append(match.start())
                    rows += [(line_id, title, term, offsets) for term, offsets in found.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(own, t) for own, t in zip(zip(*rows), types.values(), strict=True)], names=list(types))

    schema = "line_id long, title string, term string, offsets array<long>"
    return pages.select(F.col("line_id").cast("long"), "title", "text").mapInArrow(scan, schema)


def index_summary(counts: DataFrame) -> DataFrame:
    """One row: tokens, postings, terms, empty_pages, hot_term, hot_pages.

    ``counts`` is :func:`term_counts` output. Every part is a one-row global
    aggregate; the cross joins that put them side by side are bounded.
    """
    present = counts.where(F.col("term").isNotNull())
    df = present.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    stats = df.agg(
        F.coalesce(F.sum("df"), F.lit(0)).cast("long").alias("postings"),
        F.count(F.lit(1)).alias("terms"),
        F.min_by("term", F.struct((-F.col("df")).alias("d"), F.col("term").alias("t"))).alias("hot_term"),
        F.coalesce(F.max("df"), F.lit(0)).cast("long").alias("hot_pages"),
    )
    tokens = present.agg(F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("tokens"))
    empty = (
        counts.groupBy("title")
        .agg(F.max(F.col("term").isNotNull()).alias("has_terms"))
        .agg(F.count_if(~F.col("has_terms")).alias("empty_pages"))
    )
    return (
        tokens.crossJoin(F.broadcast(stats))
        .crossJoin(F.broadcast(empty))
        .select("tokens", "postings", "terms", "empty_pages", "hot_term", "hot_pages")
    )


def index_text_lines(index: DataFrame, left_out: Observation | None = None) -> DataFrame:
    """``term, line``: ``term<TAB>T1##T2##`` with titles that the layout can hold.

    Titles holding ``##``, a tab or a line break are left out; a term left
    with no title has no line. Once the lines are written, ``left_out`` tells by ``any``
    whether some list had fewer titles to write than its term has ``pages``."""
    kept = F.filter("titles", lambda t: ~unwritable_index_title(t)).alias("titles")
    if left_out is None:
        index = index.select("term", kept)
    else:
        index = index.select("term", "pages", kept).observe(left_out, F.max(F.size("titles") < F.col("pages")).alias("any"))
    return index.where(F.size("titles") > 0).select(
        "term",
        F.concat(F.col("term"), F.lit("\t"), F.concat_ws("", F.transform("titles", lambda t: F.concat(t, F.lit("##"))))).alias(
            "line"
        ),
    )


def unwritable_index_title(title: Column) -> Column:
    """Titles that index files cannot hold: they have ``##``, a tab or a line break."""
    return title.contains("##") | title.contains("\t") | title.rlike("[\r\n]")


def misread_index_title(title: Column) -> Column:
    """Titles that index files hold but give back changed: their last ``#`` runs into the ``##`` behind them."""
    return title.endswith("#")


def unwritable_index_titles(postings: DataFrame, misread: bool = False) -> DataFrame:
    """Distinct ``title`` values that index files cannot hold and, with ``misread``, those that they would give back changed."""
    wanted = unwritable_index_title(F.col("title"))
    if misread:
        wanted |= misread_index_title(F.col("title"))
    return postings.select("title").where(wanted).distinct()
