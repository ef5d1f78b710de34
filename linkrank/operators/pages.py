"""From raw dump lines to pages.

A dump line is a page when it has ``<title>``, a later ``</title>`` and a
non-empty title between them (the first such pair, exact bytes). Lines sharing
a title stay separate rows here; graph and index operators merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.session import work_dir

# Null fetch times count as the earliest when picking a page's latest version.
EARLIEST_TEXT = "0001-01-01 00:00:00"


def page_lines(dump: DataFrame) -> DataFrame:
    """Keep page lines and add ``title``, ``text`` (the body) and ``tail``.

    Every input column is kept, so callers can still reach ``line_id``,
    ``fetched_at`` or the raw ``value``.
    """
    value = F.col("value")
    return (
        dump.where(markup.is_page(value))
        .withColumn("title", markup.title_of(value))
        .withColumn("text", markup.body_of(value))
        .withColumn("tail", markup.tail_of(value))
    )


def extract_pages(dump: DataFrame) -> DataFrame:
    """``line_id, title, text, tail``: one row per page line."""
    return page_lines(dump).select("line_id", "title", "text", "tail")


def quarantine_dump_lines(dump: DataFrame) -> DataFrame:
    """``line_id, dump_file, line_no, reason`` for every line that is not a page."""
    reason = markup.dump_reject_reason(F.col("value"))
    return (
        dump.select("line_id", "dump_file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def page_titles(dump: DataFrame) -> DataFrame:
    """``title`` of every page line (repeats kept); cheaper than :func:`page_lines`
    because neither body nor tail is cut out."""
    value = F.col("value")
    return dump.where(markup.is_page(value)).select(markup.title_of(value).alias("title"))


def page_nodes(dump: DataFrame) -> DataFrame:
    """``title, lines``: one row per distinct title with the count of its page lines."""
    return page_titles(dump).groupBy("title").agg(F.count(F.lit(1)).alias("lines"))


def line_digest(value: Column) -> Column:
    """SHA-256 of a line: a fixed 32-byte stand-in for the whole line when lines
    are grouped or counted by value, so shuffles carry digests, not page text.
    Two different lines sharing a digest is not a practical concern."""
    return F.unhex(F.sha2(value, 256))


def repeated_titles(dump: DataFrame) -> DataFrame:
    """Titles carried by two or more page lines, with how their lines differ.

    Distinct values are counted by digest."""
    value = F.col("value")
    return (
        dump.where(markup.is_page(value))
        .select(markup.title_of(value).alias("title"), "line_id", line_digest(value).alias("digest"))
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("digest").alias("distinct_values"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("lines") >= 2)
    )


def latest_page_versions(dump: DataFrame) -> DataFrame:
    """Per title, the page line fetched last (null fetch time is earliest; ties
    go to the larger ``line_id``). A ``max_by`` aggregate, so hot titles are
    reduced map-side before the shuffle."""
    value = F.col("value")
    pages = dump.where(markup.is_page(value)).select(
        markup.title_of(value).alias("title"), "line_id", "fetched_at", "value"
    )
    order = F.struct(F.coalesce("fetched_at", F.lit(EARLIEST_TEXT).cast("timestamp")).alias("at"), F.col("line_id").alias("id"))
    chosen = F.max_by(F.struct("line_id", "fetched_at", "value"), order)
    return (
        pages.groupBy("title")
        .agg(chosen.alias("c"))
        .select("title", "c.line_id", "c.fetched_at", "c.value")
    )


def dump_file_summary(dump: DataFrame) -> DataFrame:
    """Per dump file: lines, page lines, rejected lines, copies of earlier lines
    and the fetch time range.

    A copy is a line whose value already occurred at a smaller ``line_id``
    anywhere. Each distinct value has exactly one first occurrence, so copies
    per file = lines per file - first occurrences per file. The dump is read
    once: one aggregate by ``(digest, dump_file)``, checkpointed (it is far
    smaller than the dump), feeds both the per-file totals and, per digest,
    the file of its first occurrence.
    """
    value = F.col("value")
    per_value = dump.groupBy(line_digest(value).alias("digest"), "dump_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(markup.is_page(value)).alias("pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min("line_id").alias("first_id"),
    )
    work_dir(dump.sparkSession)
    per_value = per_value.checkpoint(eager=True)
    per_file = per_value.groupBy("dump_file").agg(
        F.sum("lines").alias("lines"),
        F.sum("pages").alias("pages"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )
    firsts = (
        per_value.groupBy("digest")
        .agg(F.min_by("dump_file", "first_id").alias("dump_file"))
        .groupBy("dump_file")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_file.join(firsts, "dump_file", "left").select(
        "dump_file",
        F.col("lines").cast("long").alias("lines"),
        F.col("pages").cast("long").alias("pages"),
        (F.col("lines") - F.col("pages")).cast("long").alias("rejected"),
        (F.col("lines") - F.coalesce("firsts", F.lit(0))).cast("long").alias("copies"),
        "first_fetched",
        "last_fetched",
    )
