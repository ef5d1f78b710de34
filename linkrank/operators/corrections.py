"""Suggest an indexed word for a query that finds nothing.

Comparing every query with every term would not scale. Instead each term is cut into one
more segment than edits are allowed, so that at least one segment survives any allowed
edits unchanged, and shifts by no more than their number. Queries look their own
substrings up among these segments; only the terms found so are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.word_search import folded

#: What surrounds a query without belonging to it.
OUTER = " \t\r\n"


def segment_start(length: Column, number: Column, parts: int) -> Column:
    """Where, from 0, segment ``number`` of a word of ``length`` characters begins."""
    return F.floor(length * number / parts).cast("int")


def term_segments(words: DataFrame, max_edits: int) -> DataFrame:
    """``word, length, number, segment``: each ``word`` cut into ``max_edits + 1`` segments of about equal length."""
    parts = max_edits + 1
    cut = words.select("word", F.length("word").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number"))
    start, end = [segment_start(F.col("length"), F.col("number") + more, parts) for more in (0, 1)]
    return cut.select("word", "length", "number", F.substring("word", start + 1, end - start).alias("segment"))


def query_segments(queries: DataFrame, max_edits: int) -> DataFrame:
    """``asked, length, number, segment``: what each ``asked`` holds where a term within ``max_edits`` may have a segment."""
    parts, shifts = max_edits + 1, F.sequence(F.lit(-max_edits), F.lit(max_edits))
    near = queries.select("asked", F.explode(F.transform(shifts, lambda s: F.length("asked") + s)).alias("length")).where("length > 0")
    near = near.select("asked", "length", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number"))
    start, end = [segment_start(F.col("length"), F.col("number") + more, parts) for more in (0, 1)]
    near = near.select("asked", "length", "number", (end - start).alias("size"), F.explode(F.transform(shifts, lambda s: start + s)).alias("start"))
    near = near.where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("asked")))
    return near.select("asked", "length", "number", F.substring("asked", F.col("start") + 1, F.col("size")).alias("segment")).distinct()


def suggest_corrections(frequency: DataFrame, requests: DataFrame, max_edits: int = 2) -> DataFrame:
    """``query, suggestion, edits, pages``: for each query that equals no term, the term most likely meant.

    ``frequency`` holds ``term, df``. A query is compared without outer white space and A-Z in
    either case. Of the terms within ``max_edits`` inserted, deleted or replaced characters,
    fewer than the query has, the nearest wins, then the one on most pages, then the first by
    bytes. Queries without such a term are left out."""
    queries = requests.select("query").where("query is not null").distinct()
    missed = queries.join(frequency.select(F.col("term").alias("query")), "query", "left_anti")
    missed = missed.select("query", folded(F.btrim("query", F.lit(OUTER))).alias("asked")).checkpoint()
    commonest = F.min(F.struct((-F.col("df")).alias("rare"), "term")).alias("best")  # of the spellings of a word
    spelled = frequency.groupBy(F.lower("term").alias("word")).agg(commonest).select("word", "best.rare", "best.term")
    near = query_segments(missed.select("asked").distinct(), max_edits).join(term_segments(spelled, max_edits), ["length", "number", "segment"])
    edits = F.levenshtein("asked", "word")
    near = near.select("asked", "word").distinct().withColumn("edits", edits).where((F.col("edits") <= max_edits) & (F.col("edits") < F.length("asked")))
    chosen = near.join(spelled, "word").groupBy("asked").agg(F.min(F.struct("edits", "rare", "term")).alias("best"))
    return missed.join(chosen, "asked").select("query", F.col("best.term").alias("suggestion"), F.col("best.edits").alias("edits"), (-F.col("best.rare")).alias("pages"))
