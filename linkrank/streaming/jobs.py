"""Streaming jobs.

Each job watches a folder for Parquet files, processes whatever has landed
in micro-batches (``foreachBatch``) and stops once it has caught up; run it
again, or keep it on a schedule, to take in files that land later. Progress
lives in Structured Streaming's checkpoint under the job's state folder, and
every batch's output is written under its batch id, so a job stopped at any
point resumes without losing or repeating input. Results are read back from
the state folder and equal the batch job over the same input.

Each job takes ``(spark, folder)`` and optional ``state_dir``,
``source_pattern`` (the file names to watch) and ``files_per_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators import graph as G
from linkrank.operators import keyed as K
from linkrank.operators import pages as P
from linkrank.operators import search as Q
from linkrank.operators import terms as X
from linkrank.operators.rank import settled_ranks
from linkrank.plans.search_jobs import stored_hits
from linkrank.session import scratch_dir, work_dir
from linkrank.sources import tables
from linkrank.sources.keyed_store import KeyedStore
from linkrank.streaming.batch_log import BatchLog, file_stream, run_until_caught_up

DUMP_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_dir", T.StringType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("target", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
TITLE_SCHEMA = T.StructType([T.StructField("title", T.StringType())])
LINK_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()), T.StructField("links", T.LongType())]
)
POSTING_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("title", T.StringType())])
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def _pattern(name: str) -> str:
    """Matches the table ``name`` whether it is one file or a folder of part files.

    The bracket makes it a pattern, which a stream may watch where it may not watch a single file."""
    return f"{name}.parque[t]"


def _state(spark: SparkSession, state_dir: str | None, purpose: str) -> str:
    work_dir(spark)
    return (state_dir or scratch_dir(spark, purpose)).rstrip("/")


# ----------------------------------------------------------------- link graph


BATCH_SCHEMA = T.StructType([T.StructField("written", T.LongType())])


def _latest_snapshot(log: BatchLog, name: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of the newest complete snapshot ``name`` written before batch ``before``.

    Each snapshot is followed by a one-row marker, so an empty snapshot is
    still found as the newest one."""
    markers = log.read(f"{name}_written", BATCH_SCHEMA, before=before)
    newest = markers.agg(F.max("batch").alias("b")).first()["b"]
    rows = log.read(name, schema, before=before)
    return rows.where(F.col("batch") == newest) if newest is not None else rows.limit(0)


def stream_link_graph(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.DUMP_LINES),
    files_per_batch: int | None = None,
) -> DataFrame:
    """``src, dst, links``: the resolved link graph of every dump line that has landed.

    Per batch: titles not seen before join the node log; the batch's links
    to any known node become edges; links to unknown titles are held in a
    pending snapshot until a later batch brings their target, then released
    as edges. Link counts are pre-aggregated per ``(src, dst)``."""
    state = _state(spark, state_dir, "stream-link-graph")
    log = BatchLog(spark, state)
    stream = file_stream(spark, folder, source_pattern, DUMP_SCHEMA, files_per_batch)
    run_until_caught_up(stream, lambda batch, batch_id: _log_links(log, batch, batch_id), f"{state}/_checkpoint")
    return _logged_edges(log)


def _log_links(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Add a batch of dump lines to the logs of nodes, resolved edges and pending links."""
    pages = P.page_lines(batch)
    links = G.link_counts(pages).select("src", "dst", F.col("links").cast("long").alias("links")).persist()
    known = log.read("nodes", TITLE_SCHEMA, before=batch_id).select("title")
    new_titles = pages.select("title").distinct().join(known, "title", "left_anti").persist()
    targets = known.unionByName(new_titles).select(F.col("title").alias("dst"))
    arrived = new_titles.select(F.col("title").alias("dst"))
    pending = _latest_snapshot(log, "pending", LINK_SCHEMA, batch_id).drop("batch")
    edges = links.join(targets, "dst", "left_semi").unionByName(pending.join(arrived, "dst", "left_semi"))
    still_pending = (
        pending.join(arrived, "dst", "left_anti")
        .unionByName(links.join(targets, "dst", "left_anti"))
        .groupBy("src", "dst")
        .agg(F.sum("links").cast("long").alias("links"))
    )
    log.write("nodes", new_titles, batch_id)
    log.write("edges", edges, batch_id)
    log.write("pending", still_pending, batch_id)
    log.write("pending_written", batch.sparkSession.createDataFrame([(batch_id,)], BATCH_SCHEMA), batch_id)
    links.unpersist()
    new_titles.unpersist()


def _logged_edges(log: BatchLog) -> DataFrame:
    """``src, dst, links`` of all links resolved so far."""
    return log.read("edges", LINK_SCHEMA).groupBy("src", "dst").agg(F.sum("links").cast("long").alias("links"))


def incremental_pagerank(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.DUMP_LINES),
    files_per_batch: int | None = None,
    tolerance: float = 1e-4,
) -> DataFrame:
    """``title, rank``: the settled ranks of every page that has landed, each within ``tolerance`` of its true rank.

    Each batch extends the link graph, whose unresolved links wait for their page, and then
    ranks it anew from the ranks before the batch, so a small batch takes few rounds. New ranks are
    committed as a complete version of the table ``state_dir/ranks``; until then the last ones stay
    readable. A batch repeated after a restart replaces what it logged before."""
    state = _state(spark, state_dir, "incremental-pagerank")
    log, store = BatchLog(spark, state), KeyedStore(spark, f"{state}/ranks", "title")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _log_links(log, batch, batch_id)
        graph = G.LinkGraph(log.read("nodes", TITLE_SCHEMA).select("title"), _logged_edges(log))
        store.write(settled_ranks(graph, tolerance, initial=store.read()))

    stream = file_stream(spark, folder, source_pattern, DUMP_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{state}/_checkpoint")
    ranks = store.read()
    return spark.createDataFrame([], "title string, rank double") if ranks is None else ranks.select("title", "rank")


# ---------------------------------------------------------------------- index


def stream_build_index(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.DUMP_LINES),
    files_per_batch: int | None = None,
) -> DataFrame:
    """``term, titles, pages``: the inverted index of every dump line that has landed.

    Lines that are not pages go to the ``quarantine`` log with their reason;
    each batch appends its distinct postings, and the index groups them."""
    state = _state(spark, state_dir, "stream-index")
    log = BatchLog(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write("quarantine", P.quarantine_dump_lines(batch), batch_id)
        log.write("postings", X.distinct_postings(P.page_lines(batch)), batch_id)

    stream = file_stream(spark, folder, source_pattern, DUMP_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{state}/_checkpoint")
    return X.inverted_index(X.gathered(log.read("postings", POSTING_SCHEMA)))


# ----------------------------------------------------------------- rank files


def stream_load_rank_files(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.RANK_LINES),
    files_per_batch: int | None = None,
) -> DataFrame:
    """``title, rank, line_id``: the rank table after loading every rank file that has landed.

    Invalid lines go to the ``quarantine`` log. Each batch's latest line per
    title is merged into the versioned rank table under ``state_dir/ranks``;
    the higher ``line_id`` wins whatever the arrival order, and readers keep
    seeing the previous complete version until the new one is committed."""
    state = _state(spark, state_dir, "stream-rank-table")
    log = BatchLog(spark, state)
    store = KeyedStore(spark, f"{state}/ranks", "title")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write("quarantine", K.quarantine_rank_lines(batch), batch_id)
        incoming = K.rank_table_rows(batch).select("title", "rank", "line_id")
        current = store.read()
        merged = incoming if current is None else current.select("title", "rank", "line_id").unionByName(incoming)
        store.write(K.latest_per_key(merged, "title"))

    stream = file_stream(spark, folder, source_pattern, TEXT_LINE_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{state}/_checkpoint")
    table = store.read()
    if table is None:
        return spark.createDataFrame([], "title string, rank double, line_id bigint")
    return table.select("title", "rank", "line_id")


# -------------------------------------------------------------- table changes


def stream_table_changes(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.TABLE_CHANGES),
    files_per_batch: int | None = None,
) -> DataFrame:
    """``target, row_key, value``: both keyed tables after every change that has landed.

    Skipped changes go to the ``quarantine`` log. Each batch's deciding
    change per key is merged into the versioned tables ``state_dir/ranks``
    and ``state_dir/index``, which stay readable while a batch is applied."""
    state = _state(spark, state_dir, "stream-table-changes")
    log = BatchLog(spark, state)
    stores = {target: KeyedStore(spark, f"{state}/{target}", "row_key") for target in ("ranks", "index")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write("quarantine", K.quarantine_changes(batch), batch_id)
        decided = K.last_changes(batch).persist()
        for target, store in stores.items():
            incoming = decided.where(F.col("target") == target)
            store.write(K.merge_decisions(store.read(), incoming))
        decided.unpersist()

    stream = file_stream(spark, folder, source_pattern, CHANGE_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{state}/_checkpoint")
    parts = []
    for target, store in stores.items():
        table = store.read()
        if table is not None:
            parts.append(table.where(F.col("op") == "put").select(F.lit(target).alias("target"), "row_key", "value"))
    if not parts:
        return spark.createDataFrame([], "target string, row_key string, value string")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ------------------------------------------------------------ search requests


def stream_search_requests(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    source_pattern: str = _pattern(tables.SEARCH_REQUESTS),
    files_per_batch: int | None = None,
) -> DataFrame:
    """``request_id, position, title, rank``: answers to every request that has landed.

    The index and rank tables are loaded from the folder's index and rank
    lines once and checkpointed. Retried requests are dropped by
    ``request_id`` in the stream's own deduplication state, which the
    checkpoint keeps across restarts, so no request is answered twice."""
    state = _state(spark, state_dir, "stream-search")
    log = BatchLog(spark, state)
    index = K.index_table(tables.index_lines(spark, folder)).checkpoint(eager=True)
    ranks = K.rank_table(tables.rank_lines(spark, folder)).checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("request_id", "query", "k").persist()
        hits = stored_hits(index, ranks, requests)
        log.write("answers", Q.answer_requests(hits, requests), batch_id)
        requests.unpersist()

    stream = file_stream(spark, folder, source_pattern, REQUEST_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    run_until_caught_up(stream, handle, f"{state}/_checkpoint")
    return log.read("answers", ANSWER_SCHEMA).drop("batch")
