"""Keyed-table jobs: loading, changing, looking up and dumping the rank and index tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import drift as D
from linkrank.operators import keyed as K
from linkrank.operators.rank import pagerank
from linkrank.operators.terms import distinct_postings
from linkrank.plans.common import dump_graph, dump_pages
from linkrank.session import scratch_dir
from linkrank.sources import tables
from linkrank.sources.keyed_store import KeyedStore
from linkrank.sources.text import split_kv


def scan_kv_text(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, key, value``: rank file lines split at their first tab."""
    return split_kv(tables.rank_lines(spark, folder).select("line_id", "value"))


def quarantine_rank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rank file lines that cannot be loaded, with the first rule they fail."""
    return K.quarantine_rank_lines(tables.rank_lines(spark, folder))


def quarantine_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Index file lines that cannot be loaded or whose title lists are malformed."""
    return K.quarantine_index_lines(tables.index_lines(spark, folder))


def load_rank_table(
    spark: SparkSession, folder: str, table_dir: str | None = None, replace: bool = False, text_dir: str | None = None
) -> DataFrame:
    """Load rank lines into the rank table at ``table_dir`` (created if absent).

    Rejected lines go to ``table_dir/_quarantine``, in a folder for each table version. Loading puts rows: keys
    already in the table and absent from the lines survive, unless
    ``replace`` rebuilds the table from the lines alone. The rank files in
    ``text_dir`` are loaded where it is given. Returns ``title, rank`` of the
    committed version."""
    table_dir = table_dir or scratch_dir(spark, "rank-table")
    lines = tables.rank_lines(spark, folder, text_dir)
    store = KeyedStore(spark, table_dir, "title")
    rows = K.rank_table_rows(lines)
    version = store.replace(rows) if replace else store.upsert(rows)
    K.quarantine_rank_lines(lines).write.mode("overwrite").parquet(f"{table_dir}/_quarantine/version={version}")
    return store.read().select("title", "rank")


def load_index_table(
    spark: SparkSession, folder: str, table_dir: str | None = None, replace: bool = False, text_dir: str | None = None
) -> DataFrame:
    """Load index lines into the index table at ``table_dir``; lists are replaced whole.

    Rejected lines go to ``table_dir/_quarantine``, in a folder for each table
    version. The index files in ``text_dir`` are loaded where it is given.
    Returns ``term, titles`` of the committed version."""
    table_dir = table_dir or scratch_dir(spark, "index-table")
    lines = tables.index_lines(spark, folder, text_dir)
    store = KeyedStore(spark, table_dir, "term")
    rows = K.index_table_rows(lines)
    version = store.replace(rows) if replace else store.upsert(rows)
    rejected = K.quarantine_index_lines(lines.where(~K.loadable_index_line(F.col("value"))))
    rejected.write.mode("overwrite").parquet(f"{table_dir}/_quarantine/version={version}")
    return store.read().select("term", "titles")


def apply_table_changes(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Apply logged puts and deletes to both keyed tables under ``tables_dir``.

    Each target is a versioned table that keeps, per key, the change that
    decided it (deletes as tombstones). The logged changes are merged into
    the current version by ``changed_at`` and ``change_id`` and committed as
    a new complete version, so late changes take their place and rerunning
    the same changes commits the same contents. Skipped changes go to
    ``tables_dir/_quarantine``. Returns ``target, row_key, value, changed_at,
    change_id`` of the surviving keys."""
    tables_dir = tables_dir or scratch_dir(spark, "keyed-tables")
    changes = tables.table_changes(spark, folder)
    K.quarantine_changes(changes).write.mode("overwrite").parquet(f"{tables_dir}/_quarantine")
    decided = K.last_changes(changes).checkpoint(eager=True)
    result = None
    for target in ("ranks", "index"):
        store = KeyedStore(spark, f"{tables_dir}/{target}", "row_key")
        store.write(K.merge_decisions(store.read(), decided.where(F.col("target") == target)))
        visible = store.read().where(F.col("op") == "put").select(
            F.lit(target).alias("target"), "row_key", "value", "changed_at", "change_id"
        )
        result = visible if result is None else result.unionByName(visible)
    return result


def table_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Apply the logged rank puts to the rank table loaded from rank lines.

    Puts with unparseable values are rejected to ``table_dir/_rejected``.
    The result is committed as a new version at ``table_dir``; ``title, rank``."""
    table_dir = table_dir or scratch_dir(spark, "rank-upsert")
    changes = tables.table_changes(spark, folder)
    rank_puts = changes.where((F.col("target") == "ranks") & (F.col("op") == "put"))
    K.quarantine_changes(rank_puts).write.mode("overwrite").parquet(f"{table_dir}/_rejected")
    result = K.table_upsert(K.rank_table(tables.rank_lines(spark, folder)), K.rank_updates(changes), "title")
    store = KeyedStore(spark, table_dir, "title")
    store.write(result)
    return store.read()


def table_delete_keys(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Remove the logged index deletes from the index table; commit the result at ``table_dir``."""
    table_dir = table_dir or scratch_dir(spark, "index-delete")
    changes = tables.table_changes(spark, folder)
    result = K.table_delete_keys(K.index_table(tables.index_lines(spark, folder)), K.index_delete_keys(changes), "term")
    store = KeyedStore(spark, table_dir, "term")
    store.write(result)
    return store.read()


def table_lookup(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """``query, titles, requests``: index rows fetched by exact key for every logged query.

    They come from the table that ``load_index_table`` committed at
    ``index_dir``, or else from the folder's index lines."""
    requests = tables.search_requests(spark, folder).where(F.col("query").isNotNull())
    asked = requests.groupBy(F.col("query").alias("term")).agg(F.count(F.lit(1)).alias("requests"))
    if index_dir:
        index = KeyedStore(spark, index_dir, "term").lookup_all(asked.select("term"))
    else:
        index = K.index_table(tables.index_lines(spark, folder))
    return index.join(asked, "term").select(F.col("term").alias("query"), "titles", "requests")


def table_scan_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored cell of the rank and index tables."""
    ranks = K.rank_table_rows(tables.rank_lines(spark, folder))
    index = K.index_table_rows(tables.index_lines(spark, folder))
    return K.scan_cells(ranks, index)


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys changed more than once in one load batch, flagging ties that time cannot order."""
    return K.batch_key_conflicts(tables.table_changes(spark, folder))


def rank_table_drift(spark: SparkSession, folder: str, iterations: int = 1) -> DataFrame:
    """Titles whose stored rank (from rank lines) differs from PageRank over the dump."""
    stored = K.rank_table(tables.rank_lines(spark, folder))
    return D.rank_drift(stored, pagerank(dump_graph(spark, folder), iterations))


def index_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that an index built from the dump would add to or remove from the stored index."""
    stored = K.index_table(tables.index_lines(spark, folder))
    return D.index_drift(stored, distinct_postings(dump_pages(spark, folder)))
