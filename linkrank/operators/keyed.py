"""Keyed tables: ranks by title and postings by term.

Both tables are loaded from text lines where the latest line (highest
``line_id``) wins for a repeated key, and are then changed by puts and
deletes. Picking the latest row per key is a ``max_by`` aggregate, which
Spark reduces map-side, so a hot key ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.kv import key_of, rest_of, tab_at
from linkrank.functions.numbers import finite_double, is_finite_number

RANK_COLUMN = "pr:pagerank"
INDEX_COLUMN = "iv:title"
SLOT = "##"


def _tabs(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, "\t", ""))


# ---------------------------------------------------------------- rank lines


def rank_line_reason(value: Column) -> Column:
    """First failing rule of a rank line ``title<TAB>rank``; null when it loads."""
    tabs = _tabs(value)
    return (
        F.when(tabs == 0, F.lit("no_tab"))
        .when(tabs > 1, F.lit("extra_field"))
        .when(key_of(value) == "", F.lit("empty_title"))
        .when(~is_finite_number(rest_of(value)), F.lit("bad_rank"))
    )


def quarantine_rank_lines(lines: DataFrame) -> DataFrame:
    """``line_id, run_dir, reason`` for rank lines that cannot be loaded."""
    return lines.select("line_id", "run_dir", rank_line_reason(F.col("value")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_rank_lines(lines: DataFrame) -> DataFrame:
    """``line_id, title, rank, rank_text`` for loadable rank lines."""
    value = F.col("value")
    return lines.where(rank_line_reason(value).isNull()).select(
        "line_id",
        key_of(value).alias("title"),
        finite_double(rest_of(value)).alias("rank"),
        rest_of(value).alias("rank_text"),
    )


def latest_per_key(rows: DataFrame, key: str, order: str | Column = "line_id") -> DataFrame:
    """One row per ``key``: the row with the largest ``order``."""
    others = [c for c in rows.columns if c != key]
    order = F.col(order) if isinstance(order, str) else order
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*others), order).alias("w"))
        .select(key, *[F.col(f"w.{c}").alias(c) for c in others])
    )


def rank_table_rows(lines: DataFrame) -> DataFrame:
    """``title, rank, rank_text, line_id``: the latest valid line per title."""
    return latest_per_key(valid_rank_lines(lines), "title").select("title", "rank", "rank_text", "line_id")


def rank_table(lines: DataFrame) -> DataFrame:
    """``title, rank``: the rank table loaded from rank lines."""
    return rank_table_rows(lines).select("title", "rank")


# --------------------------------------------------------------- index lines


def index_line_reason(value: Column) -> Column:
    """First failing rule of an index line ``term<TAB>T1##T2##``; null when well formed.

    ``no_tab`` and ``empty_term`` lines cannot be loaded; the other reasons
    flag loadable lines with malformed lists."""
    listing = rest_of(value)
    titles = F.array_remove(F.split(listing, SLOT, -1), "")
    return (
        F.when(tab_at(value) == 0, F.lit("no_tab"))
        .when(key_of(value) == "", F.lit("empty_term"))
        .when(listing.contains(SLOT + SLOT) | listing.startswith(SLOT), F.lit("empty_slot"))
        .when((listing != "") & ~listing.endswith(SLOT), F.lit("no_trailer"))
        .when(F.size(F.array_distinct(titles)) < F.size(titles), F.lit("repeated_title"))
    )


def quarantine_index_lines(lines: DataFrame) -> DataFrame:
    """``line_id, run_dir, reason`` for index lines that cannot be loaded or are malformed."""
    return lines.select("line_id", "run_dir", index_line_reason(F.col("value")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def loadable_index_line(value: Column) -> Column:
    return (tab_at(value) > 0) & (key_of(value) != "")


def valid_index_lines(lines: DataFrame) -> DataFrame:
    """``line_id, term, titles, listing`` for loadable index lines; ``titles`` keeps order and repeats."""
    value = F.col("value")
    listing = rest_of(value)
    return lines.where(loadable_index_line(value)).select(
        "line_id",
        key_of(value).alias("term"),
        F.array_remove(F.split(listing, SLOT, -1), "").alias("titles"),
        listing.alias("listing"),
    )


def index_table_rows(lines: DataFrame) -> DataFrame:
    """``term, titles, listing, line_id``: the latest loadable line per term, list replaced whole."""
    return latest_per_key(valid_index_lines(lines), "term").select("term", "titles", "listing", "line_id")


def index_table(lines: DataFrame) -> DataFrame:
    """``term, titles``: the index table loaded from index lines."""
    return index_table_rows(lines).select("term", "titles")


# ------------------------------------------------------------ table changes


def change_reject_reason() -> Column:
    """Why a logged change is skipped: a put without value, or a rank put whose
    value is not a finite number. Null for changes that apply."""
    put = F.col("op") == "put"
    return (
        F.when(put & F.col("value").isNull(), F.lit("null_value"))
        .when(put & (F.col("target") == "ranks") & ~is_finite_number(F.col("value")), F.lit("bad_rank"))
        .when(~F.col("op").isin("put", "delete"), F.lit("unknown_op"))
    )


def quarantine_changes(changes: DataFrame) -> DataFrame:
    """``change_id, batch_id, target, row_key, reason`` for changes that are skipped."""
    return changes.select(
        "change_id", "batch_id", "target", "row_key", change_reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def change_order() -> Column:
    """Changes to one key apply by ``changed_at``, ties by ``change_id``."""
    return F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))


def last_changes(changes: DataFrame) -> DataFrame:
    """``target, row_key, op, value, changed_at, change_id``: the deciding change per key."""
    applied = changes.where(change_reject_reason().isNull())
    return (
        applied.groupBy("target", "row_key")
        .agg(F.max_by(F.struct("op", "value", "changed_at", "change_id"), change_order()).alias("w"))
        .select("target", "row_key", "w.op", "w.value", "w.changed_at", "w.change_id")
    )


DECISION_COLUMNS = ["row_key", "op", "value", "changed_at", "change_id"]


def merge_decisions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """``row_key, op, value, changed_at, change_id``: per key, the change with the
    latest ``changed_at`` (ties: larger ``change_id``) among what a table already
    holds and ``incoming``.

    A table keeps deletes as tombstones in this form, so a late put older than
    a delete cannot bring the key back, and merging the same changes twice
    gives the same table."""
    rows = incoming.select(*DECISION_COLUMNS)
    if current is not None:
        rows = current.select(*DECISION_COLUMNS).unionByName(rows)
    return (
        rows.groupBy("row_key")
        .agg(F.max_by(F.struct("op", "value", "changed_at", "change_id"), change_order()).alias("w"))
        .select("row_key", "w.op", "w.value", "w.changed_at", "w.change_id")
    )


def apply_changes(changes: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """``target, row_key, value, changed_at, change_id``: table contents after the changes.

    ``base`` (same columns) is the contents before them; keys the changes
    touch take the deciding change, others are kept. Applying the same
    changes again changes nothing."""
    decided = last_changes(changes)
    puts = decided.where(F.col("op") == "put").select("target", "row_key", "value", "changed_at", "change_id")
    if base is None:
        return puts
    untouched = base.join(decided.select("target", "row_key"), ["target", "row_key"], "left_anti")
    return untouched.unionByName(puts)


def batch_key_conflicts(changes: DataFrame) -> DataFrame:
    """``batch_id, target, row_key, changes, tied`` for keys changed twice or more in one batch.

    ``tied`` is true when the latest ``changed_at`` is shared, so arrival time
    alone cannot order them. Two partial aggregates: by timestamp, then by key."""
    keys = ["batch_id", "target", "row_key"]
    per_time = changes.groupBy(*keys, "changed_at").agg(F.count(F.lit(1)).alias("at_time"))
    return (
        per_time.groupBy(*keys)
        .agg(F.sum("at_time").alias("changes"), F.max_by("at_time", "changed_at").alias("at_latest"))
        .where(F.col("changes") >= 2)
        .select(*keys, F.col("changes").cast("long").alias("changes"), (F.col("at_latest") >= 2).alias("tied"))
    )


def rank_updates(changes: DataFrame) -> DataFrame:
    """``title, rank``: rank puts with a finite value, the latest per title."""
    puts = changes.where(
        (F.col("target") == "ranks") & (F.col("op") == "put") & is_finite_number(F.col("value"))
    ).select(F.col("row_key").alias("title"), finite_double(F.col("value")).alias("rank"), "changed_at", "change_id")
    return latest_per_key(puts, "title", change_order()).select("title", "rank")


def index_delete_keys(changes: DataFrame) -> DataFrame:
    """``term``: keys of index deletes."""
    return changes.where((F.col("target") == "index") & (F.col("op") == "delete")).select(
        F.col("row_key").alias("term")
    )


# ------------------------------------------------------------ table algebra


def table_upsert(table: DataFrame, updates: DataFrame, key: str, order_by: str | Column | None = None) -> DataFrame:
    """Insert new keys, replace existing values, keep the rest.

    A key repeated among ``updates`` takes its row with the largest
    ``order_by``; without ``order_by`` a repeated key is an error, because
    nothing says which row should win. Idempotent: upserting the same updates
    twice gives the same table."""
    if order_by is not None:
        updates = latest_per_key(updates, key, order_by)
    else:
        repeated = updates.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        if repeated.limit(1).count():
            raise ValueError(f"updates repeat a {key}; pass order_by to choose the winning row")
    return table.join(updates.select(key), key, "left_anti").unionByName(updates.select(*table.columns))


def table_delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove whole rows by key; absent keys are ignored."""
    return table.join(keys.select(key), key, "left_anti")


def table_lookup(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is among ``keys``: a left semi-join."""
    return table.join(keys.select(key), key, "left_semi")


def scan_cells(ranks: DataFrame, index: DataFrame) -> DataFrame:
    """``table, row_key, column_name, value``: one row per stored cell of both tables.

    ``ranks`` holds ``title, rank_text``; ``index`` holds ``term, listing``."""
    rank_cells = ranks.select(
        F.lit("ranks").alias("table"),
        F.col("title").alias("row_key"),
        F.lit(RANK_COLUMN).alias("column_name"),
        F.col("rank_text").alias("value"),
    )
    index_cells = index.select(
        F.lit("index").alias("table"),
        F.col("term").alias("row_key"),
        F.lit(INDEX_COLUMN).alias("column_name"),
        F.col("listing").alias("value"),
    )
    return rank_cells.unionByName(index_cells)
