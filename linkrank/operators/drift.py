"""Drift between stored keyed tables and what the current dump gives.

The rank and index tables are loaded from files of earlier runs; these
comparisons show where a fresh build from the dump would change them, so a
reload can be judged before it is made. Both work on flat rows: a full outer
join on the table key (rank table) or on ``(term, title)`` postings (index
table), so a term found on most pages costs rows, never one huge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks closer than this (relative to the larger one) count as unchanged.
RANK_TOLERANCE = 1e-9


def rank_drift(stored: DataFrame, fresh: DataFrame, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """``title, stored_rank, fresh_rank, status`` for every title whose rank would change.

    ``status`` is ``missing`` (only freshly ranked), ``extra`` (only stored)
    or ``changed``; unchanged titles are left out."""
    s, f = F.col("stored_rank"), F.col("fresh_rank")
    status = (
        F.when(s.isNull(), F.lit("missing"))
        .when(f.isNull(), F.lit("extra"))
        .when(F.abs(s - f) > F.lit(tolerance) * F.greatest(F.abs(s), F.abs(f)), F.lit("changed"))
    )
    return (
        stored.select("title", F.col("rank").alias("stored_rank"))
        .join(fresh.select("title", F.col("rank").alias("fresh_rank")), "title", "full_outer")
        .select("title", "stored_rank", "fresh_rank", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def index_drift(stored: DataFrame, fresh_postings: DataFrame) -> DataFrame:
    """``term, title, change`` for every posting a fresh index would add or remove.

    ``stored`` holds ``term, titles``; ``fresh_postings`` holds distinct
    ``term, title`` rows. ``change`` is ``added`` (only in the fresh postings)
    or ``removed`` (only stored)."""
    kept = stored.select("term", F.explode(F.array_distinct("titles")).alias("title"), F.lit(True).alias("in_stored"))
    new = fresh_postings.select("term", "title", F.lit(True).alias("in_fresh"))
    return (
        kept.join(new, ["term", "title"], "full_outer")
        .where(F.col("in_stored").isNull() | F.col("in_fresh").isNull())
        .select("term", "title", F.when(F.col("in_stored").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"))
    )
