"""Mix sources of documents to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import with_positions

#: Rows of the table of sources up to which it is broadcast; a larger one is joined by key.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in byte order, null last, take the ``weights`` in turn and share the
    total size by them. No target exceeds ``most`` times its source's size; what
    is cut off is shared again by weight among the others."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.col("turn") % len(weights)).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    sources = with_positions(totals, [F.col("source").asc_nulls_last()], "turn").withColumn("turn", F.col("turn") - 1)
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    share = 0.0
    while True:  # the share for one unit of weight only grows, and ends when no further source reaches its cap
        capped = F.col("cap") <= share * F.col("weight")
        total, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not open_weight or (new := ((total or 0) - (held or 0.0)) / open_weight) <= share * (1 + 1e-12):
            break
        share = new
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * share).alias("target"))


def with_copies(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 11,
) -> DataFrame:
    """``docs`` with the columns of a mix: ``mix_size, mix_source_size, mix_target, mix_copies``.

    A source's rate is its target over its size. Each document is taken
    ``floor(rate)`` times and once more with the probability of the remainder,
    drawn from a hash of ``seed``, its id and its text, so reruns agree and
    repeated rows draw alike. Null and empty texts have size 0; a source of
    size 0 has target 0 and none of its documents is taken. Null sources count
    as one source. An empty table gives an empty result. ``docs`` must not
    already have columns whose names start with ``mix_``."""
    sized = docs.withColumn("mix_size", word_count(F.col(text)))
    targets = source_targets(sized.select(F.col(source).alias("source"), F.col("mix_size").alias("size")), weights, most)
    targets = targets.toDF("mix_source", "mix_source_size", "mix_target")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("mix_source_size") > 0, F.least(F.col("mix_target") / F.col("mix_source_size"), F.lit(float(most))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) * 2.0**-53
    rate = F.coalesce(rate, F.lit(0.0))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(targets, F.col(source).eqNullSafe(F.col("mix_source")))
        .withColumn("mix_copies", copies.cast("long"))
        .drop("mix_source")
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 11,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered from 1 in ``copy``.

    All columns of ``docs`` stay as they are, whatever their names; only one named ``copy`` is replaced."""
    packed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    plan = with_copies(packed, weights, most, seed=seed).where("mix_copies > 0")
    numbered = plan.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_copies"))).alias("copy"))
    return numbered.select(F.col("doc").withField("copy", F.col("copy")).alias("doc")).select("doc.*")
