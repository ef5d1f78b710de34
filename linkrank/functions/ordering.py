"""Rank ordering with tolerant ties.

Ranks are sums of floating-point shares, and the order of summation varies
between runs, so two pages with the same true rank can differ in their last
bits. Ranks within about 1e-9 of each other (relative) are treated as equal
and ordered by title instead. The key rounds each rank to ten significant
digits: ``(exponent, rounded mantissa)``. Two nearly equal ranks on either side
of a rounding step (half a unit of the tenth digit) still count as different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DIGITS = 10


def _rounded(rank: Column) -> tuple[Column, Column]:
    """Exponent and mantissa of the rank at ten significant digits, so that 0.99999999999 becomes 1.0."""
    exponent = F.when(rank == 0, F.lit(-400)).otherwise(F.floor(F.log10(F.abs(rank)))).cast("int")
    scaled = F.when(rank == 0, F.lit(0.0)).otherwise(rank / F.pow(F.lit(10.0), exponent))
    mantissa = F.round(scaled, SIGNIFICANT_DIGITS - 1)
    carried = F.abs(mantissa) >= 10
    return exponent + F.when(carried, 1).otherwise(0), F.when(carried, mantissa / 10).otherwise(mantissa)


def rank_desc_title_asc(rank: str | Column = "rank", title: str | Column = "title") -> list[Column]:
    """Sort expressions: rank descending (tolerant ties), then title ascending by bytes."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    title = F.col(title) if isinstance(title, str) else title
    exponent, mantissa = _rounded(rank)
    # A positive rank with a larger exponent is larger; ranks here are never negative.
    return [exponent.desc_nulls_last(), mantissa.desc_nulls_last(), title.asc()]


def rank_sort_key(rank: str | Column = "rank", title: str | Column = "title") -> Column:
    """One struct that orders ascending exactly as :func:`rank_desc_title_asc`;
    for ``min_by``-style picks of the best-ranked title."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    title = F.col(title) if isinstance(title, str) else title
    exponent, mantissa = _rounded(rank)
    return F.struct((-exponent).alias("e"), (-mantissa).alias("m"), title.alias("t"))


def exact_rank_desc_title_asc(rank: str | Column = "rank", title: str | Column = "title") -> list[Column]:
    """Sort expressions for ranks read from text, where equal values are exactly equal:
    rank descending, then title ascending by bytes."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    title = F.col(title) if isinstance(title, str) else title
    return [rank.desc_nulls_last(), title.asc()]
