"""Column expressions that take one raw page line apart.

A page line looks like ``<page><title>T</title><text>BODY</text></page>``.
Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_OPEN = "<title>"
TITLE_CLOSE = "</title>"
# Body: the first <text> or <text attr="..."> element, up to its </text>.
BODY_PATTERN = r"(?s)<text(?:\s[^>]*)?>(.*?)</text>"
# Terms: maximal runs of ASCII letters; case is kept.
TERM_PATTERN = "[a-zA-Z]+"
LINK_OPEN_PATTERN = r"\[\["
LINK_CLOSE = "]]"


def _after_title_open(value: Column) -> tuple[Column, Column]:
    open_at = F.instr(value, TITLE_OPEN)
    rest = value.substr(open_at + len(TITLE_OPEN), F.length(value) + 1)
    return open_at, rest


def title_close_at(value: Column) -> Column:
    """1-based position of the first ``</title>`` after the first ``<title>``,
    counted from just after ``<title>``; 0 when either tag is missing."""
    open_at, rest = _after_title_open(value)
    return F.when(open_at > 0, F.instr(rest, TITLE_CLOSE)).otherwise(F.lit(0))


def is_page(value: Column) -> Column:
    """True for lines with ``<title>``, a later ``</title>`` and a non-empty title between."""
    return F.coalesce(title_close_at(value) > 1, F.lit(False))


def title_of(value: Column) -> Column:
    """Exact bytes between the first ``<title>`` and the ``</title>`` after it."""
    _, rest = _after_title_open(value)
    close_at = title_close_at(value)
    return rest.substr(F.lit(1), close_at - 1)


def tail_of(value: Column) -> Column:
    """Everything after the ``</title>`` that closes the first title."""
    _, rest = _after_title_open(value)
    close_at = title_close_at(value)
    return rest.substr(close_at + len(TITLE_CLOSE), F.length(rest) + 1)


def body_of(value: Column) -> Column:
    """Text inside the first ``<text>`` element; empty when there is none or it is unclosed."""
    return F.regexp_extract(value, BODY_PATTERN, 1)


def link_targets(tail: Column) -> Column:
    """Array of raw link targets: split at each ``[[``, drop the first piece,
    and cut every other piece at its first ``]]`` (or keep it to the line end)."""
    pieces = F.split(tail, LINK_OPEN_PATTERN, -1)
    return F.transform(
        F.slice(pieces, 2, F.size(pieces) - 1),
        lambda piece: F.substring_index(piece, LINK_CLOSE, 1),
    )


def terms_of(body: Column) -> Column:
    """Array of terms in order of occurrence."""
    return F.regexp_extract_all(body, F.lit(TERM_PATTERN), 0)


def dump_reject_reason(value: Column) -> Column:
    """Why a dump line is not a page: ``empty``, ``no_title`` or ``empty_title``; null for pages."""
    close_at = title_close_at(value)
    return (
        F.when(value.rlike(r"^\s*$"), F.lit("empty"))
        .when(close_at == 0, F.lit("no_title"))
        .when(close_at == 1, F.lit("empty_title"))
    )
