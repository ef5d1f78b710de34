"""Splitting ``key<TAB>value`` text lines at their first tab."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def tab_at(line: Column) -> Column:
    """1-based position of the first tab; 0 if none."""
    return F.instr(line, TAB)


def key_of(line: Column) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.substring_index(line, TAB, 1)


def rest_of(line: Column) -> Column:
    """Text after the first tab (further tabs kept); empty when there is no tab."""
    at = tab_at(line)
    return F.when(at > 0, line.substr(at + 1, F.length(line) + 1)).otherwise(F.lit(""))


def has_tab(text: Column) -> Column:
    return F.instr(text, TAB) > 0


def has_line_break(text: Column) -> Column:
    return text.rlike("[\r\n]")
