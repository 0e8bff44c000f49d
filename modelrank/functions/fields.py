"""Positional fields of tab-separated log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def split_fields(line: Column | str) -> Column:
    """Split a line on every tab into an array; empty fields count (limit -1)."""
    return F.split(F.col(line) if isinstance(line, str) else line, TAB, -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def int_or_null(text: Column) -> Column:
    """Text read as a 32-bit integer, or null when it is not one (such as ``NA`` or empty).

    Surrounding white space and a leading sign are accepted; decimals are not.
    """
    return text.try_cast("int")


def strip_quotes(text: Column) -> Column:
    """Remove every double-quote character and change nothing else."""
    return F.translate(text, '"', "")
