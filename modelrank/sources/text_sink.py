"""Comma-joined text export for tools that read headerless CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # One decimal at least (8.5, 23.0), full precision beyond it.
        text = F.when(col == F.floor(col), F.format_string("%.1f", col)).otherwise(col.cast("string"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def joined_text_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``line`` per row: the columns as text joined by ``sep``, no quoting.

    Nulls become empty fields (``concat_ws`` would skip them and shift columns).
    """
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("line"))


def write_joined_text(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write the joined lines as text files into a new folder (fails if it exists)."""
    joined_text_lines(df, sep).write.mode("errorifexists").text(path)
