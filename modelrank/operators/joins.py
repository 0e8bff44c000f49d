"""Joins with tables that are small as a rule, but not by definition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.session import work_dir


def broadcast_if_small(df: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Save ``df``, and have joins send it to all executors if it has at most ``most_bytes``.

    Then the rows it is joined with stay where they are, however many of them share a key.
    A larger table is joined by a shuffle.
    """
    work_dir(df.sparkSession)
    df = df.checkpoint()
    # 16 bytes a value beside its text hold any number.
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16 * len(df.columns))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df
