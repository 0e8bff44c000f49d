"""Contiguous slices of a table in a given order, as ``_range``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.session import work_dir


def in_ranges(df: DataFrame, order: Sequence, ranges: int | None = None) -> DataFrame:
    """``df`` cut into balanced slices of ``order``, numbered from 0 in the column ``_range``.

    Spark samples the borders anew for every plan, so the slices are written once: whatever
    is computed from them afterwards sees the same borders.  ``ranges`` defaults to the number
    of shuffle partitions.
    """
    spark = df.sparkSession
    work_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
