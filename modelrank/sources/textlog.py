"""Raw position-log input.

The feed lands as plain text files (``avl/<date>/<feed>.tsv``), one report per line.
``read_log_lines`` reads such files by folder, glob or list of paths;
``read_log_table`` adapts a table that already holds the lines (columns ``line_id``,
``src_file``, ``line``), which is how logs are usually staged in a lake.  Both give the
same columns, so every log job accepts either.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("src_file", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])


def read_log_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read raw log text from a folder, a glob or a list of paths.

    Each line becomes a row with ``src_file`` (the file it came from, from the file
    source's metadata column) and ``line`` (without its newline; a trailing carriage
    return is kept, as in the feed).  ``line_id`` is unique within the read; it grows
    within each input split but is not a global arrival order.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(path_list)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("value").alias("line"),
    )


def read_log_table(df: DataFrame) -> DataFrame:
    """Project a staged log table to the columns the log jobs use."""
    return df.select(F.col("line_id").cast("long"), F.col("src_file"), F.col("line"))
