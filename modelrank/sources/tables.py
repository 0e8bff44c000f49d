"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """A value that changes when the table's files do, on any file system Spark reads."""
    files = spark.read.parquet(table_path(data_dir, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(files.distinct().agg(F.count("*"), F.sum("file_size"), F.max("file_modification_time"), F.bit_xor(F.xxhash64("*"))).first())
