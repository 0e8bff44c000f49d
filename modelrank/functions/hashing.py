"""Repeatable hash buckets for train/test splits and cross-validation folds.

A row's side must not depend on partitioning or on other rows, so it is a pure
function of a key: the first 8 hex digits of ``md5('<salt>:' || key)`` read as an
unsigned number, modulo the bucket count.  The same expression is easy to state in
SQL engines, which keeps splits comparable across tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "7"   # salt of the train/test split
FOLD_SALT = "fold"  # salt of cross-validation folds, different from the split's


def hash_bucket(key: Column, buckets: int = 100, salt: str = SPLIT_SALT) -> Column:
    """Bucket 0..buckets-1 of ``key`` (cast to text) under ``salt``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def row_hash_bucket(cols: list[str], buckets: int = 100, salt: str = SPLIT_SALT) -> Column:
    """Bucket of a whole row, for tables without a key: the columns' JSON text is hashed."""
    return hash_bucket(F.to_json(F.struct(*[F.col(c) for c in cols])), buckets, salt)
