"""Labelled tables: completeness, feature/label split, hash-based sides and previews."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelrank.functions.hashing import FOLD_SALT, SPLIT_SALT, hash_bucket, row_hash_bucket

CLASSIFICATION = "classification"
REGRESSION = "regression"
PROBLEM_TYPES = (CLASSIFICATION, REGRESSION)


@dataclass(frozen=True)
class Problem:
    """What to learn from a labelled table.

    ``label`` is the response column; ``features`` default to every other column
    except ``id_cols``.  ``hint`` picks the feature scaling (see
    :func:`modelrank.operators.features.prepare_stages`).  ``key`` names the column
    hashed for the train/test split and folds; with no key the whole row is hashed.
    """

    label: str = "class"
    problem_type: str = CLASSIFICATION
    features: tuple[str, ...] | None = None
    id_cols: tuple[str, ...] = ()
    key: str | None = None
    hint: str = "LogisticR"

    def __post_init__(self):
        if self.problem_type not in PROBLEM_TYPES:
            raise ValueError(f"problem_type must be one of {PROBLEM_TYPES}, got {self.problem_type!r}")

    def feature_columns(self, df: DataFrame) -> list[str]:
        if self.features is not None:
            return list(self.features)
        skip = {self.label, *self.id_cols}
        return [c for c in df.columns if c not in skip]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def complete_condition(df: DataFrame, cols: Sequence[str] | None = None,
                       finite: bool = False) -> Column:
    """No null in ``cols`` (default all), no NaN in floating ones and, when ``finite``,
    no infinity either."""
    cols = list(cols) if cols is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        cond = cond & col.isNotNull()
        if _is_floating(df, c):
            cond = cond & ~F.isnan(col)
            if finite:
                cond = cond & (F.abs(col) != F.lit(float("inf")))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None, finite: bool = False) -> DataFrame:
    """Rows with no missing value (null, or NaN in floating columns), label included.

    Infinity is a value unless ``finite`` is set.  Idempotent.
    """
    return df.where(complete_condition(df, cols, finite))


def shape(df: DataFrame, problem: Problem) -> DataFrame:
    """One row: complete rows (``n_rows``) and feature columns (``n_features``)."""
    n_features = len(problem.feature_columns(df))
    return drop_incomplete(df).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_features).cast("int").alias("n_features"))


def split_bucket(df: DataFrame, key: str | None, buckets: int = 100, salt: str = SPLIT_SALT) -> Column:
    """Hash bucket of a row's key (or of the whole row when there is no key)."""
    if key is None:
        return row_hash_bucket(df.columns, buckets, salt)
    return hash_bucket(F.col(key), buckets, salt)


def with_side(df: DataFrame, key: str | None, test_percent: int = 30) -> DataFrame:
    """Add ``bucket`` (0..99) and ``side`` ('test' when bucket < test_percent)."""
    return (df.withColumn("bucket", split_bucket(df, key))
              .withColumn("side", F.when(F.col("bucket") < test_percent, "test").otherwise("train")))


def train_test(df: DataFrame, key: str | None, test_percent: int = 30) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by key hash; the side of a row never depends on other rows."""
    b = split_bucket(df, key)
    return df.where(b >= test_percent), df.where(b < test_percent)


def with_folds(df: DataFrame, key: str | None, folds: int, name: str = "fold") -> DataFrame:
    """Add a fold number 0..folds-1 from a hash with a salt other than the split's."""
    return df.withColumn(name, split_bucket(df, key, folds, FOLD_SALT))


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stable order: ``order`` columns then all others, ascending,
    nulls first (NaN sorts above every number, so last among doubles)."""
    first = list(order or [])
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in first + rest]).limit(n)
