"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrank.operators.joins import broadcast_if_small
from modelrank.session import work_dir

#: ASCII white space: what separates words, as a character class.
SPACES = r"\x20\x09-\x0D"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there afterwards.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each step as soon as the step is done.

    For a chain of saved steps, none of which is run again.  Otherwise the files of all steps
    stay on disk until the driver collects its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def packed(df: DataFrame, **needed: Column) -> DataFrame:
    """The input row as one struct ``row`` beside the columns an operator works with.

    Names inside ``row`` cannot clash with the operator's own.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(row.alias("row"), *[c.alias(name) for name, c in needed.items()])


def unpacked(df: DataFrame, columns: list[str], added: list[str]) -> DataFrame:
    """Undo ``packed``: the input's ``columns``, then ``added``, which win over equal names."""
    taken = {name.lower() for name in added}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *added)


def running_totals(df: DataFrame, groups: list[str], position: str, value: str, rows_per_task: int = 200_000) -> DataFrame:
    """Add ``running``: the sum of ``value`` in each group up to and including ``position``.

    ``position`` is a hash from 0 to 2^63 - 1.  A large group is cut into ranges of it which
    different tasks sum up, so no group has to fit one task.
    """
    sizes = broadcast_if_small(df.groupBy(*groups).agg(F.ceil(F.count("*") / rows_per_task).alias("ranges")))
    cut = df.join(sizes, groups).withColumn("range", F.floor(F.col(position) / 2.0**63 * F.col("ranges")))
    # A join by the groups alone would leave all ranges of a group in one task.
    cut = cut.repartition(*groups, "range")
    before = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*groups, "range").agg(F.sum(value).alias("total"))
              .select(*groups, "range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy(*groups, "range").orderBy(position)
    return (cut.withColumn("running", F.sum(value).over(inside)).join(starts, [*groups, "range"])
            .withColumn("running", F.col("running") + F.col("start")).drop("range", "ranges", "start"))


def hash_position(*columns: Column) -> Column:
    """A repeatable hash of ``columns``, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


class PieceCache(dict):
    """Results per distinct piece of text, for the pieces met most recently.

    When ``limit`` entries are reached they become the older half, from which those that are
    met again come back.  Pieces over 64 characters are computed each time, so the memory
    stays bounded.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 140_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.older: dict = {}

    def __missing__(self, piece: Hashable) -> Any:
        value = self.older.get(piece, self)
        if value is self:
            value = self.compute(piece)
            if hasattr(piece, "__len__") and len(piece) > 64:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value
