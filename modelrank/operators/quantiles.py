"""Exact quantiles without holding a group's values in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
a hot group of continuous values (a busy route's travel times) cannot afford.  Here equal
values are first counted, so ties cost nothing.  The distinct values are cut into contiguous
ranges, totals per group and range give each range its first rank, and running counts inside
the ranges then show which values hold the ranks a quantile needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.operators.ranges import in_ranges


def grouped_quantiles(df: DataFrame, groups: Sequence[str], value: Column, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly around p (n - 1).

    ``value`` must already be null where it is missing (null or NaN).  Returns the
    group columns, ``_n`` (non-missing count) and one column per name in ``names``.
    Groups without values are absent; a null group is a group like any other.
    """
    groups = list(groups)
    counts = (df.select(*groups, value.alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranged = in_ranges(counts, [*groups, "_v"])
    totals = ranged.groupBy(*groups, "_range").agg(F.sum("_c").alias("_total"))
    # One row per group and range.
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(g).alias(f"_k_{g}") for g in groups], F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"),
                           F.sum("_total").over(Window.partitionBy(*groups)).alias("_n"))
    same = ranged["_range"] == starts["_r"]
    for g in groups:
        same = same & ranged[g].eqNullSafe(starts[f"_k_{g}"])
    inside = Window.partitionBy(*groups, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.withColumn("_upto", F.sum("_c").over(inside)).join(starts, same)
             .withColumn("_end", F.col("_start") + F.col("_upto")))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    found = [F.first("_n").alias("_n")]
    for i, p in enumerate(probs):
        position = (F.col("_n") - 1) * F.lit(p)
        found += [at(F.floor(position)).alias(f"_low{i}"), at(F.ceil(position)).alias(f"_high{i}")]
    out = ranks.groupBy(*groups).agg(*found).where(F.col("_n").isNotNull())
    part = [(F.col("_n") - 1) * F.lit(p) for p in probs]
    return out.select(*groups, "_n", *[
        (F.col(f"_low{i}") + (x - F.floor(x)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
        for i, (x, name) in enumerate(zip(part, names, strict=True))])
