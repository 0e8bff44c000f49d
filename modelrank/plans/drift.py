"""How far the rows of each week have moved from those before, column by column."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrank.operators.ranges import in_ranges
from modelrank.plans.modeling import SEGMENTS
from modelrank.plans.trials import week_start
from modelrank.sources.tables import read_table


def largest_difference(values: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Per period, how far its distribution is at most from the earlier one, within a range of values.

    ``values`` counts the rows of each value and period.  ``starts`` has for each period the rows
    below the range (``below``) and in all (``n``).
    """
    distinct, place = np.unique(values["value"].to_numpy(), return_inverse=True)
    of_period = values.groupby("period").indices
    earlier, below, n, found = np.zeros(len(distinct)), 0, 0, []
    for row in starts.sort_values("period").itertuples():
        at = of_period.get(row.period, [])
        counts = np.bincount(place[at], weights=values["rows"].to_numpy()[at], minlength=len(distinct))
        if n and row.n and len(distinct):
            gap = np.abs((below + np.cumsum(earlier)) / n - (row.below + np.cumsum(counts)) / row.n).max()
            found.append((starts["feature"].iloc[0], row.period, gap))
        earlier, below, n = earlier + counts, below + row.below, n + row.n
    return pd.DataFrame(found, columns=["feature", "period", "ks"])


def drift_by_period(rows: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compare the values of each period with those of all earlier periods.

    Returns a row for each ``period`` but the first and each ``feature``: ``n_before`` and ``n_week``, the
    values there are; ``missing_before`` and ``missing_week``, the share of rows without one (null or NaN);
    and ``ks``, the largest difference between the two cumulative distributions (Kolmogorov-Smirnov), null
    if either has no value.  A table without rows gives none.

    Equal values are counted first.  The distinct ones are then cut into ranges, which different
    tasks compare, each knowing how many rows of each period lie below its range.
    """
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns]))
    counts = in_ranges(rows.select(F.col(period).alias("period"), pairs).groupBy("feature", "value", "period").agg(F.count("*").alias("rows")), ["feature", "value"])

    # One row for each feature and period.
    there = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0))
    before = Window.partitionBy("feature").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("feature", "period").agg(there.alias("n"), F.sum("rows").alias("all")).withColumns(
        {"n_before": F.sum("n").over(before), "all_before": F.sum("all").over(before)})

    # One row for each range and period, also where the range has no row of the period.
    values = counts.where("value is not null")
    grid = values.select("feature", "_range").distinct().join(totals.select("feature", "period", "n"), "feature")
    held = values.groupBy("feature", "_range", "period").agg(F.sum("rows").alias("held"))
    below = Window.partitionBy("feature", "period").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grid.join(held, ["feature", "_range", "period"], "left")
              .select("feature", "_range", "period", "n", F.coalesce(F.sum("held").over(below), F.lit(0)))
              .toDF("feature", "part", "period", "n", "below"))
    kind = rows.schema[period].dataType.simpleString()
    gaps = values.toDF(*values.columns).groupBy("feature", "_range").cogroup(starts.toDF(*starts.columns).groupBy("feature", "part")).applyInPandas(
        largest_difference, f"feature string, period {kind}, ks double").groupBy("feature", "period").agg(F.max("ks").alias("ks"))
    share = lambda n, of: 1 - F.col(n) / F.col(of)
    return totals.where("all_before > 0").join(gaps, ["feature", "period"], "left").select(
        F.col("period").alias(period), "feature", "n_before", F.col("n").alias("n_week"),
        share("n_before", "all_before").alias("missing_before"), share("n", "all").alias("missing_week"), "ks")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's segments have moved from those that travel-time models were trained on."""
    rows = read_table(spark, data_dir, "segment_trips").withColumn("week_start", week_start(F.col("depart_time")))
    return drift_by_period(rows, "week_start", [*SEGMENTS.features, SEGMENTS.label])


#: The same result in DuckDB's dialect, over a view ``segment_trips``.
FEATURE_DRIFT_SQL = """
WITH typed AS (
  SELECT CAST(date_trunc('week', depart_time) AS DATE) AS week_start,
         COLUMNS(['direction', 'weekday', 'hour', 'distance_m', 'n_stops', 'dwell_s', 'passengers', 'travel_time_s'])::DOUBLE FROM segment_trips
), long AS (
  SELECT * FROM typed UNPIVOT INCLUDE NULLS (raw FOR feature IN (direction, weekday, hour, distance_m, n_stops, dwell_s, passengers, travel_time_s))
), cells AS (
  SELECT week_start, feature, CASE WHEN lower(CAST(raw AS VARCHAR)) NOT LIKE '%nan%' THEN raw END AS x, count(*) AS c FROM long GROUP BY ALL
), weeks AS (SELECT DISTINCT week_start AS week FROM cells
), sides AS (
  SELECT week, feature, x, coalesce(sum(c) FILTER (week_start < week), 0) AS b, coalesce(sum(c) FILTER (week_start = week), 0) AS w
  FROM cells JOIN weeks ON week_start <= week GROUP BY ALL
), sums AS (
  SELECT week, feature, sum(b) FILTER (x IS NOT NULL) AS nb, sum(w) FILTER (x IS NOT NULL) AS nw, sum(b) AS ab, sum(w) AS aw
  FROM sides GROUP BY ALL HAVING sum(b) > 0
), steps AS (
  SELECT week, feature, sum(b) OVER upto AS cb, sum(w) OVER upto AS cw FROM sides WHERE x IS NOT NULL WINDOW upto AS (PARTITION BY week, feature ORDER BY x)
)
SELECT week AS week_start, feature, coalesce(any_value(nb), 0)::BIGINT AS n_before, coalesce(any_value(nw), 0)::BIGINT AS n_week,
       1 - coalesce(any_value(nb), 0) / any_value(ab) AS missing_before, 1 - coalesce(any_value(nw), 0) / any_value(aw) AS missing_week,
       max(abs(cb / nullif(nb, 0) - cw / nullif(nw, 0))) AS ks
FROM sums LEFT JOIN steps USING (week, feature) GROUP BY week, feature
"""
