"""Scores of predictions: accuracy, R-squared and exact ROC AUC, as aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelrank.operators.ranges import in_ranges


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``n_correct``, ``accuracy`` (null when n = 0)."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("long")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("n_correct")).select(
        "n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n")).alias("accuracy"))


def accuracy_value(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    return accuracy(pred, label, prediction).first()["accuracy"]


def r2(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` and ``r2`` = 1 - SSE/SST (null when SST is 0), in one pass.

    SST is computed from sums as n * var_pop, which Spark evaluates stably.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    stats = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"),
                     (F.var_pop(y) * F.count(y)).alias("sst"))
    return stats.select("n", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def r2_value(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    return r2(pred, label, prediction).first()["r2"]


def roc_auc(df: DataFrame, score: str, label: str, ranges: int | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    Positives (label 1) and negatives are counted per distinct score (partial
    aggregation, so a score held by many rows is one row).  The distinct scores are
    range-partitioned; per-range totals (one row per range) give each range its count
    of negatives below it, and a window inside each range adds the rest.  No task
    sees more than one range of scores.
    AUC = sum over scores of pos(s) * (neg below s + neg(s) / 2), divided by P * N.
    """
    is_pos = (F.col(label) == 1)
    per_score = (df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
                 .groupBy(score)
                 .agg(F.count(F.when(is_pos, 1)).alias("pos"), F.count(F.when(~is_pos, 1)).alias("neg")))
    ranged = in_ranges(per_score, [score], ranges)
    totals = (ranged.groupBy("_range").agg(F.sum("neg").alias("_rneg"))
              .withColumn("_neg_before", F.coalesce(
                  F.sum("_rneg").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    within = Window.partitionBy("_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a proven small side.
    contrib = (ranged.join(F.broadcast(totals), "_range")
               .withColumn("_neg_below", F.col("_neg_before") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
               .select((F.col("pos") * (F.col("_neg_below") + F.col("neg") / 2)).alias("c"), "pos", "neg"))
    return contrib.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("c").alias("_c")).select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_c") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))
