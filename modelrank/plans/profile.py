"""Profiling jobs over the labelled tables, and the CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrank.operators import profiling as PR
from modelrank.operators.dataset import Problem, drop_incomplete, preview, shape
from modelrank.operators.quantiles import grouped_quantiles
from modelrank.session import new_output_dir
from modelrank.sources.csv_io import read_csv, write_csv
from modelrank.sources.tables import read_table

TRAFFIC_COLUMNS = ["deadCars", "flux", "queue", "time", "density", "totalCars", "class"]
SEGMENT_BOX_COLUMNS = ["direction", "weekday", "hour", "distance_m", "n_stops", "dwell_s",
                       "passengers", "travel_time_s"]
COLLIDER_PROBLEM = Problem(label="label", id_cols=("event_id",), key="event_id")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First rows of the segment table ordered by segment id, then every other column."""
    return preview(read_table(spark, data_dir, "segment_trips"), n, ["segment_id"])


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision events with no null in any column and no NaN (infinity is a value)."""
    return drop_incomplete(read_table(spark, data_dir, "collider_events"))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows and feature columns the collision table offers for modelling."""
    return shape(read_table(spark, data_dir, "collider_events"), COLLIDER_PROBLEM)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every column of the segment table."""
    return PR.cardinality(read_table(spark, data_dir, "segment_trips"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric segment column."""
    return PR.describe(read_table(spark, data_dir, "segment_trips"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens per species label (raw strings), null as its own row."""
    return PR.class_balance(read_table(spark, data_dir, "flower_specimens"), "species")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of the traffic-run columns."""
    return PR.histogram(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian kernel densities of the traffic-run columns on 1000 points."""
    return PR.density(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities of the traffic-run columns from pre-binned values."""
    return PR.approx_density(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the traffic-run columns, label included."""
    return PR.correlation(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 joint binned counts of every traffic-run column pair."""
    return PR.pair_grid(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of the numeric segment columns."""
    return PR.box_stats(read_table(spark, data_dir, "segment_trips"), SEGMENT_BOX_COLUMNS)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the numeric segment columns from approximate quartiles."""
    return PR.approx_box_stats(read_table(spark, data_dir, "segment_trips"), SEGMENT_BOX_COLUMNS)


def profile_of(df: DataFrame, cols: list[str]) -> DataFrame:
    """Histogram, density, correlation and pair grid of ``cols`` as one long table.

    Columns ``section, feature_x, feature_y, bin_x, bin_y, x, value``: histogram rows
    carry the bin and count, density rows the grid point, ``x`` and density,
    correlation rows ``r``, pair-grid rows the two bins and count.  The input is
    persisted once so the four profiles share one scan of the source.
    """
    cached = df.select(*cols).persist()
    try:
        # One statistics pass (ranges, counts, deviations, pairwise correlations)
        # feeds all four profiles.
        stats = PR.column_stats(cached, cols, pairs=True)
        hist_counts, grid_counts = PR.binned_profile(cached, cols, stats=stats)
        hist = hist_counts.select(
            F.lit("histogram").alias("section"), F.col("feature").alias("feature_x"),
            F.lit(None).cast("string").alias("feature_y"), F.col("bin").alias("bin_x"),
            F.lit(None).cast("int").alias("bin_y"), F.col("lo").alias("x"), F.col("n").cast("double").alias("value"))
        dens = PR.density(cached, cols, stats=stats).select(
            F.lit("density").alias("section"), F.col("feature").alias("feature_x"),
            F.lit(None).cast("string").alias("feature_y"), F.col("point").alias("bin_x"),
            F.lit(None).cast("int").alias("bin_y"), "x", F.col("density").alias("value"))
        corr = PR.correlation(cached, cols, stats=stats).select(
            F.lit("correlation").alias("section"), "feature_x", "feature_y",
            F.lit(None).cast("int").alias("bin_x"), F.lit(None).cast("int").alias("bin_y"),
            F.lit(None).cast("double").alias("x"), F.col("r").alias("value"))
        grid = grid_counts.select(
            F.lit("pair_grid").alias("section"), "feature_x", "feature_y", "bin_x", "bin_y",
            F.lit(None).cast("double").alias("x"), F.col("n").cast("double").alias("value"))
        result = hist.unionByName(dens).unionByName(corr).unionByName(grid)
        # Materialise in the shared work folder before the cached input is released.
        return result.checkpoint(eager=True)
    finally:
        cached.unpersist()


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles of the traffic runs in one call."""
    from modelrank.session import work_dir
    work_dir(spark)
    return profile_of(read_table(spark, data_dir, "traffic_runs"), TRAFFIC_COLUMNS)


def segment_travel_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel-time profile per route and hour of day: the baseline a model must beat."""
    seg = read_table(spark, data_dir, "segment_trips")
    y = F.col("travel_time_s")
    d = F.col("distance_m")
    rows = seg.where(y.isNotNull() & ~F.isnan(y))
    means = (rows.groupBy("route_id", "hour")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_travel_time_s"),
                  F.avg(F.when(d.isNotNull() & ~F.isnan(d), d)).alias("mean_distance_m")))
    # Exact medians without collecting a busy route's travel times in one task.
    medians = grouped_quantiles(rows, ["route_id", "hour"], y, [0.5], ["median_travel_time_s"])
    m = medians.select(F.col("route_id").alias("_r"), F.col("hour").alias("_h"), "median_travel_time_s")
    joined = means.join(m, means["route_id"].eqNullSafe(m["_r"]) & means["hour"].eqNullSafe(m["_h"]))
    return joined.select("route_id", "hour", "n", "mean_travel_time_s", "median_travel_time_s",
                         "mean_distance_m")


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header (refusing an existing path), read it back with
    inferred types and malformed rows dropped, and cast to ``df``'s types."""
    write_csv(df, path)
    back = read_csv(spark, path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table after a CSV round trip through a new folder."""
    seg = read_table(spark, data_dir, "segment_trips")
    return csv_round_trip(spark, seg, new_output_dir(spark, "segments-csv"))
