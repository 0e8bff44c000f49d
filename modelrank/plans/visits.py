"""Position log to stop visits, and the reports built on clean pings and visits.

The visit table has one row per stop visit (a session of consecutive reports of one
bus with the same route, next stop and direction, split at gaps over 120 s):

    bus_id int, route_id string, next_stop_id string, direction int,
    half_hour_bucket double, duration_s bigint

``half_hour_bucket`` is the time of day of the session's median report, floored to
half hours; ``duration_s`` is the last report time minus the first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelrank.functions.timefns import half_hour_bucket, hour_bucket, hour_of_day, utc_date, weekday
from modelrank.operators import pings as P
from modelrank.operators.sessions import (
    DEFAULT_CHUNK_SECONDS,
    DEFAULT_GAP_SECONDS,
    label_sessions,
    sessions,
)
from modelrank.session import new_output_dir, work_dir
from modelrank.sources.tables import read_table
from modelrank.sources.text_sink import write_joined_text
from modelrank.sources.textlog import read_log_lines, read_log_table

VISIT_SCHEMA = T.StructType([
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("next_stop_id", T.StringType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("half_hour_bucket", T.DoubleType()),
    T.StructField("duration_s", T.LongType()),
])
VISIT_COLUMNS = [f.name for f in VISIT_SCHEMA.fields]

BUSIEST_ROUTE = "NVT Metro_SBS7"


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged position log ``ping_lines`` of a data folder."""
    return read_log_table(read_table(spark, data_dir, "ping_lines"))


# ---------------------------------------------------------------- building blocks

def pings_to_sessions(clean: DataFrame, gap: int = DEFAULT_GAP_SECONDS,
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Label clean pings with their session (see :mod:`modelrank.operators.sessions`)."""
    return label_sessions(clean, P.KEY_COLUMNS, "t", gap, chunk_seconds)


def visits_from_clean_pings(clean: DataFrame, gap: int = DEFAULT_GAP_SECONDS,
                            chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Visit table from clean pings (output of :func:`pings.clean_pings`)."""
    summary = sessions(clean, P.KEY_COLUMNS, "t", gap, chunk_seconds)
    return summary.select(
        F.col("bus_raw").try_cast("int").alias("bus_id"),
        "route_id", "next_stop_id",
        F.col("direction_raw").try_cast("int").alias("direction"),
        half_hour_bucket(F.col("median_t")).alias("half_hour_bucket"),
        F.col("duration_s").cast("long").alias("duration_s"),
    )


def visits_from_log(log: DataFrame, gap: int = DEFAULT_GAP_SECONDS,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Raw log (``line_id, src_file, line``) to the visit table."""
    return visits_from_clean_pings(P.clean_pings(log), gap, chunk_seconds)


def run_stop_visits(spark: SparkSession, log_paths: str | Iterable[str], visits_path: str,
                    rejects_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Batch job over raw log text files (folder, glob or list of paths).

    Drops headers, corrupt and repeated lines, writes the visit table as Parquet with
    its fixed schema to ``visits_path`` and, when given, the rejects (unparseable and
    malformed lines with their reason) to ``rejects_path``.  Returns the written
    visit table read back.
    """
    log = read_log_lines(spark, log_paths)
    visits = visits_from_log(log)
    visits.write.mode(mode).parquet(visits_path)
    if rejects_path:
        P.rejects(log).write.mode(mode).parquet(rejects_path)
    return spark.read.schema(VISIT_SCHEMA).parquet(visits_path)


def index_visits(visits: DataFrame) -> DataFrame:
    """Replace route and stop ids with frequency-ranked codes (most frequent 0).

    One multi-column ``StringIndexer`` fits both vocabularies in a single pass; the
    vocabularies are bounded by the number of routes and stops.
    """
    indexer = StringIndexer(inputCols=["route_id", "next_stop_id"],
                            outputCols=["route_id_index", "next_stop_id_index"],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    indexed = indexer.fit(visits).transform(visits)
    return indexed.select("bus_id", "direction", "half_hour_bucket", "duration_s",
                          "route_id_index", "next_stop_id_index")


# ---------------------------------------------------------------- jobs on a data folder

def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop visit built from the raw position log."""
    return visits_from_log(log_table(spark, data_dir))


def clean_ping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct well-formed, non-header log lines: what the session job starts from."""
    return P.distinct_clean_lines(log_table(spark, data_dir))


def ping_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed data line as a typed eleven-column row."""
    return P.typed_scan(log_table(spark, data_dir))


def ping_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time field of each well-formed line as written and as epoch seconds."""
    return P.epoch_scan(log_table(spark, data_dir))


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and stop ids with stray double quotes removed."""
    return P.unquoted_ids(log_table(spark, data_dir))


def ping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean ping of a multi-ping key with its session number."""
    clean = P.clean_pings(log_table(spark, data_dir))
    labelled = pings_to_sessions(clean)
    return labelled.select("line_id", "bus_id", "route_id", "next_stop_id", "direction",
                           F.col("t").alias("epoch_s"), "session_no")


def ping_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time keys of each clean ping: hour of day, weekday, hours since epoch, half hour."""
    clean = P.clean_pings(log_table(spark, data_dir))
    t = F.col("t")
    return clean.select("line_id", t.alias("epoch_s"), hour_of_day(t).alias("hour_of_day"),
                        weekday(t).alias("weekday"), hour_bucket(t).alias("hour_bucket"),
                        half_hour_bucket(t).alias("half_hour_bucket"))


def pings_for_route_of(log: DataFrame, route: str = BUSIEST_ROUTE, bus: str | None = None,
                       stop: str | None = None) -> DataFrame:
    """Clean pings of one route, optionally one bus or stop, matched on raw fields.

    The match is a function of the line text, so it is applied before repeats are
    removed and only the route's lines reach the shuffle.
    """
    well_formed = P.well_formed_condition()
    cond = well_formed & (P.line_field(P.ROUTE) == route)
    if bus is not None:
        cond = cond & (P.line_field(P.BUS) == bus)
    if stop is not None:
        cond = cond & (P.line_field(P.STOP) == stop)
    clean = P.clean_pings(log.where(cond))
    return clean.select("line_id", "bus_id", F.timestamp_seconds("t").alias("time_received"),
                        "next_stop_id", "direction")


def pings_for_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports of the busiest route."""
    return pings_for_route_of(log_table(spark, data_dir))


def ping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct dropped line with the first reason it failed."""
    return P.rejects(log_table(spark, data_dir))


def ping_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file, counts of repeated, corrupt, header, unparseable, clean, late lines."""
    return P.quality_summary(log_table(spark, data_dir))


def ping_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One modelling row per clean ping: hour, weekday, bus, direction, stop, route."""
    clean = P.clean_pings(log_table(spark, data_dir))
    t = F.col("t")
    return clean.select(hour_of_day(t).alias("hour"), weekday(t).alias("weekday"),
                        "bus_id", "direction", "next_stop_id", "route_id")


def hourly_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports and distinct buses per route and hour since the epoch."""
    clean = P.clean_pings(log_table(spark, data_dir))
    return (clean.groupBy("route_id", hour_bucket(F.col("t")).alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("bus_raw").alias("n_buses")))


def bus_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus and UTC service date: reports, routes served, first and last report."""
    clean = P.clean_pings(log_table(spark, data_dir))
    return (clean.groupBy("bus_id", utc_date(F.col("t")).alias("service_date"))
            .agg(F.count(F.lit(1)).alias("n_pings"),
                 F.count_distinct("route_id").alias("n_routes"),
                 F.timestamp_seconds(F.min("t")).alias("first_seen"),
                 F.timestamp_seconds(F.max("t")).alias("last_seen")))


def visit_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit count, mean, median and longest duration per route, stop, direction and
    half hour of day.

    Durations are whole seconds bounded by a session's length, so the exact median's
    buffer (one entry per distinct duration) stays small even for a busy group.
    """
    visits = stop_visits(spark, data_dir)
    return (visits.groupBy("route_id", "next_stop_id", "direction", "half_hour_bucket")
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.avg("duration_s").alias("mean_duration_s"),
                 F.median("duration_s").alias("median_duration_s"),
                 F.max("duration_s").alias("max_duration_s")))


def approx_visit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 visit duration per route (relative rank error 1e-4)."""
    visits = stop_visits(spark, data_dir)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], 10000)
    return (visits.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("n_visits"), q.alias("_q"))
            .select("route_id", "n_visits",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def indexed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit table with route and stop ids replaced by frequency-ranked codes."""
    return index_visits(stop_visits(spark, data_dir))


def visits_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visit table as headerless comma-joined text into a new folder and
    return the written lines."""
    path = new_output_dir(spark, "visits-text")
    write_joined_text(stop_visits(spark, data_dir), path)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def segments_from_sessions(found: DataFrame, max_wait: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Stop-to-stop travel times: visits of one bus that follow each other within ``max_wait`` seconds.

    The visits of a bus are ordered by day; where a day ends, the first visit of its next
    day follows.  So a bus with very many visits is spread over several tasks.
    """
    order = ["first_t", "last_t", "next_stop_id", "route_id", "direction"]
    visits = found.select("bus_id", *order, F.floor(F.col("first_t") / 86400).alias("day"), F.struct(*order).alias("visit"))
    firsts = visits.groupBy("bus_id", "day").agg(F.min("visit").alias("first"))
    firsts = firsts.select("bus_id", "day", F.lead("first").over(Window.partitionBy("bus_id").orderBy("day")).alias("later"))
    following = F.lead("visit").over(Window.partitionBy("bus_id", "day").orderBy(*order))
    pairs = visits.withColumn("next", following).join(firsts, ["bus_id", "day"]).withColumn("next", F.coalesce("next", "later"))
    wait, depart = F.col("next.first_t") - F.col("last_t"), F.col("last_t")
    joined = (F.col("next.route_id") == F.col("route_id")) & (F.col("next.direction") == F.col("direction"))
    return pairs.where(joined & (F.col("next.next_stop_id") != F.col("next_stop_id")) & wait.between(0, max_wait)).select(
        "bus_id", "route_id", "direction", F.col("next_stop_id").alias("from_stop_id"), F.col("next.next_stop_id").alias("to_stop_id"),
        F.timestamp_seconds(depart).alias("depart_time"), weekday(depart).alias("weekday"), hour_of_day(depart).alias("hour"),
        (F.col("next.last_t") - depart).cast("long").alias("travel_time_s"))


def segment_times_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled stop-to-stop travel times built from the raw log, to train travel-time models."""
    found = sessions(P.clean_pings(log_table(spark, data_dir)), P.KEY_COLUMNS, "t")
    return segments_from_sessions(found.withColumns({
        "bus_id": F.col("bus_raw").try_cast("int"), "direction": F.col("direction_raw").try_cast("int")}))


GAP_CHOICES = (60, 120, 300)


def visit_gap_sensitivity(spark: SparkSession, data_dir: str, gaps: tuple[int, ...] = GAP_CHOICES) -> DataFrame:
    """How the visit table depends on the session gap: per gap (seconds) and route,
    the number of visits and their exact median duration.

    A planner choosing the gap sees how many visits split or merge as it grows.  The
    clean pings are computed once; each gap reuses them.
    """
    from modelrank.operators.quantiles import grouped_quantiles

    work_dir(spark)
    clean = P.clean_pings(log_table(spark, data_dir)).select(*P.KEY_COLUMNS, "t").checkpoint()
    per_gap = [visits_from_clean_pings(clean, gap=g).select(F.lit(g).alias("gap_s"), "route_id", "duration_s")
               for g in gaps]
    visits = per_gap[0]
    for more in per_gap[1:]:
        visits = visits.unionByName(more)
    counts = visits.groupBy("gap_s", "route_id").agg(F.count(F.lit(1)).alias("n_visits"))
    medians = grouped_quantiles(visits, ["gap_s", "route_id"], F.col("duration_s").cast("double"), [0.5],
                                ["median_duration_s"]).drop("_n")
    return counts.join(medians, ["gap_s", "route_id"]).select(
        F.col("gap_s").cast("int"), "route_id", "n_visits", "median_duration_s")
