"""Reports for riders and planners, built from the raw position log."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrank.functions.fields import int_or_null
from modelrank.functions.timefns import SECONDS_PER_DAY, epoch_seconds, hour_of_day
from modelrank.operators import pings as P
from modelrank.operators.sessions import sessions
from modelrank.plans.visits import log_table, segments_from_sessions
from modelrank.session import work_dir

# ------------------------------------------------------------------ headways

STOP = ["route_id", "next_stop_id", "direction"]


def stop_passings(log: DataFrame) -> DataFrame:
    """The last report (``t``) of each bus on its way to a stop, per trip and day (since the epoch).

    Copies of a line don't change the last report, so they need not be removed first.
    """
    trip = [F.floor(F.col("t") / SECONDS_PER_DAY).alias("day"), "bus_id", "trip_id", *STOP]
    pings = log.where(P.well_formed_condition()).select(
        epoch_seconds(P.line_field(P.TIME)).alias("t"), int_or_null(P.line_field(P.BUS)).alias("bus_id"), int_or_null(P.line_field(P.DIRECTION)).alias("direction"),
        P.line_field(P.TRIP).alias("trip_id"), P.line_field(P.ROUTE).alias("route_id"), P.line_field(P.STOP).alias("next_stop_id"))
    return pings.dropna(subset=["t", "bus_id", "direction"]).groupBy(*trip).agg(F.max("t").alias("t"))


def headways(passings: DataFrame) -> DataFrame:
    """Regularity of service per stop and hour of day: number and mean of the times between buses,
    and the mean wait of riders who come at any time.

    More riders come during a long gap than during a short one, so the wait is half of the mean
    headway only if buses are evenly spaced.  It is null if all buses came at once.
    """
    before = F.lag("t").over(Window.partitionBy("day", *STOP).orderBy("t"))
    gaps = passings.withColumn("gap", F.col("t") - before).where("gap is not null")
    return gaps.groupBy(*STOP, hour_of_day(F.col("t")).alias("hour")).agg(
        F.count("*").alias("n_headways"), F.avg("gap").alias("mean_headway_s"),
        (F.sum(F.col("gap") * F.col("gap")) / F.nullif(2 * F.sum("gap"), F.lit(0))).alias("mean_wait_s"))


def bus_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly buses serve each stop, and the wait that riders should expect."""
    return headways(stop_passings(log_table(spark, data_dir)))


# ------------------------------------------------------------------ arrivals

LINE = ["route_id", "direction"]


def usual_legs(segments: DataFrame) -> DataFrame:
    """Where buses usually go from each stop of a line (``to_stop_id``), and the median time it takes.

    Times are whole seconds, so a median holds one entry for each distinct one.
    """
    legs = segments.groupBy(*LINE, "from_stop_id", "to_stop_id").agg(F.count("*").alias("n"), F.median("travel_time_s").alias("usual_s"))
    chosen = F.min_by(F.struct("to_stop_id", "usual_s"), F.struct(-F.col("n"), "to_stop_id")).alias("leg")
    return legs.groupBy(*LINE, "from_stop_id").agg(chosen).select(*LINE, "from_stop_id", "leg.*")


def stops_ahead(last_visits: DataFrame, legs: DataFrame) -> DataFrame:
    """The stops that each bus will reach and when, up to the end of the line or its first repeated stop.

    ``last_visits`` has one row per bus: ``bus_id``, the line, ``stop_id`` and ``last_seen``.  What meets
    in a task is one line: a row for each of its stops and each bus last seen on it.
    """
    def follow(buses: pd.DataFrame, legs: pd.DataFrame) -> pd.DataFrame:
        leg_from = dict(zip(legs["from_stop_id"], zip(legs["to_stop_id"], legs["usual_s"])))

        def path(stop: str) -> Iterator[tuple[int, str, float]]:
            passed, eta = {stop}, 0.0
            while stop in leg_from and leg_from[stop][0] not in passed:
                stop, usual = leg_from[stop]
                eta += usual
                passed.add(stop)
                yield len(passed) - 1, stop, eta

        rows = [(bus.bus_id, bus.route_id, bus.direction, bus.last_seen, *ahead) for bus in buses.itertuples() for ahead in path(bus.stop_id)]
        return pd.DataFrame(rows, columns=["bus_id", *LINE, "last_seen", "stops_ahead", "stop_id", "eta_s"])

    return last_visits.groupBy(*LINE).cogroup(legs.groupBy(*LINE)).applyInPandas(
        follow, "bus_id int, route_id string, direction int, last_seen long, stops_ahead int, stop_id string, eta_s double")


def arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each bus should reach the stops ahead of it, in seconds after it was last seen."""
    work_dir(spark)
    found = sessions(P.clean_pings(log_table(spark, data_dir)), P.KEY_COLUMNS, "t")
    visits = found.select(F.col("bus_raw").try_cast("int").alias("bus_id"), F.col("direction_raw").try_cast("int").alias("direction"),
                          "route_id", "next_stop_id", "first_t", "last_t").checkpoint()
    last = visits.groupBy("bus_id").agg(F.max(F.struct("first_t", "last_t", "next_stop_id", *LINE)).alias("v"))
    last = last.select("bus_id", "v.route_id", "v.direction", F.col("v.next_stop_id").alias("stop_id"), F.col("v.last_t").alias("last_seen"))
    return stops_ahead(last, usual_legs(segments_from_sessions(visits))).withColumn("last_seen", F.timestamp_seconds("last_seen"))
