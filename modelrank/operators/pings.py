"""Cleaning and parsing the raw vehicle-position log.

A well-formed report has exactly 11 tab-separated fields (empty fields count):

====  =======================  ====  =========================
 0    latitude                  6    phase
 1    longitude                 7    route id
 2    time received (UTC)       8    trip id
 3    vehicle (bus) id          9    distance to next stop (m)
 4    distance along trip (m)  10    next stop id
 5    direction id
====  =======================  ====  =========================

Files start with a header line whose field 0 is ``latitude``, and headers also occur
mid-file.  A *clean* ping is a distinct line text that is well formed, not a header,
and whose time, bus id and direction parse.  Repeated texts count once: a copy of a
line carries no new information however far away it arrives.

All checks are column expressions of the line alone.  The cheap shape checks (field
count, header) run before the single shuffle that removes repeats, which carries only
the line and its id; parsing times and ids runs after it, once per distinct text and
in parallel over the reduce tasks.  The repeat removal is an aggregation, so copies
are collapsed map-side before they are shuffled, which keeps a heavily repeated line
from landing whole on one task.  Quarantine jobs (rejects) filter to bad lines first,
since those are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.functions.fields import int_or_null, split_fields, strip_quotes
from modelrank.functions.timefns import epoch_seconds, utc_date

N_FIELDS = 11
HEADER_FIELD0 = "latitude"

# Field positions of the feed.
LAT, LON, TIME, BUS, DIST_ALONG, DIRECTION, PHASE, ROUTE, TRIP, NEXT_DIST, STOP = range(11)

# Rejection reasons, in the order they are tested.
REASONS = ("field_count", "header", "bad_time", "bad_bus", "bad_direction")

# Raw key of a stop visit: bus, route, next stop, direction, compared as raw strings.
KEY_FIELDS = {"bus_raw": BUS, "route_id": ROUTE, "next_stop_id": STOP, "direction_raw": DIRECTION}
KEY_COLUMNS = list(KEY_FIELDS)


def _fields() -> Column:
    return split_fields("line")


def line_field(i: int) -> Column:
    """Field ``i`` of the ``line`` column, for lines already known to have more than
    ``i`` fields.  Cutting at the i-th and (i+1)-th tab avoids building the whole
    field array again for every field an expression reads."""
    return F.substring_index(F.substring_index(F.col("line"), "\t", i + 1), "\t", -1)


def well_formed_condition(fields: Column | None = None) -> Column:
    """Exactly 11 fields and field 0 not exactly ``latitude``."""
    f = _fields() if fields is None else fields
    return (F.size(f) == N_FIELDS) & (line_field(0) != HEADER_FIELD0)


def reject_reason(fields: Column | None = None) -> Column:
    """The first failed check of a line, or null when the line is clean."""
    f = _fields() if fields is None else fields
    return (F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
            .when(line_field(0) == HEADER_FIELD0, F.lit("header"))
            .when(epoch_seconds(line_field(TIME)).isNull(), F.lit("bad_time"))
            .when(int_or_null(line_field(BUS)).isNull(), F.lit("bad_bus"))
            .when(int_or_null(line_field(DIRECTION)).isNull(), F.lit("bad_direction")))


def clean_condition(fields: Column | None = None) -> Column:
    """A line passes every check (well formed, not a header, time/bus/direction parse)."""
    f = _fields() if fields is None else fields
    return (well_formed_condition(f)
            & epoch_seconds(line_field(TIME)).isNotNull()
            & int_or_null(line_field(BUS)).isNotNull()
            & int_or_null(line_field(DIRECTION)).isNotNull())


def well_formed_lines(log: DataFrame) -> DataFrame:
    """Rows of the log with exactly 11 fields that are not headers; repeats kept."""
    return log.where(well_formed_condition())


def distinct_clean_lines(log: DataFrame) -> DataFrame:
    """The cleaned log: each distinct well-formed, non-header line text once.

    Field values are not parsed, so lines with bad times or ids stay.
    """
    return well_formed_lines(log).select("line").distinct()


def dedupe_lines(log: DataFrame, keep_src_file: bool = False) -> DataFrame:
    """One row per distinct line text with the least ``line_id`` among its copies
    (and, optionally, the ``src_file`` of that copy)."""
    aggs = [F.min("line_id").alias("line_id")]
    if keep_src_file:
        aggs.append(F.min_by("src_file", "line_id").alias("src_file"))
    return log.groupBy("line").agg(*aggs)


def parse_clean(lines: DataFrame) -> DataFrame:
    """Parse lines already known to be clean into the ping columns.

    Output: ``line_id`` plus the raw key strings (``bus_raw``, ``route_id``,
    ``next_stop_id``, ``direction_raw``), typed ``bus_id`` and ``direction`` and epoch
    seconds ``t``.
    """
    f = _fields()
    return lines.select(
        "line_id",
        line_field(BUS).alias("bus_raw"),
        line_field(ROUTE).alias("route_id"),
        line_field(STOP).alias("next_stop_id"),
        line_field(DIRECTION).alias("direction_raw"),
        int_or_null(line_field(BUS)).alias("bus_id"),
        int_or_null(line_field(DIRECTION)).alias("direction"),
        epoch_seconds(line_field(TIME)).alias("t"),
    )


def clean_pings(log: DataFrame) -> DataFrame:
    """Distinct clean pings, each text once with the least ``line_id`` of its copies.

    Columns: ``line_id, bus_raw, route_id, next_stop_id, direction_raw, bus_id,
    direction, t``.  The cheap shape checks (field count, header) run before the
    shuffle that removes repeats; the time and id parsing runs after it, on each
    distinct text once and spread over all reduce tasks.  The validity test reads the
    aggregated ``line_id``, which keeps the optimizer from moving it back below the
    aggregation.
    """
    shaped = log.select("line_id", "line").where(well_formed_condition())
    distinct = dedupe_lines(shaped)
    valid = F.when(F.col("line_id").isNotNull(), parse_condition()).otherwise(F.lit(False))
    return parse_clean(distinct.where(valid))


def parse_condition() -> Column:
    """Time, bus id and direction of a well-formed line all parse."""
    return (epoch_seconds(line_field(TIME)).isNotNull()
            & int_or_null(line_field(BUS)).isNotNull()
            & int_or_null(line_field(DIRECTION)).isNotNull())


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def typed_scan(log: DataFrame) -> DataFrame:
    """Every well-formed data line as a typed eleven-column row (repeats kept).

    Numeric and time fields that are empty or do not parse wholly are null; string
    fields are kept exactly as written.
    """
    f = _fields()

    def num(i: int) -> Column:
        # A cast alone would also take a type suffix, as in "12d".
        return F.when(line_field(i).rlike(NUMBER_PATTERN), line_field(i).try_cast("double"))

    return log.where(well_formed_condition(f)).select(
        F.col("line_id").cast("long"),
        num(LAT).alias("latitude"),
        num(LON).alias("longitude"),
        F.timestamp_seconds(epoch_seconds(line_field(TIME))).alias("time_received"),
        int_or_null(line_field(BUS)).alias("vehicle_id"),
        num(DIST_ALONG).alias("distance_along_trip"),
        int_or_null(line_field(DIRECTION)).alias("direction"),
        line_field(PHASE).alias("phase"),
        line_field(ROUTE).alias("route_id"),
        line_field(TRIP).alias("trip_id"),
        num(NEXT_DIST).alias("next_stop_distance"),
        line_field(STOP).alias("next_stop_id"),
    )


def epoch_scan(log: DataFrame) -> DataFrame:
    """``line_id``, the time text as written and its epoch seconds (null if invalid)."""
    f = _fields()
    return log.where(well_formed_condition(f)).select(
        "line_id",
        line_field(TIME).alias("time_text"),
        epoch_seconds(line_field(TIME)).alias("epoch_s"),
    )


def unquoted_ids(log: DataFrame) -> DataFrame:
    """Route and stop fields of well-formed lines with every double quote removed."""
    f = _fields()
    return log.where(well_formed_condition(f)).select(
        "line_id",
        strip_quotes(line_field(ROUTE)).alias("route_id"),
        strip_quotes(line_field(STOP)).alias("next_stop_id"),
    )


def rejects(log: DataFrame) -> DataFrame:
    """Quarantine: each distinct line text the visit job drops, with the first reason.

    Copies are one line, represented by the least ``line_id`` and that row's
    ``src_file``.  Lines that pass every check give no row.
    """
    bad = (log.select("line_id", "src_file", "line")
              .where(reject_reason().isNotNull()))
    return (dedupe_lines(bad, keep_src_file=True)
            .select("line_id", "src_file", reject_reason().alias("reason")))


def quality_summary(log: DataFrame) -> DataFrame:
    """Per feed file, how many lines were repeated, corrupt, headers, unparseable,
    clean, and clean but late (their time's UTC date is before the file's date).

    A line is a repeat when a copy with a smaller ``line_id`` exists anywhere.  Lines
    are first aggregated per (text, file) -- partially, so copies collapse before any
    shuffle -- and only those small per-file groups meet in a window over the text to
    decide which file holds the first copy.  No task ever holds all copies of a text.
    """
    per_file = log.groupBy("line", "src_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_in_file"))
    by_text = Window.partitionBy("line")
    f = _fields()
    t = epoch_seconds(line_field(TIME))
    file_date = F.try_to_date(F.regexp_extract("src_file", r"avl/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    tagged = per_file.select(
        "src_file", "n",
        (F.col("first_in_file") == F.min("first_in_file").over(by_text)).cast("long").alias("n_first"),
        reject_reason(f).alias("reason"),
        F.coalesce(utc_date(t) < file_date, F.lit(False)).alias("late"),
    )
    first = F.col("n_first")
    reason = F.col("reason")

    def first_if(cond: Column) -> Column:
        return F.sum(F.when(cond, first).otherwise(F.lit(0)))

    return tagged.groupBy("src_file").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.col("n") - first).alias("n_repeat"),
        first_if(reason == "field_count").alias("n_corrupt"),
        first_if(reason == "header").alias("n_header"),
        first_if(reason.isin("bad_time", "bad_bus", "bad_direction")).alias("n_unparseable"),
        first_if(reason.isNull()).alias("n_clean"),
        first_if(reason.isNull() & F.col("late")).alias("n_late"),
    )
