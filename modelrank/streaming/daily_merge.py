"""Merge new log lines into a persistent visit table, in parts that can be run again.

Layout under ``store_dir``:

* ``pings/part=<p>/`` -- the distinct clean pings of one part of the log (a feed date, or
  a batch of arriving files), with the line text and a hash of the key;
* ``visits/bucket=<b>/`` -- the visits with their raw key, partitioned by key bucket;
* ``rejects/part=<p>/`` -- the part's dropped lines with their reason;
* ``pending/part=<p>/`` -- keys and days whose visits a run has yet to compute.

A run replaces the part's pings and rejects.  Where the part's old or new pings have reports of a
key on a day, it then recomputes the key's visits of that day, and those that reach into the day
or come within the session gap of it, from all stored parts, repeats removed by line text.
All other visits are kept as they are.  Lines may therefore arrive in any order and however late:
visits that they extend, join or split are replaced, and so are visits that a corrected file no
longer supports.  Running a part again changes nothing.  The keys and days of the old pings are
noted before these are replaced.  So a run that was stopped at any point is made good by running
its part again.

Keys are told apart by their hash when visits are chosen; keys that share one are recomputed
together.  A single report of a key is stored as a visit, but is read as one only once the key has
another report.

Every written partition starts with a row of nulls, so that a part without clean pings or a
bucket without visits replaces its old rows too.  Readers leave these rows out.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelrank.functions.timefns import half_hour_bucket
from modelrank.operators import pings as P
from modelrank.operators.sessions import DEFAULT_GAP_SECONDS, sessions
from modelrank.plans.visits import log_table
from modelrank.session import new_output_dir

DEFAULT_BUCKETS = 8
#: The part that holds lines of files without a date in their path.
UNDATED = "undated"

_PINGS = "line string, bus_raw string, route_id string, next_stop_id string, direction_raw string, t long, key_hash long, part string"
_VISITS = ("bus_raw string, route_id string, next_stop_id string, direction_raw string, n_pings long, first_t long, last_t long, "
           "median_t long, key_hash long, bucket int")
_PENDING = "key_hash long, day long, part string"
_DAY = 86400
_REJECTS = "line_id long, src_file string, reason string, part string"


def feed_date():
    """The date in a feed file path ``avl/<date>/...``; files without one share a part."""
    date = F.regexp_extract("src_file", r"avl/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(date != "", date).otherwise(F.lit(UNDATED))


def _key_hash():
    return F.xxhash64(*P.KEY_COLUMNS)


def _key_bucket(buckets: int):
    return F.pmod("key_hash", F.lit(buckets)).cast("int")


def _day(t: Column) -> Column:
    return F.floor(t / _DAY)


def _replace(df: DataFrame, schema: str, path: str, by: str, values: list) -> None:
    """Replace the partitions ``values`` of column ``by`` with the rows of ``df``."""
    spark = df.sparkSession
    marks = spark.range(0, 1, 1, 1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(by))
    columns = [c.split()[0] for c in schema.split(", ")]
    (df.unionByName(marks, allowMissingColumns=True).select(*columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _noted(df: DataFrame) -> DataFrame:
    """The rows written out.  Spark then knows how few they are, so that it can send them to the stored
    tables that they are joined with instead of shuffling these."""
    path = new_output_dir(df.sparkSession, "changed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_lines(lines: DataFrame, part: str, store_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store the log rows ``lines`` as ``part`` and replace the visits that they change.

    A store keeps the number of ``buckets`` that it was started with.
    """
    spark = lines.sparkSession
    pings_path, pending_path, visits_path = (os.path.join(store_dir, name) for name in ("pings", "pending", "visits"))
    valid = lines.select("line_id", "line").where(P.clean_condition())
    fields = [P.line_field(i).alias(name) for name, i in P.KEY_FIELDS.items()]
    clean = (P.dedupe_lines(valid).select("line", *fields, P.epoch_seconds(P.line_field(P.TIME)).alias("t"))
             .withColumn("key_hash", _key_hash()).withColumn("part", F.lit(part)))

    def part_days() -> DataFrame:
        """Keys and days of the part's stored pings and of those that a stopped run left."""
        stored = _stored(spark, pings_path, _PINGS).select("key_hash", _day(F.col("t")).alias("day"), "part")
        own = stored.unionByName(_stored(spark, pending_path, _PENDING)).where(F.col("part") == part)
        return own.where("key_hash is not null").select("key_hash", "day").distinct()

    before = part_days()
    again = not before.isEmpty()
    if again:
        _replace(before.withColumn("part", F.lit(part)), _PENDING, pending_path, "part", [part])
    _replace(clean, _PINGS, pings_path, "part", [part])
    _replace(P.rejects(lines).withColumn("part", F.lit(part)), _REJECTS, os.path.join(store_dir, "rejects"), "part", [part])
    touched = _noted(part_days())
    # At most ``buckets`` numbers.
    changed = sorted(r.bucket for r in touched.select(_key_bucket(buckets).alias("bucket")).distinct().collect())
    if changed:
        old = _stored(spark, visits_path, _VISITS).where(F.col("bus_raw").isNotNull() & F.col("bucket").isin(changed))
        days = touched.select(F.col("key_hash").alias("of_key"), "day")
        first_day, last_day = _day(F.col("first_t") - DEFAULT_GAP_SECONDS), _day(F.col("last_t") + DEFAULT_GAP_SECONDS)
        meets = (F.col("key_hash") == F.col("of_key")) & F.col("day").between(first_day, last_day)
        # Visits near midnight may have pings on other days than the touched ones.
        across = old.where(first_day != last_day).join(days, meets, "left_semi").select(F.col("key_hash").alias("of_key"), "first_t", "last_t")
        spans = days.select("of_key", (F.col("day") * _DAY).alias("first_t"), ((F.col("day") + 1) * _DAY - 1).alias("last_t")).unionByName(across)
        inside = (F.col("key_hash") == F.col("of_key")) & F.col("t").between(F.col("first_t"), F.col("last_t"))
        again_read = _stored(spark, pings_path, _PINGS).where("line is not null").join(_noted(spans), inside, "left_semi")
        # Key and time are functions of the line text, so this leaves each text once.
        distinct_pings = again_read.select("line", *P.KEY_COLUMNS, "t").distinct()
        visits = visits_with_bucket(distinct_pings, buckets).unionByName(old.join(days, meets, "left_anti"))
        _replace(visits, _VISITS, visits_path, "bucket", changed)
    if again:
        _replace(spark.createDataFrame([], _PENDING), _PENDING, pending_path, "part", [part])


def merge_date(log: DataFrame, date: str, store_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Process the files of one feed date (or those without a date) and merge their visits."""
    merge_lines(log.where(feed_date() == date), date, store_dir, buckets)


def visits_with_bucket(distinct_pings: DataFrame, buckets: int) -> DataFrame:
    """Visits of the given pings, single reports included, with the hash and the bucket of their raw key."""
    found = sessions(distinct_pings, P.KEY_COLUMNS, "t", min_pings_per_key=1).withColumn("key_hash", _key_hash())
    return found.drop("session_no", "duration_s").withColumn("bucket", _key_bucket(buckets))


def read_visits(spark: SparkSession, store_dir: str) -> DataFrame:
    """The visit table; empty before the first run."""
    stored = _stored(spark, os.path.join(store_dir, "visits"), _VISITS).where("bus_raw is not null")
    of_key = F.count("*").over(Window.partitionBy("key_hash", *P.KEY_COLUMNS))
    return stored.withColumn("of_key", of_key).where("n_pings > 1 or of_key > 1").select(
        F.col("bus_raw").try_cast("int").alias("bus_id"), "route_id", "next_stop_id",
        F.col("direction_raw").try_cast("int").alias("direction"),
        half_hour_bucket(F.col("median_t")).alias("half_hour_bucket"), (F.col("last_t") - F.col("first_t")).alias("duration_s"))


def read_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """The dropped lines of every part, with the reason."""
    return _stored(spark, os.path.join(store_dir, "rejects"), _REJECTS).where("reason is not null")


def stop_visits_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every feed date of the staged log through the daily merge -- newest first,
    with the first date run twice -- and return the merged visit table."""
    log = log_table(spark, data_dir)
    store = new_output_dir(spark, "visit-store")
    # The feed lands in a folder per date.  Laid out like that, a run reads the lines of its date only.
    feed = new_output_dir(spark, "feed")
    log.withColumn("feed_date", feed_date()).write.partitionBy("feed_date").parquet(feed)
    by_date = spark.read.schema("line_id long, src_file string, line string, feed_date string").parquet(feed)
    # A short list: one entry per day.
    dates = sorted(r.feed_date for r in by_date.select("feed_date").distinct().collect())
    for date in [*reversed(dates), *dates[:1]]:
        merge_date(by_date.where(F.col("feed_date") == date).drop("feed_date"), date, store)
    return read_visits(spark, store)
