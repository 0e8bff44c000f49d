"""Time parsing and time keys of position reports.

Feed times are UTC text ``year-month-day hour:minute:second``; each part may have one
or more digits (``2026-3-5 8:1:2`` is valid).  Parsing never depends on the session
time zone, and invalid dates or times become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a feed time: digits separated by '-', ' ' and ':' in this order.
FEED_TIME_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+\z"

SECONDS_PER_DAY = 86400


def epoch_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of a feed time, or null if it does not parse.

    The date part is parsed as a calendar date (impossible dates give null) and the
    time of day is added arithmetically, so no time zone is involved at all.
    """
    date = F.try_to_date(F.substring_index(text, " ", 1), "y-M-d")
    clock = F.substring_index(text, " ", -1)
    h = F.substring_index(clock, ":", 1).try_cast("int")
    mi = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(clock, ":", -1).try_cast("int")
    ok = text.rlike(FEED_TIME_PATTERN) & (h < 24) & (mi < 60) & (s < 60)
    seconds = F.unix_date(date).cast("long") * SECONDS_PER_DAY + h * 3600 + mi * 60 + s
    return F.when(ok, seconds)


def utc_date(t: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(t / SECONDS_PER_DAY).cast("int"))


def hour_of_day(t: Column) -> Column:
    """Hour 0..23 of epoch seconds, in UTC."""
    return F.floor(F.pmod(t, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def weekday(t: Column) -> Column:
    """Day of week of epoch seconds in UTC, Monday 0 through Sunday 6."""
    # 1970-01-01 was a Thursday (3 with Monday = 0).
    return F.pmod(F.floor(t / SECONDS_PER_DAY) + 3, F.lit(7)).cast("int")


def hour_bucket(t: Column) -> Column:
    """Whole hours since the epoch (not hour of day)."""
    return F.floor(t / 3600).cast("long")


def half_hour_bucket(t: Column) -> Column:
    """Time of day floored to half hours: 0.0, 0.5, ..., 23.5; the date is dropped."""
    return (F.floor(F.pmod(t, F.lit(SECONDS_PER_DAY)) / 1800) / 2).cast("double")
