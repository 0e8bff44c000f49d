"""Feed-time parsing agrees with a strict reading of year-month-day hour:minute:second."""

from __future__ import annotations

import calendar
import random
import re

from pyspark.sql import functions as F

from modelrank.functions.timefns import epoch_seconds, half_hour_bucket, hour_of_day, weekday

SHAPE = re.compile(r"[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+")


def expected(text: str):
    if not SHAPE.fullmatch(text):
        return None
    date, clock = text.split(" ")
    y, m, d = (int(x) for x in date.split("-"))
    h, mi, s = (int(x) for x in clock.split(":"))
    if not (1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1] and h < 24 and mi < 60 and s < 60):
        return None
    return calendar.timegm((y, m, d, h, mi, s))


def _part(rng: random.Random, value: int, width: int) -> str:
    style = rng.random()
    if style < 0.5:
        return str(value).zfill(width)
    if style < 0.8:
        return str(value)
    return "0" + str(value).zfill(width)


def test_epoch_seconds_matches_strict_reading(spark):
    rng = random.Random(23)
    texts = []
    for _ in range(3000):
        y = rng.choice([1999, 2000, 2024, 2026, 2100])
        parts = [(y, 4), (rng.randint(0, 13), 2), (rng.randint(0, 32), 2),
                 (rng.randint(0, 24), 2), (rng.randint(0, 60), 2), (rng.randint(0, 60), 2)]
        y_, mo, d, h, mi, s = (_part(rng, v, w) for v, w in parts)
        texts.append(f"{y_}-{mo}-{d} {h}:{mi}:{s}")
    # Made-up malformed forms seen in feeds: ISO, day-first, NULL, empty, extra text.
    texts += ["2026-03-05T08:01:02Z", "31/03/2026 07:00:00", "NULL", "", "2026-03-05 08:01:02 ",
              "2026-03-05 08:01", "2024-02-29 00:00:00", "2023-02-29 00:00:00", "2026-3-5 8:1:2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.e for r in df.select("t", epoch_seconds(F.col("t")).alias("e")).collect()}
    mismatches = [(t, got[t], expected(t)) for t in texts if got[t] != expected(t)]
    assert not mismatches, mismatches[:5]


def test_time_keys(spark):
    # 2026-03-05 is a Thursday; 23:59:59 falls in the 23.5 half hour.
    t = calendar.timegm((2026, 3, 5, 23, 59, 59))
    row = spark.range(1).select(hour_of_day(F.lit(t)).alias("h"), weekday(F.lit(t)).alias("w"),
                                half_hour_bucket(F.lit(t)).alias("b")).first()
    assert (row.h, row.w, row.b) == (23, 3, 23.5)
