"""Log jobs give the same rows whatever the session time zone."""

from __future__ import annotations

from collections import Counter

from modelrank.plans import visits


def _rows(spark, job, data_dir):
    return Counter(tuple(r) for r in job(spark, data_dir).collect())


def test_log_jobs_ignore_session_zone(spark, small_dir):
    jobs = [visits.stop_visits, visits.bus_daily_activity, visits.ping_time_buckets,
            visits.ping_quality_summary, visits.ping_epoch_seconds]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(spark, j, small_dir) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        other = [_rows(spark, j, small_dir) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
