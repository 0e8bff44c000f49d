"""Visit tables kept up to date, compared with the batch job over the same lines."""

from __future__ import annotations

from collections import Counter

import pytest

from modelrank.plans.visits import stop_visits, visits_from_log
from modelrank.sources.textlog import LOG_SCHEMA
from modelrank.streaming import daily_merge
from modelrank.streaming.daily_merge import merge_date, read_rejects, read_visits, stop_visits_daily_merge
from modelrank.streaming.visits_stream import start, stop_visits_stream


def report(when: str, bus: int = 7, stop: str = "S1") -> str:
    """A made-up position report."""
    return "\t".join(["40.7", "-73.9", when, str(bus), "10.5", "1", "IN_PROGRESS", "R1", "T1", "3.5", stop])


HEADER = "latitude\tlongitude\ttime_received\tvehicle_id\ta\tb\tc\td\te\tf\tg"
FILES = {
    "avl/2026-03-05/a.tsv": [HEADER, report("2026-03-05 08:00:00"), report("2026-03-05 08:01:00"), report("2026-03-05 23:59:30", 8)],
    "avl/2026-03-06/a.tsv": [report("2026-03-06 00:00:30", 8), report("2026-03-05 08:01:00"), report("2026-03-05 09:00:00", 9)],
    # One bus returns after ten days, and one line of the first day arrives late.
    "avl/2026-03-15/a.tsv": [report("2026-03-15 08:00:00", 9), report("2026-03-05 08:02:30"), "broken"],
    "avl/2026-03-16/a.tsv": [HEADER],
    "other/late.tsv": [report("2026-03-05 08:04:00"), report("2026-03-16 10:00:00", 10)],
}


def log_of(spark, files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], LOG_SCHEMA)


def test_daily_merge_equals_the_batch_job_and_follows_corrections(spark, tmp_path):
    store, log = str(tmp_path / "store"), log_of(spark, FILES)
    assert read_visits(spark, store).count() == 0
    for date in ["2026-03-16", "2026-03-15", "undated", "2026-03-05", "2026-03-06", "2026-03-05"]:
        merge_date(log, date, store, buckets=4)
    want = sorted(visits_from_log(log).collect())
    assert sorted(read_visits(spark, store).collect()) == want
    assert [(r.bus_id, r.duration_s) for r in want] == [(7, 240), (8, 60), (9, 0), (9, 0)]
    assert {r.reason for r in read_rejects(spark, store).collect()} == {"header", "field_count"}

    corrected = log_of(spark, FILES | {"avl/2026-03-06/a.tsv": [HEADER]})
    merge_date(corrected, "2026-03-06", store, buckets=4)
    assert sorted(read_visits(spark, store).collect()) == sorted(visits_from_log(corrected).collect())


def test_a_run_reads_again_only_what_its_lines_may_change(spark, tmp_path, monkeypatch):
    """A bus waits over midnight; a later line touches one of its days, and none of the other bus."""
    files = {"avl/2026-03-05/a.tsv": [report(f"2026-03-05 {at}") for at in ("08:00:00", "08:01:00", "23:57:00", "23:58:30")]
             + [report(f"2026-03-05 08:0{i}:00", 8) for i in range(5)],
             "avl/2026-03-06/a.tsv": [report(f"2026-03-06 {at}") for at in ("00:00:00", "00:01:30", "09:00:00")]}
    store, log, seen = str(tmp_path / "store"), log_of(spark, files), []
    compute = daily_merge.visits_with_bucket
    monkeypatch.setattr(daily_merge, "visits_with_bucket", lambda pings, buckets: seen.append(pings.count()) or compute(pings, buckets))
    for date in ["2026-03-05", "2026-03-06"]:
        merge_date(log, date, store, buckets=1)
    assert seen == [9, 5]
    assert sorted(read_visits(spark, store).collect()) == sorted(visits_from_log(log).collect())


def test_stream_keeps_late_lines_over_restarts(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    for names in (list(FILES)[:2], list(FILES)[2:]):
        log_of(spark, {name: FILES[name] for name in names}).write.mode("append").parquet(landing)
        start(spark, landing, job, buckets=4).awaitTermination()
    assert sorted(read_visits(spark, job).collect()) == sorted(visits_from_log(log_of(spark, FILES)).collect())


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch(spark, small_dir):
    assert _multiset(stop_visits_stream(spark, small_dir, files=6)) == _multiset(stop_visits(spark, small_dir))


def test_daily_merge_equals_batch(spark, small_dir):
    assert _multiset(stop_visits_daily_merge(spark, small_dir)) == _multiset(stop_visits(spark, small_dir))


def test_stopped_runs_are_made_good_by_running_again(spark, tmp_path, monkeypatch):
    """A corrected file drops two buses; its run is stopped before each of its writes."""
    log = log_of(spark, FILES)
    corrected = log_of(spark, FILES | {"avl/2026-03-05/a.tsv": [HEADER]})
    want = sorted(visits_from_log(corrected).collect())
    assert want != sorted(visits_from_log(log).collect())
    store, replace = str(tmp_path / "store"), daily_merge._replace
    for date in ["2026-03-05", "2026-03-06", "2026-03-15", "undated"]:
        merge_date(log, date, store, buckets=4)
    for stop_at in range(1, 6):
        calls = iter(range(1, 100))

        def stopping(*args):
            if next(calls) == stop_at:
                raise InterruptedError
            replace(*args)

        monkeypatch.setattr(daily_merge, "_replace", stopping)
        with pytest.raises(InterruptedError):
            merge_date(corrected, "2026-03-05", store, buckets=4)
    monkeypatch.undo()
    merge_date(corrected, "2026-03-05", store, buckets=4)
    assert sorted(read_visits(spark, store).collect()) == want
