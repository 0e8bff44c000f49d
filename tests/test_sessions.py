"""Sessions of keyed pings, on small hand-made series with known answers."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from modelrank.plans.visits import visits_from_log

# (times of one key) -> expected sorted (median, duration) per session, gap 120 s.
CASES = [
    ([0], []),
    ([0, 120], [(60, 120)]),
    ([0, 121], [(0, 0), (121, 0)]),
    ([0, 30, 61, 90], [(45, 90)]),
    ([0, 30, 60, 500], [(30, 60), (500, 0)]),
    ([531, 0, 500], [(0, 0), (515, 31)]),
    ([0, 100, 200, 300], [(150, 300)]),
    ([10, 10], [(10, 0)]),
    ([0, 0, 100], [(0, 100)]),
]


def _brute_force(times, gap=120):
    ts = sorted(times)
    if len(ts) < 2:
        return []
    groups, cur = [], [ts[0]]
    for t in ts[1:]:
        if t - cur[-1] > gap:
            groups.append(cur)
            cur = [t]
        else:
            cur.append(t)
    groups.append(cur)
    out = []
    for g in groups:
        n = len(g)
        med = g[n // 2] if n % 2 else (g[n // 2 - 1] + g[n // 2]) // 2
        out.append((med, g[-1] - g[0]))
    return sorted(out)


def test_log_lines_to_visits(spark):
    # Hand-made feed lines: a header, a copy, 120 s and 121 s gaps, a single-ping key,
    # a visit across midnight and a truncated line.
    def line(*f):
        return "\t".join(f)

    lines = [
        line("latitude", "c1", "time", "bus", "c4", "direction", "c6", "route", "c8", "c9", "stop"),
        line("40.1", "x", "2014-08-01 08:29:00", "11", "x", "0", "x", "R1", "x", "x", "S1"),
        line("40.1", "x", "2014-08-01 08:29:00", "11", "x", "0", "x", "R1", "x", "x", "S1"),
        line("40.2", "x", "2014-08-01 08:31:00", "11", "x", "0", "x", "R1", "x", "x", "S1"),
        line("40.3", "x", "2014-08-01 08:33:01", "11", "x", "0", "x", "R1", "x", "x", "S1"),
        line("40.4", "x", "2014-08-01 09:00:00", "11", "x", "0", "x", "R1", "x", "x", "S2"),
        line("40.5", "x", "2014-08-01 23:59:30", "22", "x", "1", "x", "R2", "x", "x", "S3"),
        line("40.6", "x", "2014-08-02 00:00:29", "22", "x", "1", "x", "R2", "x", "x", "S3"),
        line("40.7", "x", "2014-08-01 10:00:00", "22"),
    ]
    log = spark.createDataFrame([(i, "avl/2014-08-01/f.tsv", x) for i, x in enumerate(lines)],
                                "line_id long, src_file string, line string")
    got = sorted(tuple(r) for r in visits_from_log(log).collect())
    assert got == [(11, "R1", "S1", 0, 8.5, 0), (11, "R1", "S1", 0, 8.5, 120), (22, "R2", "S3", 1, 23.5, 59)]
    shuffled = log.orderBy(F.rand(3)).repartition(3)
    assert sorted(tuple(r) for r in visits_from_log(shuffled).collect()) == got


def test_copies_order_and_partitions_do_not_matter(spark):
    # Made-up feed lines for three buses on two stops, with gaps around 120 s.
    rng = random.Random(17)
    lines = []
    for bus in ("101", "202", "303"):
        t = 8 * 3600
        for _ in range(40):
            t += rng.choice([20, 60, 120, 121, 400])
            stop = rng.choice(["S1", "S2"])
            hh, mm, ss = t // 3600, t % 3600 // 60, t % 60
            lines.append("\t".join(["40.0", "-73.0", f"2026-03-05 {hh}:{mm}:{ss}", bus, "1.0", "0",
                                    "IN_PROGRESS", "R9", "trip", "2.0", stop]))
    base = [(i, "avl/2026-03-05/a.tsv", x) for i, x in enumerate(lines)]
    copies = [(1000 + i, "avl/2026-03-06/b.tsv", x) for i, x in enumerate(rng.sample(lines, 30))]
    schema = "line_id long, src_file string, line string"
    want = sorted(tuple(r) for r in visits_from_log(spark.createDataFrame(base, schema)).collect())
    noisy = spark.createDataFrame(base + copies, schema).orderBy(F.rand(9)).repartition(7)
    assert sorted(tuple(r) for r in visits_from_log(noisy).collect()) == want
    assert len(want) > 10


def test_gap_sensitivity_matches_visits(spark, small_dir):
    from modelrank.plans.visits import stop_visits, visit_gap_sensitivity

    rows = visit_gap_sensitivity(spark, small_dir).collect()
    assert {r.gap_s for r in rows} == {60, 120, 300}
    at_120 = {r.route_id: r.n_visits for r in rows if r.gap_s == 120}
    counts: dict = {}
    for v in stop_visits(spark, small_dir).collect():
        counts[v.route_id] = counts.get(v.route_id, 0) + 1
    assert at_120 == counts
    total = {g: sum(r.n_visits for r in rows if r.gap_s == g) for g in (60, 120, 300)}
    assert total[60] >= total[120] >= total[300]
