"""The approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import math
import os
import random
import statistics

import numpy as np
from modelrank.plans import profile, visits
from modelrank.plans.profile import SEGMENT_BOX_COLUMNS


def _rank_ok(sorted_values: list[float], value: float, p: float) -> bool:
    """Some position of ``value`` in the sorted values is within 0.01 n (at least 1)
    of the exact rank p n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = p * n
    slack = max(1.0, 0.01 * n)
    return lo - slack <= target <= hi + slack


def test_approx_box_stats_ranks_and_exact_whiskers(spark, medium_dir):
    seg = spark.read.parquet(os.path.join(medium_dir, "segment_trips.parquet")).toPandas()
    for r in profile.approx_box_stats(spark, medium_dir).collect():
        assert r.feature in SEGMENT_BOX_COLUMNS
        v = sorted(x for x in seg[r.feature].astype(float) if not math.isnan(x))
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert _rank_ok(v, q, p), (r.feature, q, p)
        iqr = r.q3 - r.q1
        lo_f, hi_f = r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr
        assert r.whisker_lo == min(x for x in v if x >= lo_f)
        assert r.whisker_hi == max(x for x in v if x <= hi_f)
        assert r.n_outliers == sum(1 for x in v if x < r.whisker_lo or x > r.whisker_hi)


def test_approx_density_close_to_exact(spark, medium_dir):
    exact = {(r.feature, r.point): (r.x, r.density) for r in profile.density(spark, medium_dir).collect()}
    approx = {(r.feature, r.point): (r.x, r.density) for r in profile.approx_density(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    features = {f for f, _ in exact}
    for f in features:
        peak = max(d for (g, _), (_, d) in exact.items() if g == f)
        xs = np.array([exact[(f, p)][0] for p in range(1000)])
        ds = np.array([approx[(f, p)][1] for p in range(1000)])
        for p in range(1000):
            assert abs(approx[(f, p)][0] - exact[(f, p)][0]) < 1e-9
            assert abs(approx[(f, p)][1] - exact[(f, p)][1]) <= 0.01 * peak
        integral = float(np.sum((ds[1:] + ds[:-1]) / 2 * np.diff(xs)))
        assert 0.97 <= integral <= 1.01, (f, integral)


def test_approx_visit_quantiles_ranks(spark, small_dir):
    durations: dict[str, list[int]] = {}
    for r in visits.stop_visits(spark, small_dir).collect():
        durations.setdefault(r.route_id, []).append(r.duration_s)
    got = visits.approx_visit_duration_quantiles(spark, small_dir).collect()
    assert {r.route_id for r in got} == set(durations)
    for r in got:
        v = sorted(durations[r.route_id])
        assert r.n_visits == len(v)
        assert r.p50 <= r.p90 <= r.p99
        for q, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(v, q, p), (r.route_id, q, p)
