"""Drift of columns between periods."""

from __future__ import annotations

import random

from modelrank.plans.drift import drift_by_period


def test_drift_equals_brute_force_and_ignores_later_rows(spark):
    rng = random.Random(3)
    rows = [(w, rng.choice([None, float("nan"), *[rng.gauss(w / 3, 1)] * 6]), rng.randrange(3 + w)) for w in (1, 2, 4, 5) for _ in range(60)]
    rows += [(6, None, 1)]
    share = lambda values, x: sum(v <= x for v in values) / len(values)

    def expected(rows):
        out = {}
        for w in sorted({r[0] for r in rows})[1:]:
            for i, name in ((1, "x"), (2, "k")):
                old, new = ([r[i] for r in rows if test(r[0]) and r[i] is not None and r[i] == r[i]] for test in (lambda p: p < w, lambda p: p == w))
                ks = max(abs(share(old, x) - share(new, x)) for x in old + new) if old and new else None
                out[w, name] = (len(old), len(new), ks and round(ks, 9))
        return out

    def found(rows):
        df = spark.createDataFrame(rows, "week int, x double, k int")
        return {(r.week, r.feature): (r.n_before, r.n_week, r.ks and round(r.ks, 9)) for r in drift_by_period(df, "week", ["x", "k"]).collect()}

    assert found(rows) == expected(rows)
    assert found(rows[:180]) == {k: v for k, v in found(rows).items() if k[0] < 5}
    assert found([]) == {}
