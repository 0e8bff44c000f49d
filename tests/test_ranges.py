"""Range-partitioned algorithms equal their brute-force versions across many ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from modelrank.operators.evaluation import roc_auc
from modelrank.operators.features import rank_rows


def test_roc_auc_equals_pair_count(spark):
    rng = random.Random(3)
    rows = [(float(rng.choice([rng.randint(0, 40), rng.random()])), rng.choice([0, 1, 1])) for _ in range(600)]
    rows += [(None, 1), (float("nan"), 0), (0.5, None)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = roc_auc(df, "s", "y", ranges=7).first()
    ok = [(s, y) for s, y in rows if s is not None and s == s and y is not None]
    pos = [s for s, y in ok if y == 1]
    neg = [s for s, y in ok if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))
    assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_rank_rows_equals_sorting(spark):
    rng = random.Random(4)
    rows = [(f"v{i}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "value string, n int").repartition(5)
    got = {r.value: r.code for r in rank_rows(df, [F.desc("n"), F.asc("value")], ranges=9).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {v: float(i) for i, (v, _) in enumerate(order)}
