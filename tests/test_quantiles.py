"""Exact two-pass quantiles equal numpy's linear quantiles for every group size."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from modelrank.operators.quantiles import grouped_quantiles


def test_grouped_quantiles_match_numpy(spark):
    rng = random.Random(5)
    sizes = {None: 7, 1: 1, 2: 2, 3: 3, 4: 600, 5: 30000}  # group 5 is a hot group
    rows = [(g, float(rng.choice([rng.gauss(0, 1), round(rng.random(), 1)])))
            for g, n in sizes.items() for _ in range(n)]
    rows += [(4, None), (5, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double").repartition(4)
    value = F.when(~F.isnan("x"), F.col("x"))
    got = {r.g: (r._n, r.q1, r.med, r.q3)
           for r in grouped_quantiles(df, ["g"], value, [0.25, 0.5, 0.75], ["q1", "med", "q3"]).collect()}
    for g, n in sizes.items():
        xs = np.array([x for h, x in rows if h == g and x is not None and x == x])
        assert got[g][0] == n
        for have, want in zip(got[g][1:], np.quantile(xs, [0.25, 0.5, 0.75]), strict=True):
            assert have is not None and abs(have - want) < 1e-12


def test_whole_table_quantile(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 11)], "x double")
    row = grouped_quantiles(df, [], F.col("x"), [0.5, 0.9], ["p50", "p90"]).first()
    assert (row._n, row.p50, row.p90) == (10, 5.5, 9.1)


def test_many_ties(spark):
    df = spark.range(300_000).select((F.col("id") % 3 > 0).cast("double").alias("x"))
    quantiles = grouped_quantiles(df, [], F.col("x"), [0.25, 0.5], ["q1", "med"])
    assert tuple(quantiles.first()) == (300_000, 0.0, 1.0)
    assert grouped_quantiles(df.where("x > 1"), [], F.col("x"), [0.5], ["med"]).count() == 0
