"""Raw log text, CSV and text sinks round-trip through the file sources."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from types import SimpleNamespace

from pyspark.sql import functions as F

from modelrank.operators.features import decode_labels, index_label
from modelrank.operators.dataset import Problem
from modelrank.plans import compare
from modelrank.plans.visits import run_stop_visits, stop_visits
from modelrank.sources.text_sink import joined_text_lines


def test_visits_from_text_files_equal_table_job(spark, small_dir):
    root = tempfile.mkdtemp(prefix="feed-")
    lines = spark.read.parquet(os.path.join(small_dir, "ping_lines.parquet"))
    # Land the lines as plain text, one folder per feed date, several files each.
    for i, date in enumerate(["a", "b"]):
        part = lines.where((F.col("line_id") % 2) == i).select("line").repartition(3)
        part.write.text(os.path.join(root, "avl", date))
    out = os.path.join(root, "out")
    by_glob = run_stop_visits(spark, os.path.join(root, "avl", "*"), os.path.join(out, "v1"),
                              os.path.join(out, "r1"))
    by_list = run_stop_visits(spark, [os.path.join(root, "avl", d) for d in ("a", "b")],
                              os.path.join(out, "v2"))
    want = Counter(tuple(r) for r in stop_visits(spark, small_dir).collect())
    assert Counter(tuple(r) for r in by_glob.collect()) == want
    assert Counter(tuple(r) for r in by_list.collect()) == want
    reasons = {r.reason for r in spark.read.parquet(os.path.join(out, "r1")).collect()}
    assert "header" in reasons and reasons <= {"field_count", "header", "bad_time", "bad_bus", "bad_direction"}


def test_joined_text_keeps_field_count_with_nulls(spark):
    df = spark.createDataFrame([(1, None, 8.0), (None, 'a"b', 23.5)], "a int, b string, c double")
    got = sorted(r.line for r in joined_text_lines(df).collect())
    assert got == [',a"b,23.5', "1,,8.0"]


def test_label_codes_decode_back(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y"), (4, None), (5, " X")], "id int, species string")
    indexed, model = index_label(df, "species", "species_index")
    assert {r.species: r.species_index for r in indexed.collect()} == {"y": 0.0, " X": 1.0, "x": 2.0}
    decoded = decode_labels(indexed, model, "species_index", "decoded")
    assert all(r.species == r.decoded for r in decoded.collect())


def test_large_file_is_split_for_the_comparison(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "rows.csv")
    with open(path, "w") as file:
        file.write("id,size,label\n" + "".join(f"{i},{i % 7},{i % 2}\n" for i in range(600_000)))
    monkeypatch.setattr(compare, "compare_models", lambda df, *_, **__: SimpleNamespace(report=df, n_rows=0, n_features=0, total_fit_minutes=0.0))
    problem = Problem(label="label", id_cols=("id",), key="id")
    tasks = [compare.compare_table(spark, path, problem, multi_line=m).rdd.getNumPartitions() for m in (True, False)]
    assert tasks[0] == 1 < tasks[1]
