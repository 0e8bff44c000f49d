"""Values at the edge of what parsers, scores and readers accept, with results worked out by hand."""

import random

from pyspark.sql import functions as F

from modelrank.functions.timefns import epoch_seconds
from modelrank.operators.evaluation import roc_auc
from modelrank.operators.features import anova_f, rank_rows, term_counts, tokenize
from modelrank.operators.pings import typed_scan
from modelrank.plans import visits
from modelrank.sources.tables import table_version


def test_time_followed_by_a_line_end_is_null(spark):
    rows = spark.createDataFrame([("1970-01-01 00:01:02",), ("1970-01-01 00:01:02\r",), ("1970-01-01 00:01:02\n",)], "t string")
    assert [r[0] for r in rows.select(epoch_seconds(F.col("t"))).collect()] == [62, None, None]


def test_number_with_a_type_suffix_is_null(spark):
    fields = ["12d", "-1.5e1", "2026-03-05 08:01:02", "7", "1f", "0", "IN_PROGRESS", "R", "trip", ".5", "S"]
    log = spark.createDataFrame([(1, "f", "\t".join(fields))], "line_id long, src_file string, line string")
    row = typed_scan(log).first()
    assert (row.latitude, row.longitude, row.distance_along_trip, row.next_stop_distance) == (None, -15.0, None, 0.5)


def test_exported_lines_keep_a_carriage_return_inside(spark, tmp_path):
    line = lambda t: "\t".join(["1", "2", f"2026-03-05 08:0{t}:00", "7", "1", "0", "IN_PROGRESS", "R", "trip", "5", "ST\rOP"])
    spark.createDataFrame([(t, "f", line(t)) for t in (1, 2)], "line_id long, src_file string, line string").write.parquet(str(tmp_path / "ping_lines.parquet"))
    lines = [r.line for r in visits.visits_text_export(spark, str(tmp_path)).collect()]
    assert len(lines) == 1 and lines[0].count(",") == 5


def test_f_value_of_large_numbers_with_small_spread(spark):
    rows = [(i % 2, 1e9 + i % 2 + (i // 2 % 3 - 1) * 0.5) for i in range(600)]
    (_, found), = anova_f(spark.createDataFrame(rows, "label int, x double"), ["x"], "label")
    # Between groups 600 * 0.5^2 = 150; within 600 * (0.5^2 * 2 / 3) = 100 on 598 degrees of freedom.
    assert abs(found - 150 / (100 / 598)) < 1e-3


def test_auc_and_ranks_of_many_distinct_values(spark):
    rng = random.Random(9)
    n = 300_000
    labels = [rng.randrange(2) for _ in range(n)]
    order = list(range(n))
    rng.shuffle(order)
    negatives = better = 0
    for label in labels:  # the score is the position
        better += negatives if label else 0
        negatives += 1 - label
    want = better / (negatives * (n - negatives))
    df = spark.createDataFrame([(float(i), labels[i]) for i in order], "score double, label int").repartition(7)
    assert abs(roc_auc(df, "score", "label").first().auc - want) < 1e-12
    assert rank_rows(df, [F.asc("score")]).where("code <> score").count() == 0


def test_term_counts_add_up(spark):
    notes = spark.createDataFrame([(1, "late bus late"), (2, None), (3, "bus")], "note_id long, text string")
    rows = term_counts(tokenize(notes), "note_id").collect()
    by_note = {i: sorted(r["count"] for r in rows if r.note_id == i) for i in (1, 2, 3)}
    assert by_note == {1: [1.0, 2.0], 2: [], 3: [1.0]}
    assert len({r.term_index for r in rows}) == 2


def test_table_version_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    before = table_version(spark, str(tmp_path), "t")
    assert before == table_version(spark, str(tmp_path), "t")
    spark.range(6).write.mode("overwrite").parquet(path)
    assert before != table_version(spark, str(tmp_path), "t")
