"""Laws of the model jobs on the smallest tables: agreement, baselines, repeatability."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from modelrank.operators.dataset import REGRESSION, Problem, split_bucket
from modelrank.operators.evaluation import accuracy_value, r2_value
from modelrank.plans import modeling, prep, text
from modelrank.plans.compare import compare_models


def test_linear_and_glm_agree(spark, small_dir):
    lin = {r.run_id: r.prediction for r in modeling.linear_regression(spark, small_dir).collect()}
    glm = {r.run_id: r.prediction for r in modeling.glm_regression(spark, small_dir).collect()}
    assert lin.keys() == glm.keys() and lin
    assert max(abs(lin[k] - glm[k]) for k in lin) < 1e-6


def test_classifier_beats_majority_and_repeats(spark, medium_dir):
    first = modeling.logistic_regression(spark, medium_dir)
    acc = accuracy_value(first, "label", "prediction")
    labels = [r.label for r in first.select("label").collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    assert acc > majority
    again = modeling.logistic_regression(spark, medium_dir)
    assert sorted(first.collect()) == sorted(again.collect())


def test_tree_regressor_predictions_are_leaf_means(spark, small_dir):
    pred = modeling.decision_tree_regressor(spark, small_dir)
    values = {r.prediction for r in pred.collect()}
    assert 0 < len(values) <= 32


def test_aft_predictions_positive(spark, small_dir):
    assert all(r.prediction > 0 for r in modeling.aft_survival(spark, small_dir).collect())


def test_species_comparison_skips_two_class_models(spark, small_dir):
    report = {r.model: r for r in modeling.compare_species_classifiers(spark, small_dir).collect()}
    assert report["gbt_classifier"].status == "skipped" and report["gbt_classifier"].score is None
    assert report["linear_svc"].status == "skipped"
    assert report["logistic_regression"].status == "ok"
    ranks = sorted(r.rank for r in report.values() if r.rank is not None)
    assert ranks == list(range(1, len(ranks) + 1))


def test_saved_model_reproduces_score(spark, small_dir):
    saved = modeling.save_best_models(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in saved] == [1, 2] and saved[0].score >= saved[1].score
    assert os.path.isdir(saved[0].path)
    stages = [r.stage for r in modeling.saved_model_stages(spark, small_dir).orderBy("stage_index").collect()]
    assert stages == ["assemble", "standard_scale", saved[0].model]
    scored = modeling.batch_score_saved_model(spark, small_dir)
    events = spark.read.parquet(os.path.join(small_dir, "collider_events.parquet"))
    test_rows = events.where(split_bucket(events, "event_id") < 30)
    joined = scored.join(test_rows.select("event_id", "label"), "event_id").where(F.col("label").isNotNull())
    complete = prep.finite_collider(spark, small_dir).where(split_bucket(events, "event_id") < 30)
    joined = joined.join(complete.select("event_id"), "event_id")
    assert abs(accuracy_value(joined, "label", "prediction") - saved[0].score) < 1e-12
    folds = modeling.cross_validated_scores(spark, small_dir).collect()
    train_n = prep.finite_collider(spark, small_dir).where(split_bucket(events, "event_id") >= 30).count()
    per_model = {}
    for r in folds:
        per_model[r.model] = per_model.get(r.model, 0) + r.n_rows
    assert set(per_model.values()) == {train_n}
    spread = modeling.fold_score_spread(spark, small_dir).collect()
    assert all(s["min"] <= s.q1 <= s.median <= s.q3 <= s["max"] for s in spread)


def test_text_grid_marks_one_best(spark, small_dir):
    grid = text.grid_search_text(spark, small_dir).collect()
    assert len(grid) == 6 and sum(r.is_best for r in grid) == 1
    best = [r for r in grid if r.is_best][0]
    assert best.mean_auc == max(r.mean_auc for r in grid)
    scored = text.text_classifier(spark, small_dir).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in scored)


def test_r2_of_route_means_is_a_fraction(spark, small_dir):
    row = prep.r2_score(spark, small_dir).first()
    assert row.n > 0 and row.r2 <= 1.0


@pytest.mark.parametrize("name", ["random_forest_regressor", "gbt_regressor"])
def test_ensembles_beat_mean(spark, small_dir, name):
    pred = getattr(modeling, name)(spark, small_dir)
    assert r2_value(pred, "class", "prediction") > 0


def test_saved_visit_model_reproduces_its_score(spark, small_dir):
    from modelrank.plans.visits import VISIT_COLUMNS
    from modelrank.functions.hashing import row_hash_bucket

    report = {r.model: r for r in modeling.visit_duration_models(spark, small_dir).collect()}
    assert report["aft_survival"].status == "skipped"
    assert abs(report["linear_regression"].score - report["glm_regression"].score) < 1e-6
    best = min((r for r in report.values() if r.rank is not None), key=lambda r: r.rank)
    scored = modeling.score_visits_saved_model(spark, small_dir)
    test_side = scored.where(row_hash_bucket(VISIT_COLUMNS) < 30)
    assert abs(r2_value(test_side, "duration_s", "prediction") - best.score) < 1e-9


def test_late_bus_notes_mostly_flagged(spark, medium_dir):
    scored = text.text_classifier(spark, medium_dir)
    notes = spark.read.parquet(os.path.join(medium_dir, "rider_notes.parquet")).select("note_id", "text")
    late = scored.join(notes, "note_id").where(F.lower("text").rlike("late|missing|never came|no bus"))
    n = late.count()
    assert n > 0 and late.where(F.col("prediction") == 1.0).count() >= 0.7 * n


def test_small_tables_are_fitted_in_one_task(spark):
    partitions = set()

    class Noting(Transformer):
        def _transform(self, dataset):
            partitions.add(dataset.rdd.getNumPartitions())
            return dataset

    rows = spark.range(0, 60, 1, 6).select("id", (F.col("id") % 7).alias("x"), (F.col("id") % 7 * 2.0).alias("y"))
    found = compare_models(rows, Problem("y", REGRESSION, id_cols=("id",), key="id"), ["linear_regression"], folds=2, pre_stages=[Noting()])
    assert partitions == {1}
    assert found.n_rows == 60 and found.scores["linear_regression"] > 0.99
