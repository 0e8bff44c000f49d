"""Comparisons of a user's own table, and selection among categorical features."""

from __future__ import annotations

import pytest
from modelrank.operators.evaluation import accuracy_value
from modelrank.operators.features import one_hot, select_categorical
from modelrank.plans import modeling
from modelrank.plans.compare import compare_table


def test_categories_that_depend_on_the_label(spark):
    rows = [(i % 2, "ab"[i % 2], "cd"[i // 2 % 2], "e", None if i < 4 else "fg"[i % 2]) for i in range(40)]
    df = spark.createDataFrame(rows, "label int, same string, other string, constant string, partly string")
    got = [(r.feature, r.rank, round(r.chi_squared, 9)) for r in select_categorical(df, "label", df.columns[1:]).orderBy("rank").collect()]
    assert got == [("same", 1, 40.0), ("partly", 2, 36.0)]


def test_one_column_for_each_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "route string")
    wide = one_hot(df, "route")
    assert wide.columns == ["route", "a", "b"]
    assert [tuple(r) for r in wide.collect()] == [("b", 0, 1), ("a", 1, 0), (None, 0, 0), ("b", 0, 1)]


@pytest.mark.parametrize("job", [modeling.random_forest_classifier, modeling.decision_tree_classifier, modeling.gbt_classifier,
                                 modeling.linear_svc, modeling.mlp_classifier, modeling.naive_bayes])
def test_classifiers_predict_better_than_the_larger_class(spark, medium_dir, job):
    predictions = job(spark, medium_dir).persist()
    labels = [r.label for r in predictions.select("label").collect()]
    assert accuracy_value(predictions, "label", "prediction") > max(labels.count(0), labels.count(1)) / len(labels)
