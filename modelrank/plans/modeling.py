"""Model jobs: single fits, ranked comparisons, saved pipelines and batch scoring."""

from __future__ import annotations

import os
import threading

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrank.operators.dataset import CLASSIFICATION, REGRESSION, Problem, complete_condition
from modelrank.operators.features import anova_selector
from modelrank.operators.models import (
    STAGE_NAMES,
    STANDARD_CLASSIFIERS,
    STANDARD_REGRESSORS,
)
from modelrank.plans import visits as V
from modelrank.plans.compare import Comparison, compare_models, compare_table, fit_predict
from modelrank.session import new_output_dir
from modelrank.sources.csv_io import write_csv
from modelrank.sources.models_io import load_pipeline, save_pipeline
from modelrank.sources.tables import read_table, table_version

COLLIDER = Problem(label="label", problem_type=CLASSIFICATION, id_cols=("event_id",), key="event_id")
TRAFFIC = Problem(label="class", problem_type=REGRESSION, id_cols=("run_id",), key="run_id",
                  features=("deadCars", "flux", "queue", "time", "density", "totalCars"))
SEGMENTS = Problem(label="travel_time_s", problem_type=REGRESSION, key="segment_id",
                   features=("direction", "weekday", "hour", "distance_m", "n_stops", "dwell_s", "passengers"))
SPECIES = Problem(label="species", problem_type=CLASSIFICATION, id_cols=("specimen_id",), key="specimen_id")
VISITS = Problem(label="duration_s", problem_type=REGRESSION,
                 features=("bus_id", "direction", "half_hour_bucket", "route_id_index", "next_stop_id_index"))

FOLDS = 10

# Comparisons are the expensive part; jobs that report on the same comparison of the
# same table in one session share it instead of refitting.
_RESULTS: dict[tuple, Comparison] = {}
_RESULTS_LOCK = threading.Lock()


def _memo(spark: SparkSession, key: tuple, build) -> Comparison:
    full = (spark.sparkContext.applicationId, *key)
    with _RESULTS_LOCK:
        if full not in _RESULTS:
            _RESULTS[full] = build()
        return _RESULTS[full]




# ------------------------------------------------------------------ single models

def _classify(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    events = read_table(spark, data_dir, "collider_events")
    return fit_predict(events, COLLIDER, name, "event_id", finite=True)


def _regress(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    runs = read_table(spark, data_dir, "traffic_runs")
    extra = F.col("class") > 0 if name == "aft_survival" else None
    return fit_predict(runs, TRAFFIC, name, "run_id", extra_filter=extra)


def logistic_regression(spark, data_dir):
    """Logistic regression of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "logistic_regression")


def random_forest_classifier(spark, data_dir):
    """Random forest of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "random_forest_classifier")


def decision_tree_classifier(spark, data_dir):
    """One decision tree of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "decision_tree_classifier")


def gbt_classifier(spark, data_dir):
    """Boosted trees of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "gbt_classifier")


def linear_svc(spark, data_dir):
    """Linear support vector machine of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "linear_svc")


def mlp_classifier(spark, data_dir):
    """Feed-forward network of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "mlp_classifier")


def naive_bayes(spark, data_dir):
    """Gaussian naive Bayes of signal vs background; test-side predictions."""
    return _classify(spark, data_dir, "naive_bayes")


def linear_regression(spark, data_dir):
    """Least squares of section travel time on the traffic runs; test predictions."""
    return _regress(spark, data_dir, "linear_regression")


def glm_regression(spark, data_dir):
    """Gaussian GLM (identity link) of section travel time; test predictions."""
    return _regress(spark, data_dir, "glm_regression")


def decision_tree_regressor(spark, data_dir):
    """One regression tree of section travel time; test predictions."""
    return _regress(spark, data_dir, "decision_tree_regressor")


def random_forest_regressor(spark, data_dir):
    """Random forest of section travel time; test predictions."""
    return _regress(spark, data_dir, "random_forest_regressor")


def gbt_regressor(spark, data_dir):
    """Boosted regression trees of section travel time; test predictions."""
    return _regress(spark, data_dir, "gbt_regressor")


def aft_survival(spark, data_dir):
    """Weibull accelerated-failure-time model of section travel time (all runs
    uncensored, non-positive times dropped); test predictions."""
    return _regress(spark, data_dir, "aft_survival")


# ------------------------------------------------------------------ comparisons

def classifier_comparison(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> Comparison:
    """The standard binary classifiers cross-validated on the collision events."""
    def build():
        events = read_table(spark, data_dir, "collider_events")
        return compare_models(events, COLLIDER, STANDARD_CLASSIFIERS, folds=folds, finite=True)
    return _memo(spark, ("classifiers", data_dir, table_version(spark, data_dir, "collider_events"), folds), build)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard binary classifiers ranked by hold-out accuracy on the collision events."""
    return classifier_comparison(spark, data_dir).report.drop("reason")


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold accuracy of each standard classifier on the collision training side."""
    return classifier_comparison(spark, data_dir).folds


def fold_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles and max of the fold scores per classifier (a box plot's numbers)."""
    folds = classifier_comparison(spark, data_dir).folds
    q = F.percentile("score", [0.25, 0.5, 0.75])
    return (folds.groupBy("model")
            .agg(F.count("score").cast("int").alias("n_folds"), F.min("score").alias("min"),
                 q.alias("_q"), F.max("score").alias("max"))
            .select("model", "n_folds", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard regressors of segment travel time ranked by hold-out R-squared."""
    seg = read_table(spark, data_dir, "segment_trips")
    return compare_models(seg, SEGMENTS, STANDARD_REGRESSORS, folds=FOLDS,
                          require_all_columns=False).report


def compare_models_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment table as a tab-separated file and rank regressors of travel time from it."""
    path = new_output_dir(spark, "segment-file")
    write_csv(read_table(spark, data_dir, "segment_trips"), path, sep="\t")
    problem = Problem(label="travel_time_s", problem_type=REGRESSION, id_cols=("segment_id", "depart_time"), key="segment_id")
    return compare_table(spark, path, problem, sep="\t")


def traffic_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard regressors of mean section travel time on the traffic runs."""
    runs = read_table(spark, data_dir, "traffic_runs")
    return compare_models(runs, TRAFFIC, STANDARD_REGRESSORS, folds=FOLDS).report


def compare_species_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifiers of the string species label; two-class-only models are skipped."""
    flowers = read_table(spark, data_dir, "flower_specimens")
    return compare_models(flowers, SPECIES, STANDARD_CLASSIFIERS, folds=FOLDS).report


def custom_feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier comparison with a user feature step in every pipeline.

    The step here keeps the half of the standardised features with the largest ANOVA
    F against the label; any ``Transformer`` or ``Estimator`` can take its place.
    """
    events = read_table(spark, data_dir, "collider_events")
    n_features = len(COLLIDER.feature_columns(events))
    step = anova_selector(max(1, n_features // 2), "scaledFeatures", "label", "selectedFeatures")
    return compare_models(events, COLLIDER, STANDARD_CLASSIFIERS, folds=FOLDS, finite=True,
                          user_stages=[step], features_col="selectedFeatures").report


# ------------------------------------------------------------------ saved pipelines

def save_top_models(comparison: Comparison, root: str, k: int = 2, overwrite: bool = False) -> list[tuple]:
    """Write the ``k`` best refit pipelines to ``<root>/<model>.ml``; returns
    (rank, model, score, path) rows."""
    ranked = sorted([m for m, s in comparison.scores.items() if s is not None],
                    key=lambda m: (-comparison.scores[m], m))[:k]
    rows = []
    for i, name in enumerate(ranked, start=1):
        path = os.path.join(root, f"{name}.ml")
        save_pipeline(comparison.models[name], path, overwrite=overwrite)
        rows.append((i, name, comparison.scores[name], path))
    return rows


_SAVED: dict[tuple, list[tuple]] = {}


def _saved_classifiers(spark: SparkSession, data_dir: str) -> list[tuple]:
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "collider_events"))
    with _RESULTS_LOCK:
        cached = _SAVED.get(key)
    if cached is None:
        comparison = classifier_comparison(spark, data_dir)
        cached = save_top_models(comparison, new_output_dir(spark, "best-classifiers"))
        with _RESULTS_LOCK:
            _SAVED[key] = cached
    return cached


def save_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the two best collision classifiers as pipeline folders; list them."""
    rows = _saved_classifiers(spark, data_dir)
    return spark.createDataFrame(rows, "rank int, model string, score double, path string")


def score_with_saved(model: PipelineModel, df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """Predict every row whose features are all present and finite."""
    rows = df.where(complete_condition(df, features, finite=True))
    return model.transform(rows).select(id_col, F.col("prediction").cast("double"))


def batch_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete collision event with the best saved classifier."""
    path = _saved_classifiers(spark, data_dir)[0][3]
    events = read_table(spark, data_dir, "collider_events")
    return score_with_saved(load_pipeline(path), events, "event_id", COLLIDER.feature_columns(events))


def pipeline_stages(path: str) -> list[tuple[int, str]]:
    """(index, stage name) of a saved pipeline folder, in the order stages apply."""
    model = load_pipeline(path)
    return [(i, STAGE_NAMES.get(type(s).__name__, type(s).__name__)) for i, s in enumerate(model.stages)]


def saved_model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages of the best saved collision classifier."""
    path = _saved_classifiers(spark, data_dir)[0][3]
    return spark.createDataFrame(pipeline_stages(path), "stage_index int, stage string")


# ------------------------------------------------------------------ visit durations

def visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit table from the raw log, with raw route and stop ids (codes are fitted in
    each pipeline)."""
    return V.stop_visits(spark, data_dir)


def visit_indexer() -> StringIndexer:
    return StringIndexer(inputCols=["route_id", "next_stop_id"],
                         outputCols=["route_id_index", "next_stop_id_index"],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def visit_comparison(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> Comparison:
    """Regressors of visit duration; route and stop codes are fitted inside each pipeline."""
    def build():
        visits = visit_rows(spark, data_dir)
        return compare_models(visits, VISITS_RAW, STANDARD_REGRESSORS, folds=folds,
                              pre_stages=[visit_indexer()], features_override=list(VISITS.features))
    return _memo(spark, ("visits", data_dir, table_version(spark, data_dir, "ping_lines"), folds), build)


VISITS_RAW = Problem(label="duration_s", problem_type=REGRESSION,
                     features=("bus_id", "route_id", "next_stop_id", "direction", "half_hour_bucket"))


def visit_duration_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression models of stop-visit duration ranked by hold-out R-squared."""
    return visit_comparison(spark, data_dir).report


def score_visits_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every visit's duration with the best saved visit-duration pipeline."""
    comparison = visit_comparison(spark, data_dir)
    rows = save_top_models(comparison, new_output_dir(spark, "best-visit-model"), k=1)
    model = load_pipeline(rows[0][3])
    visits = visit_rows(spark, data_dir)
    return model.transform(visits).select(*V.VISIT_COLUMNS, F.col("prediction").cast("double"))
