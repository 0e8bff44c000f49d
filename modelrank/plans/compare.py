"""Model comparison: cross-validate candidates on one split and rank them on hold-out.

For a labelled table and a :class:`~modelrank.operators.dataset.Problem`:

1. drop incomplete rows (before splitting), code a string label by frequency;
2. split train/test by a hash of the key (30% test), assign folds by a second hash;
3. for every candidate, fit ``assemble -> scale -> [user stages] -> model`` on nine
   folds and score the tenth, for each fold; then refit on the whole training side
   and score the test side (accuracy for classifiers, R-squared for regressors);
4. rank by hold-out score (ties by name); report fold mean and spread and fit time.

Fits are independent Spark jobs, so they run from a small driver thread pool; the
training side is persisted once and released at the end.  Candidates that cannot
take the data (two-class-only models on more classes, survival models on
non-positive labels) are reported as skipped with the reason.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelrank.operators.dataset import CLASSIFICATION, Problem, drop_incomplete, split_bucket
from modelrank.operators.evaluation import accuracy_value, r2_value
from modelrank.operators.features import non_numeric_columns, prepare_stages
from modelrank.operators.models import CENSOR, STANDARD_CLASSIFIERS, STANDARD_REGRESSORS, DataFacts, make_model, skip_reason
from modelrank.functions.hashing import FOLD_SALT
from modelrank.session import work_dir
from modelrank.sources.csv_io import read_csv

LABEL = "label"
#: Rows that one task of a fit reads, at least.  A fit is many short jobs, so more tasks only cost time.
TASK_ROWS = 100_000
log = logging.getLogger(__name__)

REPORT_SCHEMA = ("model string, status string, reason string, score double, cv_mean double, "
                 "cv_std double, fit_minutes double, rank int")
FOLD_SCHEMA = "model string, fold int, n_rows bigint, score double"


@dataclass
class Comparison:
    """Outcome of :func:`compare_models`."""

    report: DataFrame               # one row per candidate, ranked
    folds: DataFrame                # one row per candidate and fold
    total_fit_minutes: float        # plain sum of the models' fit times
    n_rows: int                     # complete rows, training and test side
    n_features: int
    models: dict[str, PipelineModel] = field(default_factory=dict)  # refit on all train
    scores: dict[str, float | None] = field(default_factory=dict)
    label_values: list[str] | None = None


def prepare_labelled(df: DataFrame, problem: Problem, finite: bool = False,
                     require_all_columns: bool = True) -> tuple[DataFrame, list[str], list[str] | None]:
    """Complete rows with a numeric ``label`` column; returns (rows, features, label values).

    A string label is coded by frequency, most frequent 0, ties by value (``label
    values`` decode the codes).  Missing values are checked in every column, or only
    in the label and features when ``require_all_columns`` is false.
    """
    features = problem.feature_columns(df)
    keep = [c for c in dict.fromkeys([*(problem.id_cols or ()), *features, problem.label])]
    if problem.key and problem.key not in keep:
        keep.insert(0, problem.key)
    rows = df.select(*keep)
    check = None if require_all_columns else [*features, problem.label]
    rows = drop_incomplete(rows, check, finite=finite)
    label_values = None
    if isinstance(rows.schema[problem.label].dataType, T.StringType):
        indexer = StringIndexer(inputCol=problem.label, outputCol=LABEL, stringOrderType="frequencyDesc").fit(rows)
        label_values = list(indexer.labels)
        rows = indexer.transform(rows)
    else:
        rows = rows.withColumn(LABEL, F.col(problem.label).cast("double"))
    return rows, features, label_values


def pipeline_for(name: str, features: Sequence[str], facts: DataFacts, hint: str = "LogisticR",
                 pre_stages: Sequence = (), user_stages: Sequence = (),
                 features_col: str = "scaledFeatures") -> Pipeline:
    """``[pre stages] -> assemble -> scale -> [user stages] -> model``."""
    model = make_model(name, facts, features=features_col)
    return Pipeline(stages=[*pre_stages, *prepare_stages(features, hint), *user_stages, model])


def _score(problem: Problem, pred: DataFrame) -> float | None:
    if problem.problem_type == CLASSIFICATION:
        return accuracy_value(pred, LABEL, "prediction")
    value = r2_value(pred, LABEL, "prediction")
    return None if value is None or math.isnan(value) else value


def _mean_std(values: list[float]) -> tuple[float | None, float | None]:
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    if len(vals) < 2:
        return mean, None
    return mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))


def compare_models(df: DataFrame, problem: Problem, candidates: Sequence[str], folds: int = 10,
                   test_percent: int = 30, finite: bool = False, require_all_columns: bool = True,
                   pre_stages: Sequence = (), user_stages: Sequence = (),
                   features_override: Sequence[str] | None = None, parallelism: int | None = None,
                   features_col: str = "scaledFeatures") -> Comparison:
    """Cross-validate and rank ``candidates``; see the module docstring."""
    spark = df.sparkSession
    rows, features, label_values = prepare_labelled(df, problem, finite, require_all_columns)
    if features_override is not None:
        features = list(features_override)
    # Without a key the row's own columns are hashed (not the derived label copy), so
    # the side of a row can be recomputed from the table alone.
    own = rows.select(*[c for c in rows.columns if c != LABEL or problem.label == LABEL])
    bucket = split_bucket(own, problem.key)
    rows = rows.withColumn("_fold", split_bucket(own, problem.key, folds, FOLD_SALT))
    if "aft_survival" in candidates:
        rows = rows.withColumn(CENSOR, F.lit(1.0))
    rows = rows.withColumn("_test", bucket < test_percent)
    # Every fit reads these rows: write them once to the shared work folder, which
    # cuts the lineage (a lost executor re-reads the file instead of recomputing the
    # source plan), then keep them in memory for the many fits.
    work_dir(spark)
    rows = rows.checkpoint(eager=True)
    tasks_per_fit = min(rows.rdd.getNumPartitions(), math.ceil(max(1, rows.count()) / TASK_ROWS))
    rows = rows.coalesce(tasks_per_fit)
    train = rows.where(~F.col("_test")).persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("_test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_test = test.count()
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(LABEL).alias("k"),
                          F.min(LABEL).alias("lo")).first()
        all_lo = rows.agg(F.min(LABEL)).first()[0]
        if stats["n"] < folds:
            raise ValueError(f"{stats['n']} training rows cannot fill {folds} folds")
        n_classes = max(2, int(stats["k"]))
        if label_values is not None:
            n_classes = max(n_classes, len(label_values))
        facts = DataFacts(n_features=len(features), n_classes=n_classes,
                          min_label=min(stats["lo"], all_lo) if all_lo is not None else stats["lo"])
        fold_sizes = {r["_fold"]: r["count"] for r in train.groupBy("_fold").count().collect()}

        active = [c for c in candidates if skip_reason(c, facts) is None]
        spans: dict[str, list[float]] = {c: [] for c in active}
        lock = threading.Lock()
        fold_scores: dict[tuple[str, int], float | None] = {}
        models: dict[str, PipelineModel] = {}
        scores: dict[str, float | None] = {}

        def make(name: str) -> Pipeline:
            return pipeline_for(name, features, facts, problem.hint, pre_stages, user_stages, features_col)

        def run_fold(name: str, k: int) -> None:
            if k not in fold_sizes:  # possible in very small tables
                fold_scores[(name, k)] = None
                return
            t0 = time.perf_counter()
            model = make(name).fit(train.where(F.col("_fold") != k))
            t1 = time.perf_counter()
            score = _score(problem, model.transform(train.where(F.col("_fold") == k)))
            with lock:
                spans[name] += [t0, t1]
                fold_scores[(name, k)] = score

        def run_refit(name: str) -> None:
            t0 = time.perf_counter()
            model = make(name).fit(train)
            t1 = time.perf_counter()
            score = _score(problem, model.transform(test))
            with lock:
                spans[name] += [t0, t1]
                models[name] = model
                scores[name] = score

        # Submitted model by model: the pool works on one candidate's folds at a time
        # (overlapping only at the borders), so each candidate's span is its
        # cross-validated fit time.
        tasks = [task for c in active
                 for task in [(run_refit, (c,))] + [(run_fold, (c, k)) for k in range(folds)]]
        if parallelism is None:
            # Each fit may cache its own copy of the training rows, so only a few run at once.  Of
            # small tables, all fits of a candidate may, if there are cores for them.
            parallelism = max(4, min(folds + 1, spark.sparkContext.defaultParallelism // tasks_per_fit))
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for fut in [pool.submit(fn, *args) for fn, args in tasks]:
                fut.result()
        fit_seconds = {c: (max(spans[c]) - min(spans[c])) if spans[c] else 0.0 for c in active}

        ranked = sorted([c for c in active if scores.get(c) is not None], key=lambda c: (-scores[c], c))
        rank_of = {c: i + 1 for i, c in enumerate(ranked)}
        report_rows = []
        for c in candidates:
            reason = skip_reason(c, facts)
            if reason:
                report_rows.append((c, "skipped", reason, None, None, None, None, None))
                continue
            mean, std = _mean_std([fold_scores[(c, k)] for k in range(folds)])
            report_rows.append((c, "ok", None, scores[c], mean, std, fit_seconds[c] / 60, rank_of.get(c)))
        report = spark.createDataFrame(report_rows, REPORT_SCHEMA).orderBy(
            F.col("rank").asc_nulls_last(), "model")
        fold_rows = [(c, k, int(fold_sizes.get(k, 0)), fold_scores[(c, k)]) for c in active for k in range(folds)]
        fold_df = spark.createDataFrame(fold_rows, FOLD_SCHEMA)
        total = sum(fit_seconds.values()) / 60
        log.info("compared %d candidates on %d training rows: total fit time %.3f minutes",
                 len(active), stats["n"], total)
        return Comparison(report, fold_df, total, stats["n"] + n_test, len(features), models, scores, label_values)
    finally:
        train.unpersist()
        test.unpersist()


def compare_table(spark: SparkSession, source: DataFrame | str, problem: Problem, candidates: Sequence[str] | None = None,
                  sep: str = ",", folds: int = 10, multi_line: bool = True) -> DataFrame:
    """Rank models for a labelled table: a DataFrame, or the path of a delimited file with a header.

    Column types of a file are inferred and its malformed rows dropped.  Where no value holds a
    line break, ``multi_line=False`` lets Spark split a large file.  Rows with a missing
    value in any column are dropped.  Features are all columns but the label and the
    problem's ``id_cols``.  Text becomes numeric codes, learnt in training; values unseen there share
    a code of their own.  ``candidates`` default to the standard models for the problem type.
    Each row of the report repeats the number of rows and features and the total fit time.
    """
    df = source if isinstance(source, DataFrame) else read_csv(spark, source, sep=sep, multi_line=multi_line)
    features = problem.feature_columns(df)
    texts = [c for c in non_numeric_columns(df) if c in features]
    df = df.withColumns({c: F.col(c).cast("string") for c in texts}) if texts else df
    codes = {c: f"{c}_code" for c in texts}
    indexer = [StringIndexer(inputCols=texts, outputCols=list(codes.values()), handleInvalid="keep")] if texts else []
    if candidates is None:
        candidates = STANDARD_CLASSIFIERS if problem.problem_type == CLASSIFICATION else STANDARD_REGRESSORS
    result = compare_models(df, problem, candidates, folds=folds, pre_stages=indexer,
                            features_override=[codes.get(c, c) for c in features])
    return result.report.withColumns({"n_rows": F.lit(result.n_rows).cast("long"), "n_features": F.lit(result.n_features),
                                      "total_fit_minutes": F.lit(result.total_fit_minutes)})


def fit_predict(df: DataFrame, problem: Problem, name: str, id_col: str, finite: bool = False,
                test_percent: int = 30, extra_filter=None) -> DataFrame:
    """Fit candidate ``name`` on the training side and predict the test side.

    Returns ``id_col``, the original label and ``prediction``.
    """
    rows, features, _ = prepare_labelled(df, problem, finite)
    if extra_filter is not None:
        rows = rows.where(extra_filter)
    if name == "aft_survival":
        rows = rows.withColumn(CENSOR, F.lit(1.0))
    bucket = split_bucket(rows, problem.key)
    train, test = rows.where(bucket >= test_percent), rows.where(bucket < test_percent)
    n_classes = 2
    if problem.problem_type == CLASSIFICATION:
        n_classes = max(2, train.agg(F.count_distinct(LABEL)).first()[0])
    facts = DataFacts(n_features=len(features), n_classes=n_classes)
    model = pipeline_for(name, features, facts, problem.hint).fit(train)
    # The label comes back in the table's own type (the model reads a double copy).
    label_type = df.schema[problem.label].dataType
    return model.transform(test).select(id_col, F.col(problem.label).cast(label_type).alias(problem.label),
                                        F.col("prediction").cast("double"))
