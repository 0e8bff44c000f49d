"""Text classification of rider notes: tokens, hashed term counts, logistic regression.

The grid (hash buckets x regularisation) is searched by two-fold cross-validation on
area under the ROC curve; folds come from a hash of the note id, so they repeat.  The
best setting is refit on all labelled notes, saved, and used to score the notes that
have no label.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrank.functions.hashing import FOLD_SALT, hash_bucket
from modelrank.operators.features import hashing_tf, tokenizer
from modelrank.session import new_output_dir
from modelrank.sources.models_io import save_pipeline
from modelrank.sources.tables import read_table, table_version

GRID_BUCKETS = (10, 100, 1000)
GRID_REG = (0.1, 0.01)


def text_pipeline() -> tuple[Pipeline, object, object]:
    tok = tokenizer("text", "words")
    tf = hashing_tf("words", "features")
    lr = LogisticRegression(maxIter=10, featuresCol="features", labelCol="label")
    return Pipeline(stages=[tok, tf, lr]), tf, lr


def tune_text_classifier(labelled: DataFrame, folds: int = 2, parallelism: int = 6):
    """Cross-validate the grid on ``labelled`` (``note_id, text, label``).

    Returns ``(fitted CrossValidatorModel, [(buckets, reg, mean_auc)] in grid order)``.
    """
    pipeline, tf, lr = text_pipeline()
    grid = [{tf.numFeatures: b, lr.regParam: r} for b in GRID_BUCKETS for r in GRID_REG]
    data = labelled.withColumn("fold", hash_bucket(F.col("note_id"), folds, FOLD_SALT))
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=7)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cv.fit(data)
    finally:
        data.unpersist()
    metrics = [(b, r, float(m)) for (b, r), m in
               zip([(b, r) for b in GRID_BUCKETS for r in GRID_REG], model.avgMetrics, strict=True)]
    return model, metrics


_TUNED: dict[tuple, tuple] = {}
_LOCK = threading.Lock()


def _tuned(spark: SparkSession, data_dir: str):
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "rider_notes"))
    with _LOCK:
        if key not in _TUNED:
            notes = read_table(spark, data_dir, "rider_notes")
            labelled = notes.where(F.col("text").isNotNull() & F.col("label").isNotNull()).select(
                "note_id", "text", F.col("label").cast("double"))
            model, metrics = tune_text_classifier(labelled)
            path = save_pipeline(model.bestModel, new_output_dir(spark, "text-classifier"))
            _TUNED[key] = (model, metrics, path)
        return _TUNED[key]


def grid_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean two-fold AUC of every grid setting; the first best setting is marked."""
    _model, metrics, _path = _tuned(spark, data_dir)
    best = max(range(len(metrics)), key=lambda i: (metrics[i][2], -i))
    rows = [(b, r, m, i == best) for i, (b, r, m) in enumerate(metrics)]
    return spark.createDataFrame(rows, "num_features int, reg_param double, mean_auc double, is_best boolean")


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction of a late/missing-bus complaint for every unlabelled
    note, from the tuned and refit pipeline."""
    model, _metrics, _path = _tuned(spark, data_dir)
    notes = read_table(spark, data_dir, "rider_notes")
    unlabelled = notes.where(F.col("text").isNotNull() & F.col("label").isNull()).select("note_id", "text")
    scored = model.bestModel.transform(unlabelled)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("note_id", p.alias("probability"),
                         F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))
