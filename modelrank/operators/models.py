"""Model candidates at default settings, and which labels each can take.

Every candidate reads ``scaledFeatures`` and ``label`` (a double).  Seeds are fixed
so reruns repeat.  Defaults follow Spark's: logistic regression and linear SVC with
100 iterations and no regularisation; trees of depth 5 with 32 bins; forests of 20
trees; boosting with 20 rounds of step 0.1; a Gaussian GLM with identity link and 25
iterations; a Weibull accelerated-failure-time model whose rows are all uncensored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    AFTSurvivalRegression,
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)

SEED = 7
CENSOR = "censor"

STANDARD_CLASSIFIERS = ("logistic_regression", "random_forest_classifier", "decision_tree_classifier",
                        "gbt_classifier", "linear_svc")
OPTIONAL_CLASSIFIERS = ("mlp_classifier", "naive_bayes")
STANDARD_REGRESSORS = ("linear_regression", "glm_regression", "decision_tree_regressor",
                       "random_forest_regressor", "gbt_regressor", "aft_survival")

BINARY_ONLY = ("gbt_classifier", "linear_svc")
POSITIVE_LABEL_ONLY = ("aft_survival",)


@dataclass(frozen=True)
class DataFacts:
    """What candidates need to know about the training data."""

    n_features: int
    n_classes: int = 2
    min_label: float = 0.0


def hidden_layer_size(n_features: int, n_classes: int) -> int:
    """Hidden units of the feed-forward network: half the inputs plus the outputs."""
    return max(2, n_features // 2 + n_classes)


def make_model(name: str, facts: DataFacts, features: str = "scaledFeatures", label: str = "label"):
    """An unfitted estimator for candidate ``name``."""
    common = {"featuresCol": features, "labelCol": label}
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.0, **common)
    if name == "random_forest_classifier":
        return RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=SEED, **common)
    if name == "decision_tree_classifier":
        return DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SEED, **common)
    if name == "gbt_classifier":
        return GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, lossType="logistic", seed=SEED, **common)
    if name == "linear_svc":
        return LinearSVC(maxIter=100, regParam=0.0, **common)
    if name == "mlp_classifier":
        layers = [facts.n_features, hidden_layer_size(facts.n_features, facts.n_classes), facts.n_classes]
        return MultilayerPerceptronClassifier(layers=layers, maxIter=100, seed=SEED, **common)
    if name == "naive_bayes":
        return NaiveBayes(modelType="gaussian", **common)
    if name == "linear_regression":
        return LinearRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, **common)
    if name == "glm_regression":
        return GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=25, regParam=0.0, **common)
    if name == "decision_tree_regressor":
        return DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=SEED, **common)
    if name == "random_forest_regressor":
        return RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32, seed=SEED, **common)
    if name == "gbt_regressor":
        return GBTRegressor(maxIter=20, stepSize=0.1, maxDepth=5, lossType="squared", seed=SEED, **common)
    if name == "aft_survival":
        return AFTSurvivalRegression(censorCol=CENSOR, **common)
    raise ValueError(f"unknown model {name!r}")


def skip_reason(name: str, facts: DataFacts) -> str | None:
    """Why candidate ``name`` cannot be fitted on this data, or None."""
    if name in BINARY_ONLY and facts.n_classes > 2:
        return f"{name} supports two classes only; the label has {facts.n_classes}"
    if name in POSITIVE_LABEL_ONLY and facts.min_label <= 0:
        return f"{name} needs positive labels; the smallest label is {facts.min_label:g}"
    return None


# Stage names of saved pipelines, by fitted class.
STAGE_NAMES = {
    "VectorAssembler": "assemble",
    "StandardScalerModel": "standard_scale",
    "MinMaxScalerModel": "minmax_scale",
    "Normalizer": "l2_normalize",
    "StringIndexerModel": "index_by_frequency",
    "LogisticRegressionModel": "logistic_regression",
    "RandomForestClassificationModel": "random_forest_classifier",
    "DecisionTreeClassificationModel": "decision_tree_classifier",
    "GBTClassificationModel": "gbt_classifier",
    "LinearSVCModel": "linear_svc",
    "MultilayerPerceptronClassificationModel": "mlp_classifier",
    "NaiveBayesModel": "naive_bayes",
    "LinearRegressionModel": "linear_regression",
    "GeneralizedLinearRegressionModel": "glm_regression",
    "DecisionTreeRegressionModel": "decision_tree_regressor",
    "RandomForestRegressionModel": "random_forest_regressor",
    "GBTRegressionModel": "gbt_regressor",
    "AFTSurvivalRegressionModel": "aft_survival",
}
