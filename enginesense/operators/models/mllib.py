"""Spark MLlib classifiers behind the library's column-based interface.

MLlib estimators take one vector column; these wrappers assemble the named
feature columns, fit the MLlib estimator (whose training is distributed by
MLlib itself) and expose ``prediction`` (int) and ``score`` (the probability
of class 1).
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VEC = "_features"


class VectorClassifier(Estimator):
    """Fit an MLlib classifier on assembled feature columns."""

    def __init__(self, estimator, feature_cols: list[str], label: str, score: str = "probability"):
        super().__init__()
        self.estimator = estimator
        self.feature_cols = list(feature_cols)
        self.label = label
        self.score = score

    def _fit(self, df: DataFrame) -> "VectorClassifierModel":
        est = self.estimator.copy()
        est.setFeaturesCol(_VEC).setLabelCol("_label").setPredictionCol("_prediction")
        if hasattr(est, "setProbabilityCol") and self.score == "probability":
            est.setProbabilityCol("_probability")
        if hasattr(est, "setRawPredictionCol"):
            est.setRawPredictionCol("_raw")
        assembler = VectorAssembler(inputCols=self.feature_cols, outputCol=_VEC, handleInvalid="keep")
        data = df.withColumn("_label", F.col(self.label).cast("double"))
        fitted = Pipeline(stages=[assembler, est]).fit(data)
        return VectorClassifierModel(fitted, self.score)


class VectorClassifierModel(Model):
    def __init__(self, fitted: PipelineModel, score: str):
        super().__init__()
        self.fitted = fitted
        self.score = score

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.fitted.transform(df)
        if self.score == "probability":
            score = vector_to_array("_probability")[1]
        else:
            score = vector_to_array("_raw")[1]
        return (out.withColumn("score", score.cast("double"))
                .withColumn("prediction", F.col("_prediction").cast("int"))
                .drop(_VEC, "_prediction", "_probability", "_raw"))


def naive_bayes(cols, label):
    """Gaussian naive Bayes."""
    return VectorClassifier(NaiveBayes(modelType="gaussian"), cols, label)


def hinge_svm(cols, label, C=1.0, n=1, max_iter=200):
    """Linear SVM with hinge loss; MLlib's penalty is scaled by 1 / (C·n)."""
    return VectorClassifier(LinearSVC(regParam=1.0 / (C * max(n, 1)), standardization=False,
                                      maxIter=max_iter, tol=1e-8), cols, label, score="raw")


def l1_logistic(cols, label, C=1.0, n=1, max_iter=100):
    """L1-regularized logistic regression (OWL-QN), penalty scaled by 1 / (C·n)."""
    return VectorClassifier(LogisticRegression(regParam=1.0 / (C * max(n, 1)), elasticNetParam=1.0,
                                               standardization=False, maxIter=max_iter, tol=1e-8),
                            cols, label)
