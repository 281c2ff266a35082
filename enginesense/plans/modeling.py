"""Holdout modeling jobs: split the readings, prepare features on the
training rows, fit a classifier and score the test rows.

Every job here follows the same protocol: test rows are a stratified
ceil(0.2·n) of the readings (seed 42), the chained preparation (impute, cap,
scale) is fitted on the training rows only, and the classifier sees prepared
features. The prepared rows are persisted while a job iterates over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.functions.columns import decode_label
from enginesense.operators.metrics import confusion_matrix
from enginesense.operators.models.boosting import BoostedStumps
from enginesense.operators.prep import feature_preparation
from enginesense.operators.split import split_rule
from enginesense.schema import FEATURES, KEY, LABEL
from enginesense.sources.readings import load_readings

SPLIT_SEED = 42
TEST_SIZE = 0.2


@dataclass
class Holdout:
    """Prepared training rows (cached), the fitted preparation and the split rule.

    ``test()`` rebuilds the prepared test rows from a fresh scan: the split
    rule and the preparation are literals, so test scoring is one narrow pass
    over the source and holds nothing in memory.
    """
    spark: SparkSession
    folder: str
    train: DataFrame
    preparation: PipelineModel
    is_test: Column

    def test(self) -> DataFrame:
        return self.preparation.transform(_readings(self.spark, self.folder).where(self.is_test))

    def release(self) -> None:
        self.train.unpersist()


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(spark, folder).select(KEY, *FEATURES, LABEL)


def prepare_holdout(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> Holdout:
    """Split the canonical readings and fit the preparation on training rows."""
    readings = _readings(spark, folder).persist()
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, seed)
        train_raw = readings.where(~is_test).persist()
        preparation = feature_preparation(FEATURES).fit(train_raw)
        train = preparation.transform(train_raw).persist()
        train.count()
        train_raw.unpersist()
    finally:
        readings.unpersist()
    return Holdout(spark, folder, train, preparation, is_test)


def predictions(model, test: DataFrame) -> DataFrame:
    """reading_id, label, prediction and score of the test rows."""
    return model.transform(test).select(
        KEY, LABEL, F.col("prediction").cast("int").alias("prediction"),
        F.col("score").cast("double").alias("score"))


def stumps(rounds: int, rate: float = 1.0) -> BoostedStumps:
    return BoostedStumps(featureCols=FEATURES, labelCol=LABEL, numRounds=rounds,
                         learningRate=rate, seed=SPLIT_SEED)


def holdout_adaboost_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Split, prepare on train, five rounds of boosted stumps, score the test
    rows and count them by actual and predicted condition text."""
    h = prepare_holdout(spark, folder)
    try:
        model = stumps(5).fit(h.train)
    finally:
        h.release()
    cm = confusion_matrix(model.transform(h.test()), LABEL, "prediction")
    return cm.select(decode_label("actual").alias("actual_text"),
                     decode_label("predicted").alias("predicted_text"), "rows")


def adaboost_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of 50 rounds of boosted stumps at rate 1."""
    h = prepare_holdout(spark, folder)
    try:
        model = stumps(50).fit(h.train)
    finally:
        h.release()
    return predictions(model, h.test())


def family_predictions(spark: SparkSession, folder: str, family: str, **params) -> DataFrame:
    """Test-row predictions of one classifier family with its defaults."""
    from enginesense.operators.models.catalog import estimator
    h = prepare_holdout(spark, folder)
    try:
        n = h.train.count()
        model = estimator(family, FEATURES, LABEL, n=n, **params).fit(h.train)
    finally:
        h.release()
    return predictions(model, h.test())


def lda_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Linear discriminant analysis on the prepared readings."""
    return family_predictions(spark, folder, "lda")


def ridge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge classifier (alpha 1) on ±1 targets."""
    return family_predictions(spark, folder, "ridge_classifier")


def logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression with C = 1."""
    return family_predictions(spark, folder, "logistic_regression")


def linear_svm_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-hinge linear SVM with C = 1."""
    return family_predictions(spark, folder, "linear_svm")


def decision_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A single Gini tree of depth at most 30."""
    return family_predictions(spark, folder, "decision_tree")


def random_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """100 bagged Gini trees with two candidate features per split."""
    return family_predictions(spark, folder, "random_forest")


def gradient_boosting_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """100 gradient-boosted trees on log loss at rate 0.1."""
    return family_predictions(spark, folder, "gradient_boosting")


def kernel_svm_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Hinge-loss SVM with C = 1 on an approximate RBF kernel."""
    return family_predictions(spark, folder, "kernel_svm")


def calibrated_svm_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """RBF SVM with probabilities calibrated by sigmoids over five folds."""
    return family_predictions(spark, folder, "calibrated_svm")


def knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of the five nearest training readings, exact search."""
    return family_predictions(spark, folder, "knn")


def approx_knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Vote of five approximate nearest training readings."""
    return family_predictions(spark, folder, "approx_knn")


def extra_trees_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """100 extremely randomized trees on all training rows."""
    return family_predictions(spark, folder, "extra_trees")
