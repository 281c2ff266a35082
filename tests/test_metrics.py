"""Metrics on a fixed table of labels and predictions."""

import pytest

from enginesense.operators import metrics

# Three (0, 0), one (0, 1), two (1, 0) and four (1, 1) rows.
PAIRS = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(PAIRS, "label int, prediction int")


def test_report(scored):
    got = {r["label"]: r for r in metrics.classification_report(scored, "label", "prediction").collect()}
    assert got["0"]["precision"] == pytest.approx(0.6) and got["0"]["recall"] == pytest.approx(0.75)
    assert got["1"]["f1"] == pytest.approx(0.727273, abs=1e-6) and got["1"]["support"] == 6
    assert got["macro avg"]["f1"] == pytest.approx(0.696970, abs=1e-6)
    assert got["weighted avg"]["f1"] == pytest.approx(0.703030, abs=1e-6)
    assert got["weighted avg"]["precision"] == pytest.approx(0.72)
    assert got["accuracy"]["f1"] == pytest.approx(0.7) and got["accuracy"]["precision"] is None


def test_binary_f1_is_class_one(scored):
    assert metrics.binary_f1(scored, "label", "prediction").first()["f1"] == pytest.approx(0.727273, abs=1e-6)


def test_confusion_and_accuracy(scored, spark):
    cm = {(r["actual"], r["predicted"]): r["rows"]
          for r in metrics.confusion_matrix(scored, "label", "prediction").collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 4}
    assert metrics.accuracy(scored, "label", "prediction").first()["accuracy"] == pytest.approx(0.7)
    empty = spark.createDataFrame([(1, 1)], "label int, prediction int")
    cm = {(r["actual"], r["predicted"]): r["rows"]
          for r in metrics.confusion_matrix(empty, "label", "prediction").collect()}
    assert cm[(0, 0)] == 0 and cm[(1, 1)] == 1


def test_summary_metrics_majority_baseline(spark):
    df = spark.createDataFrame([(y, 1) for y in [0, 1, 1, 0, 1]], "label int, prediction int")
    m = metrics.summary_metrics(df, "label", "prediction").first()
    assert m["balanced_accuracy"] == 0.5 and m["roc_auc"] == 0.5
