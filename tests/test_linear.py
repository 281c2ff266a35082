"""Linear classifiers against closed forms and optimality conditions in NumPy."""

import numpy as np
import pytest

from enginesense.operators.models.linear import (
    LinearDiscriminant,
    LogisticRegressionL2,
    RidgeClassifier,
    SquaredHingeSVM,
)


@pytest.fixture()
def data(spark):
    rng = np.random.default_rng(11)
    x = rng.random((600, 3))
    y = ((x @ np.array([1.5, -2.0, 0.5]) + rng.normal(0, 0.4, 600)) > 0).astype(int)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, y int").repartition(4)
    return df, x, y


def _coef(model):
    return np.array(model.getOrDefault(model.weights)), model.getOrDefault(model.intercept)


def test_lda_closed_form(data):
    df, x, y = data
    w, b = _coef(LinearDiscriminant(featureCols=["a", "b", "c"], labelCol="y").fit(df))
    x0, x1 = x[y == 0], x[y == 1]
    mu0, mu1 = x0.mean(0), x1.mean(0)
    sigma = ((x0 - mu0).T @ (x0 - mu0) + (x1 - mu1).T @ (x1 - mu1)) / (len(x) - 2)
    w_ref = np.linalg.solve(sigma, mu1 - mu0)
    b_ref = -w_ref @ (mu0 + mu1) / 2 + np.log(len(x1) / len(x0))
    assert w == pytest.approx(w_ref, rel=1e-8) and b == pytest.approx(b_ref, rel=1e-8)


@pytest.mark.parametrize("class_weight", ["none", "balanced"])
def test_ridge_closed_form(data, class_weight):
    df, x, y = data
    model = RidgeClassifier(featureCols=["a", "b", "c"], labelCol="y", alpha=2.0,
                            classWeight=class_weight).fit(df)
    w, b = _coef(model)
    t = np.where(y == 1, 1.0, -1.0)
    sw = np.ones(len(y)) if class_weight == "none" else \
        np.where(y == 1, len(y) / (2 * (y == 1).sum()), len(y) / (2 * (y == 0).sum()))
    xa = np.hstack([x, np.ones((len(x), 1))])
    pen = np.diag([2.0, 2.0, 2.0, 0.0])
    sol = np.linalg.solve(xa.T @ (sw[:, None] * xa) + pen, xa.T @ (sw * t))
    assert w == pytest.approx(sol[:3], rel=1e-8) and b == pytest.approx(sol[3], rel=1e-8)


def test_logistic_optimality(data):
    df, x, y = data
    model = LogisticRegressionL2(featureCols=["a", "b", "c"], labelCol="y", C=1.0).fit(df)
    w, b = _coef(model)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (y - p) - w
    grad_b = (y - p).sum()
    assert np.abs(grad_w).max() < 1e-6 and abs(grad_b) < 1e-6
    got = [r["score"] for r in model.transform(df).orderBy("k").collect()]
    assert got == pytest.approx(list(p), rel=1e-9)


def test_squared_hinge_optimality(data):
    df, x, y = data
    model = SquaredHingeSVM(featureCols=["a", "b", "c"], labelCol="y", C=1.0).fit(df)
    w, b = _coef(model)
    t = np.where(y == 1, 1.0, -1.0)
    xa = np.hstack([x, np.ones((len(x), 1))])
    v = np.append(w, b)
    slack = np.maximum(0, 1 - t * (xa @ v))
    grad = v - 2 * xa.T @ (slack * t)
    assert np.abs(grad).max() < 1e-6 * max(1, np.abs(v).max())
