"""Linear classifiers fitted from distributed aggregates.

Each fit reduces the training rows to sums whose size depends only on the
number of features (class counts, means, Gram matrices, gradients and
Hessians); the driver solves the small system. Scoring is a dot product
column, so it is narrow and streams.

- :class:`LinearDiscriminant`: w = Σ⁻¹(μ₁ − μ₀), b = −w·(μ₀ + μ₁)/2 + ln(π₁/π₀),
  with Σ the pooled within-class covariance (divisor n − 2).
- :class:`RidgeClassifier`: least squares on ±1 targets with penalty α‖β‖²,
  intercept unpenalized, optional balanced class weights n / (2·n_class).
- :class:`LogisticRegressionL2`: Σ log-loss + ‖w‖² / (2C), intercept
  unpenalized, by Newton's method (one aggregate per step).
- :class:`SquaredHingeSVM`: ½(‖w‖² + b²) + C·Σ max(0, 1 − y(w·x + b))², by
  finite Newton steps over the rows inside the margin with a line search.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.operators.models.base import (
    ClassifierParams,
    gram_sums,
    linear_score,
    unpack_gram,
    with_prediction,
)


def _float_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toFloat)


class LinearModel(Model, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """score = w·x + b; prediction = score > threshold (0 for margins, 0.5
    when the score is passed through the logistic function)."""

    weights = Param(Params._dummy(), "weights", "coefficients", typeConverter=TypeConverters.toListFloat)
    intercept = _float_param("intercept", "intercept")
    logistic = Param(Params._dummy(), "logistic", "score is the logistic of the margin",
                     typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, weights=None, intercept=None, logistic=None):
        super().__init__()
        self._set_defaults()
        self._setDefault(logistic=False)
        self._apply(self._input_kwargs)

    def margin(self):
        return linear_score(self.getFeatureCols(), self.getOrDefault(self.weights),
                            self.getOrDefault(self.intercept))

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.margin()
        if self.getOrDefault(self.logistic):
            return with_prediction(df, F.lit(1.0) / (F.lit(1.0) + F.exp(-m)), 0.5, self)
        return with_prediction(df, m, 0.0, self)


def _linear(params: ClassifierParams, w, b, logistic=False) -> LinearModel:
    model = LinearModel(weights=[float(v) for v in w], intercept=float(b), logistic=logistic)
    return params._copy_common(model)


def class_grams(df: DataFrame, cols: list[str], label: str) -> dict:
    """Per class: (count, Σx, Σxxᵀ) from one grouped aggregate."""
    rows = gram_sums(df, cols, by=label)
    d = len(cols)
    return {r[label]: unpack_gram(r, d) for r in rows}


class LinearDiscriminant(Estimator, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Two-class linear discriminant analysis with a pooled covariance."""

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None, seed=None):
        super().__init__()
        self._set_defaults()
        self._apply(self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearModel:
        cols = self.getFeatureCols()
        grams = class_grams(df, cols, self.getOrDefault(self.labelCol))
        return _linear(self, *lda_solution(grams, len(cols)))


def lda_solution(grams: dict, d: int):
    n0, s0, g0 = grams.get(0, (0.0, np.zeros(d), np.zeros((d, d))))
    n1, s1, g1 = grams.get(1, (0.0, np.zeros(d), np.zeros((d, d))))
    if n0 == 0 or n1 == 0:
        return np.zeros(d), (math.inf if n1 else -math.inf)
    mu0, mu1 = s0 / n0, s1 / n1
    scatter = (g0 - n0 * np.outer(mu0, mu0)) + (g1 - n1 * np.outer(mu1, mu1))
    sigma = scatter / max(n0 + n1 - 2, 1)
    w = np.linalg.lstsq(sigma, mu1 - mu0, rcond=None)[0]
    b = -w @ (mu0 + mu1) / 2 + math.log(n1 / n0)
    return w, b


class RidgeClassifier(Estimator, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Ridge regression on ±1 targets, predicting the sign."""

    alpha = _float_param("alpha", "L2 penalty strength")
    classWeight = Param(Params._dummy(), "classWeight", "'none' or 'balanced'",
                        typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, alpha=1.0, classWeight="none"):
        super().__init__()
        self._set_defaults()
        self._setDefault(alpha=1.0, classWeight="none")
        self._apply(self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearModel:
        cols = self.getFeatureCols()
        grams = class_grams(df, cols, self.getOrDefault(self.labelCol))
        w, b = ridge_solution(grams, len(cols), self.getOrDefault(self.alpha),
                              self.getOrDefault(self.classWeight))
        return _linear(self, w, b)


def ridge_solution(grams: dict, d: int, alpha: float, class_weight: str = "none"):
    """Solve the weighted ridge problem from per-class Gram sums."""
    n = sum(g[0] for g in grams.values())
    sw, sx, gxx, sy, sxy = 0.0, np.zeros(d), np.zeros((d, d)), 0.0, np.zeros(d)
    for c, (nc, s, g) in grams.items():
        if nc == 0:
            continue
        wc = n / (len(grams) * nc) if class_weight == "balanced" else 1.0
        yc = 1.0 if c == 1 else -1.0
        sw += wc * nc
        sx += wc * s
        gxx += wc * g
        sy += wc * yc * nc
        sxy += wc * yc * s
    xbar, ybar = sx / sw, sy / sw
    cxx = gxx - sw * np.outer(xbar, xbar)
    cxy = sxy - sw * xbar * ybar
    beta = np.linalg.solve(cxx + alpha * np.eye(d), cxy)
    return beta, ybar - xbar @ beta


def _augmented_gram(df: DataFrame, cols: list[str], weight_sql: str, target_sql: str | None):
    """Σ w·x̃x̃ᵀ and Σ t·x̃ over rows, with x̃ = (x, 1), from one aggregate."""
    d = len(cols)
    xs = [f"CAST(`{c}` AS DOUBLE)" for c in cols] + ["1.0D"]
    aggs = []
    for i in range(d + 1):
        for j in range(i, d + 1):
            aggs.append(f"sum(({weight_sql}) * {xs[i]} * {xs[j]}) AS g{i}_{j}")
    if target_sql is not None:
        aggs += [f"sum(({target_sql}) * {xs[i]}) AS t{i}" for i in range(d + 1)]
    row = df.agg(*[F.expr(a) for a in aggs]).first()
    h = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            h[i, j] = h[j, i] = row[f"g{i}_{j}"] or 0.0
    t = np.array([row[f"t{i}"] or 0.0 for i in range(d + 1)]) if target_sql is not None else None
    return h, t


def _margin_sql(cols: list[str], w: np.ndarray) -> str:
    from enginesense.operators.models.boosting import sql_double
    terms = [f"{sql_double(w[i])} * CAST(`{c}` AS DOUBLE)" for i, c in enumerate(cols)]
    return "(" + " + ".join(terms + [sql_double(w[-1])]) + ")"


class LogisticRegressionL2(Estimator, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2-regularized logistic regression by Newton's method."""

    C = _float_param("C", "inverse regularization strength")
    maxIter = Param(Params._dummy(), "maxIter", "Newton steps", typeConverter=TypeConverters.toInt)
    tol = _float_param("tol", "relative change of the coefficients that stops the fit")

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, C=1.0, maxIter=50, tol=1e-10):
        super().__init__()
        self._set_defaults()
        self._setDefault(C=1.0, maxIter=50, tol=1e-10)
        self._apply(self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearModel:
        cols = self.getFeatureCols()
        d = len(cols)
        c = self.getOrDefault(self.C)
        y = f"CAST(`{self.getOrDefault(self.labelCol)}` AS DOUBLE)"
        penalty = np.eye(d + 1) / c
        penalty[d, d] = 0.0
        w = np.zeros(d + 1)
        for _ in range(self.getOrDefault(self.maxIter)):
            p = f"(1.0D / (1.0D + exp(-{_margin_sql(cols, w)})))"
            h, g = _augmented_gram(df, cols, f"{p} * (1.0D - {p})", f"{y} - {p}")
            grad = g - penalty @ w
            step = np.linalg.solve(h + penalty, grad)
            w = w + step
            if np.max(np.abs(step)) <= self.getOrDefault(self.tol) * max(1.0, np.max(np.abs(w))):
                break
        return _linear(self, w[:d], w[d], logistic=True)


class SquaredHingeSVM(Estimator, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear SVM with squared hinge loss; the intercept is penalized like a
    weight (a constant feature of 1)."""

    C = _float_param("C", "loss weight")
    maxIter = Param(Params._dummy(), "maxIter", "Newton steps", typeConverter=TypeConverters.toInt)
    tol = _float_param("tol", "relative change of the coefficients that stops the fit")

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, C=1.0, maxIter=100, tol=1e-10):
        super().__init__()
        self._set_defaults()
        self._setDefault(C=1.0, maxIter=100, tol=1e-10)
        self._apply(self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearModel:
        cols = self.getFeatureCols()
        d = len(cols)
        c = self.getOrDefault(self.C)
        y = f"(2.0D * CAST(`{self.getOrDefault(self.labelCol)}` AS DOUBLE) - 1.0D)"
        w = np.zeros(d + 1)
        steps = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625]

        def loss_terms(v):
            return f"greatest(0.0D, 1.0D - {y} * {_margin_sql(cols, v)})"

        for _ in range(self.getOrDefault(self.maxIter)):
            slack = loss_terms(w)
            active = f"CASE WHEN {slack} > 0 THEN 1.0D ELSE 0.0D END"
            h, g = _augmented_gram(df, cols, active, f"{y} * {slack}")
            grad = w - 2 * c * g
            hess = np.eye(d + 1) + 2 * c * h
            step = -np.linalg.solve(hess, grad)
            candidates = [w + t * step for t in steps]
            objective = df.agg(*[F.expr(f"sum(pow({loss_terms(v)}, 2))").alias(f"o{i}")
                                 for i, v in enumerate(candidates)]).first()
            values = [0.5 * v @ v + c * (objective[f"o{i}"] or 0.0) for i, v in enumerate(candidates)]
            best = int(np.argmin(values))
            move = candidates[best] - w
            w = candidates[best]
            if np.max(np.abs(move)) <= self.getOrDefault(self.tol) * max(1.0, np.max(np.abs(w))):
                break
        return _linear(self, w[:d], w[d])
