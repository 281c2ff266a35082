"""Shared params and helpers of the classifiers."""

from __future__ import annotations

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassifierParams(HasLabelCol, HasPredictionCol, HasSeed):
    featureCols = Param(Params._dummy(), "featureCols", "feature column names",
                        typeConverter=TypeConverters.toListString)
    scoreCol = Param(Params._dummy(), "scoreCol", "score column name (higher: class 1)",
                     typeConverter=TypeConverters.toString)

    def _set_defaults(self):
        self._setDefault(labelCol="label", predictionCol="prediction", scoreCol="score", seed=42)

    def _apply(self, kwargs):
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def getFeatureCols(self) -> list[str]:
        return self.getOrDefault(self.featureCols)

    def getScoreCol(self) -> str:
        return self.getOrDefault(self.scoreCol)

    def _copy_common(self, target):
        for p in ("featureCols", "labelCol", "predictionCol", "scoreCol", "seed"):
            if self.isDefined(getattr(self, p)):
                target._set(**{p: self.getOrDefault(getattr(self, p))})
        return target


def linear_score(cols: list[str], weights, intercept: float) -> Column:
    """w·x + b as a column expression."""
    expr = F.lit(float(intercept))
    for c, w in zip(cols, weights):
        expr = expr + F.col(c).cast("double") * F.lit(float(w))
    return expr


def with_prediction(df: DataFrame, score: Column, threshold: float, params: ClassifierParams) -> DataFrame:
    """Add score and the 0/1 prediction ``score > threshold``."""
    s = params.getScoreCol()
    return (df.withColumn(s, score)
            .withColumn(params.getOrDefault(params.predictionCol),
                        (F.col(s) > F.lit(threshold)).cast("int")))


def gram_sums(df: DataFrame, cols: list[str], weight: Column | None = None,
              target: Column | None = None, by: str | None = None):
    """One aggregate of Σw, Σw·x, Σw·x·xᵀ (upper triangle) and, with a target,
    Σw·t and Σw·t·x. Returns the collected rows (one per group)."""
    w = weight if weight is not None else F.lit(1.0)
    xs = [F.col(c).cast("double") for c in cols]
    aggs = [F.sum(w).alias("sw")]
    aggs += [F.sum(w * x).alias(f"s{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(w * xs[i] * xs[j]).alias(f"g{i}_{j}")
             for i in range(len(xs)) for j in range(i, len(xs))]
    if target is not None:
        aggs += [F.sum(w * target).alias("st")]
        aggs += [F.sum(w * target * x).alias(f"t{i}") for i, x in enumerate(xs)]
    grouped = df.groupBy(by) if by else df.groupBy()
    return grouped.agg(*aggs).collect()


def unpack_gram(row, d: int, with_target: bool = False):
    """Turn a :func:`gram_sums` row into numpy arrays (sw, s, G[, st, t])."""
    import numpy as np
    sw = float(row["sw"] or 0.0)
    s = np.array([float(row[f"s{i}"] or 0.0) for i in range(d)])
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = float(row[f"g{i}_{j}"] or 0.0)
    if not with_target:
        return sw, s, g
    st = float(row["st"] or 0.0)
    t = np.array([float(row[f"t{i}"] or 0.0) for i in range(d)])
    return sw, s, g, st, t
