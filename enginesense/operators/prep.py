"""Feature preparation as Spark ML estimators.

Each ``fit`` is a distributed aggregate whose result (a few numbers per
column) is stored in the fitted model's params, so the models persist with
Spark ML's standard writers and compose in a ``Pipeline``. Each ``transform``
is a narrow projection of literals, so it runs unchanged on batch tables and
streams and never shuffles.

- :class:`MeanImputer` fills missing values (NULL or NaN) with the column mean.
- :class:`IqrCapper` clips values to the Tukey fences q1 − k·IQR, q3 + k·IQR
  from exact quartiles; NULLs pass through, a zero-IQR column is unchanged.
- :class:`RangeScaler` maps [min, max] to [0, 1]; a constant column is shifted
  only; new data is not clipped.
- :class:`BoxCox` fits the likelihood-maximizing Box-Cox lambda.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.functions.columns import nan_to_null
from enginesense.operators.quantiles import exact_quantiles
from enginesense.schema import FEATURES


def _floats(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toListFloat)


class _Stage(Params):
    """Keyword-argument construction shared by all preparation stages."""

    def _init_from(self, kwargs):
        self._set(**{k: v for k, v in kwargs.items() if v is not None})


class MeanImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    """Replace missing values with each column's mean, fitted by one aggregate."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanImputerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]).first()
        empty = [c for c in cols if row[c] is None]
        if empty:
            raise ValueError(f"cannot impute columns without any value: {empty}")
        return MeanImputerModel(inputCols=cols, means=[float(row[c]) for c in cols])


class MeanImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    means = _floats("means", "fitted mean per input column")

    @keyword_only
    def __init__(self, *, inputCols=None, means=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols, means = self.getInputCols(), self.getOrDefault(self.means)
        return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(m))
                               for c, m in zip(cols, means)})


class IqrCapper(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    """Clip each column to its 1.5-IQR (or ``fold``-IQR) fences; drops no rows."""

    fold = Param(Params._dummy(), "fold", "fence distance in IQRs",
                 typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, fold=1.5):
        super().__init__()
        self._setDefault(fold=1.5)
        self._init_from(self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IqrCapperModel":
        cols, k = self.getInputCols(), self.getOrDefault(self.fold)
        q = exact_quantiles(df.select(*[nan_to_null(c).alias(c) for c in cols]),
                            cols, [0.25, 0.75])
        lows, highs = [], []
        for c in cols:
            q1, q3 = q[c]
            if q1 is None or q3 == q1:
                lows.append(math.nan)
                highs.append(math.nan)
            else:
                lows.append(q1 - k * (q3 - q1))
                highs.append(q3 + k * (q3 - q1))
        return IqrCapperModel(inputCols=cols, lower=lows, upper=highs)


class IqrCapperModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    lower = _floats("lower", "lower fence per input column (NaN: unchanged)")
    upper = _floats("upper", "upper fence per input column (NaN: unchanged)")

    @keyword_only
    def __init__(self, *, inputCols=None, lower=None, upper=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def fences(self) -> dict[str, tuple[float, float]]:
        return {c: (lo, hi) for c, lo, hi in zip(
            self.getInputCols(), self.getOrDefault(self.lower), self.getOrDefault(self.upper))}

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (lo, hi) in self.fences().items():
            x = nan_to_null(c)
            if math.isnan(lo):
                out[c] = x
                continue
            # Explicit branches: least/greatest would turn a NULL into a fence.
            out[c] = (F.when(x.isNull(), x).when(x < lo, F.lit(lo))
                      .when(x > hi, F.lit(hi)).otherwise(x))
        return df.withColumns(out)


class RangeScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    """Min-max scaling: (x − min) / (max − min), dividing by 1 for a constant."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RangeScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[x for c in cols for x in (F.min(nan_to_null(c)).alias(f"lo_{c}"),
                                                 F.max(nan_to_null(c)).alias(f"hi_{c}"))]).first()
        mins = [float(row[f"lo_{c}"]) if row[f"lo_{c}"] is not None else math.nan for c in cols]
        maxs = [float(row[f"hi_{c}"]) if row[f"hi_{c}"] is not None else math.nan for c in cols]
        return RangeScalerModel(inputCols=cols, mins=mins, maxs=maxs)


class RangeScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable, _Stage):
    mins = _floats("mins", "fitted minimum per input column")
    maxs = _floats("maxs", "fitted maximum per input column")

    @keyword_only
    def __init__(self, *, inputCols=None, mins=None, maxs=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo, hi in zip(self.getInputCols(), self.getOrDefault(self.mins),
                             self.getOrDefault(self.maxs)):
            x = nan_to_null(c)
            if math.isnan(lo):
                out[c] = x
                continue
            span = (hi - lo) if hi > lo else 1.0
            out[c] = (x - F.lit(lo)) / F.lit(span)
        return df.withColumns(out)


def feature_preparation(cols: list[str] | None = None, fold: float = 1.5) -> Pipeline:
    """The chained preparation: impute, then cap, then scale, each stage
    fitted on the previous stage's output."""
    cols = list(cols or FEATURES)
    return Pipeline(stages=[MeanImputer(inputCols=cols), IqrCapper(inputCols=cols, fold=fold),
                            RangeScaler(inputCols=cols)])


def serving_order_preparation(df: DataFrame, cols: list[str] | None = None,
                              fold: float = 1.5) -> PipelineModel:
    """The deployed app's order: impute, scale, then cap with fences in raw
    units, all three fitted independently on the raw rows of ``df``."""
    cols = list(cols or FEATURES)
    imputer = MeanImputer(inputCols=cols).fit(df)
    scaler = RangeScaler(inputCols=cols).fit(df)
    capper = IqrCapper(inputCols=cols, fold=fold).fit(df)
    return PipelineModel(stages=[imputer, scaler, capper])


class BoxCox(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
             DefaultParamsWritable, _Stage):
    """Box-Cox transform with the likelihood-maximizing lambda.

    The log-likelihood (λ−1)·Σ ln x − (n/2)·ln var_pop(y_λ) is evaluated for a
    grid of λ values in one aggregate per round; the grid is then narrowed
    around the best point until it is finer than ``tol`` (relative).
    """

    lmbda = Param(Params._dummy(), "lmbda", "fixed lambda (unset: fitted)",
                  typeConverter=TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "relative tolerance of the fitted lambda",
                typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, lmbda=None, tol=1e-8):
        super().__init__()
        self._setDefault(tol=1e-8)
        self._init_from(self._input_kwargs)

    def _fit(self, df: DataFrame) -> "BoxCoxModel":
        col = self.getInputCol()
        x = nan_to_null(col)
        check = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                       F.sum(F.log(F.when(x > 0, x))).alias("sum_log")).first()
        if not check["n"]:
            raise ValueError(f"{col} has no values")
        if check["lo"] <= 0:
            raise ValueError(f"Box-Cox needs positive values; {col} has {check['lo']}")
        if check["lo"] == check["hi"]:
            raise ValueError(f"Box-Cox needs a non-constant column; {col} is constant")
        if self.isSet(self.lmbda):
            lam = self.getOrDefault(self.lmbda)
        else:
            lam = _fit_lambda(df.select(x.alias("_x")).where(F.col("_x").isNotNull()),
                              check["n"], check["sum_log"], self.getOrDefault(self.tol))
        return BoxCoxModel(inputCol=col, outputCol=self.getOutputCol() or col, lmbda=lam)


def boxcox_expression(x, lam: float):
    """(x^λ − 1)/λ, or ln x at λ = 0; NULL for NULL input."""
    if lam == 0:
        return F.log(x)
    return F.expm1(F.lit(lam) * F.log(x)) / F.lit(lam)


def _fit_lambda(values: DataFrame, n: int, sum_log: float, tol: float,
                lo: float = -4.0, hi: float = 4.0, points: int = 33) -> float:
    x = F.col("_x")

    def evaluate(grid):
        row = values.agg(*[F.var_pop(boxcox_expression(x, g)).alias(f"v{i}")
                           for i, g in enumerate(grid)]).first()
        out = []
        for i, g in enumerate(grid):
            v = row[f"v{i}"]
            out.append(-math.inf if not v or v <= 0 or not math.isfinite(v)
                       else (g - 1) * sum_log - 0.5 * n * math.log(v))
        return out

    for _ in range(8):
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
        llf = evaluate(grid)
        best = max(range(points), key=lambda i: (llf[i], -i))
        if best == 0 or best == points - 1:
            width = hi - lo
            lo, hi = (lo - width, lo + width * 0.25) if best == 0 else (hi - width * 0.25, hi + width)
            continue
        break
    for _ in range(60):
        step = (hi - lo) / (points - 1)
        lo, hi = grid[best] - step, grid[best] + step
        if hi - lo <= tol * max(1.0, abs(grid[best])):
            break
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
        llf = evaluate(grid)
        best = max(range(points), key=lambda i: (llf[i], -i))
    return float(grid[best])


class BoxCoxModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable, _Stage):
    lmbda = Param(Params._dummy(), "lmbda", "fitted lambda", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, lmbda=None):
        super().__init__()
        self._init_from(self._input_kwargs)

    def getLambda(self) -> float:
        return self.getOrDefault(self.lmbda)

    def _transform(self, df: DataFrame) -> DataFrame:
        x = nan_to_null(self.getInputCol())
        return df.withColumn(self.getOutputCol(), boxcox_expression(x, self.getLambda()))
