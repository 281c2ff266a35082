"""Preparation stages: imputation, capping, scaling, Box-Cox, persistence."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from enginesense.operators.prep import (
    BoxCox,
    IqrCapper,
    MeanImputer,
    RangeScaler,
    feature_preparation,
    serving_order_preparation,
)

X = [400.0, 500.0, 500.0, 600.0, 700.0, 700.0, 800.0, 3000.0, None]


@pytest.fixture()
def column(spark):
    return spark.createDataFrame([(i, x) for i, x in enumerate(X)], "k long, x double")


def values(df, col="x"):
    return [r[col] for r in df.orderBy("k").collect()]


def test_impute_mean(column):
    out = MeanImputer(inputCols=["x"]).fit(column).transform(column)
    assert values(out)[-1] == 900.0


def test_impute_rejects_empty_column(spark):
    df = spark.createDataFrame([(1, None)], "k long, x double")
    with pytest.raises(ValueError):
        MeanImputer(inputCols=["x"]).fit(df)


def test_capper_fences_and_nulls(column):
    model = IqrCapper(inputCols=["x"]).fit(column)
    assert model.fences()["x"] == (162.5, 1062.5)
    out = values(model.transform(column))
    assert out[7] == 1062.5 and out[-1] is None and out[:7] == X[:7]


def test_capper_zero_iqr_unchanged(spark):
    df = spark.createDataFrame([(i, 5.0 if i < 9 else 99.0) for i in range(10)], "k long, x double")
    out = values(IqrCapper(inputCols=["x"]).fit(df).transform(df))
    assert out[-1] == 99.0


def test_scaler(spark, column):
    model = RangeScaler(inputCols=["x"]).fit(column)
    out = values(model.transform(column))
    assert out[0] == 0.0 and out[7] == 1.0 and out[-1] is None
    unseen = spark.createDataFrame([(0, 5600.0)], "k long, x double")
    assert values(model.transform(unseen)) == [2.0]
    const = spark.createDataFrame([(0, 3.0), (1, 3.0)], "k long, x double")
    assert values(RangeScaler(inputCols=["x"]).fit(const).transform(const)) == [0.0, 0.0]


def test_chained_preparation(column):
    out = values(feature_preparation(["x"]).fit(column).transform(column))
    # imputed mean 900; fences 50 and 1250 on the imputed values; then (x − 400) / 850
    expected = [(min(x if x is not None else 900.0, 1250.0) - 400.0) / 850.0 for x in X]
    assert out == pytest.approx(expected)


def test_serving_order_turns_raw_fences_into_constants(column):
    out = values(serving_order_preparation(column, ["x"]).transform(column))
    assert out == [162.5] * 9


def test_boxcox_lambda_matches_brute_force(spark, column):
    model = BoxCox(inputCol="x", outputCol="y").fit(column)
    xs = np.array([x for x in X if x is not None])

    def llf(lam):
        y = np.log(xs) if lam == 0 else (xs ** lam - 1) / lam
        return (lam - 1) * np.log(xs).sum() - len(xs) / 2 * np.log(y.var())

    grid = np.linspace(-3, 3, 600001)
    best = grid[np.argmax([llf(g) for g in grid])]
    assert model.getLambda() == pytest.approx(best, abs=2e-5)
    assert model.getLambda() == pytest.approx(-1.318, abs=1e-3)
    y = values(model.transform(column), "y")
    lam = model.getLambda()
    assert y[0] == pytest.approx((400.0 ** lam - 1) / lam) and y[-1] is None


def test_boxcox_rejects_non_positive(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 2.0)], "k long, x double")
    with pytest.raises(ValueError):
        BoxCox(inputCol="x", outputCol="y").fit(df)


def test_preparation_round_trip(spark, column, tmp_dir):
    model = feature_preparation(["x"]).fit(column)
    path = tmp_dir + "/prep"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert values(again.transform(column)) == values(model.transform(column))
    assert not any(isinstance(v, float) and math.isnan(v) for v in values(again.transform(column)))
