"""Exact order statistics and quantiles against NumPy, including hot values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from enginesense.operators.quantiles import exact_quantiles, order_statistics
from enginesense.operators.rank import with_positions


def test_quantiles_match_numpy_with_ties_and_hot_value(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(50, 10, 3000), np.full(2000, 42.0),
                             rng.exponential(5, 1000), [1e9, -1e9]])
    rows = [(float(v), float(v) if i % 3 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, bins=64, collect_limit=50)
    b_values = np.array([v for v, w in rows if w is not None])
    for p, ga, gb in zip(probs, got["a"], got["b"]):
        assert ga == pytest.approx(np.quantile(values, p), rel=1e-12)
        assert gb == pytest.approx(np.quantile(b_values, p), rel=1e-12)


def test_order_statistics_counts(spark):
    vals = [1, 2, 2, 2, 3, 7, 7, 9]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v long")
    stats = order_statistics(df, "g", "v", lambda g, n: list(range(n)), bins=2, collect_limit=1)
    for k, v in enumerate(sorted(vals)):
        s = stats[("g", k)]
        assert s.value == v
        assert s.below == sum(1 for x in vals if x < v)
        assert s.equal == vals.count(v)


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 3.0), (None, 3.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5])
    assert got["a"] == [None, None]
    assert got["b"] == [3.0, 3.0]


def test_positions_follow_total_order(spark):
    rng = np.random.default_rng(1)
    data = [(int(i), float(rng.integers(0, 5))) for i in range(500)]
    df = spark.createDataFrame(data, "k long, v double").repartition(7)
    ranked = with_positions(df, [F.col("v"), F.col("k")]).collect()
    order = sorted(data, key=lambda r: (r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(500))
    assert [(r["k"], r["v"]) for r in got] == order
