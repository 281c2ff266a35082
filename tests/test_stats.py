"""Column statistics on a small column with ties, an outlier and a NULL."""

import math

import pytest

from enginesense.operators import distributions as dist
from enginesense.operators import stats

X = [400.0, 500.0, 500.0, 600.0, 700.0, 700.0, 800.0, 3000.0, None]


@pytest.fixture()
def column(spark):
    return spark.createDataFrame([(i, x) for i, x in enumerate(X)], "k long, x double")


def test_moments(column):
    m = stats.moments(column, ["x"]).first()
    assert m["count"] == 8
    assert m["mean"] == pytest.approx(900.0)
    assert m["std"] == pytest.approx(858.570240, rel=1e-8)
    assert m["variance"] == pytest.approx(737142.857143, rel=1e-9)
    assert m["skewness"] == pytest.approx(2.163079, rel=1e-6)
    assert m["kurtosis"] == pytest.approx(2.881017, rel=1e-6)


def test_describe_and_median(column):
    d = stats.describe(column, ["x"]).first()
    assert (d["count"], d["min"], d["q25"], d["q50"], d["q75"], d["max"]) == \
        (8, 400.0, 500.0, 650.0, 725.0, 3000.0)
    assert stats.medians(column, ["x"]).first()["median"] == 650.0


def test_modes_keep_ties(column):
    got = sorted((r["value"], r["frequency"]) for r in stats.modes(column, ["x"]).collect())
    assert got == [(500.0, 2), (700.0, 2)]


def test_histogram_keeps_empty_bins(column):
    h = sorted(dist.histogram(column, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in h] == [4, 3, 0, 0, 0, 0, 0, 0, 0, 1]
    assert h[0]["lower"] == 400.0 and h[-1]["upper"] == pytest.approx(3000.0)


def test_box_stats(column):
    b = dist.box_stats(column, ["x"]).first()
    assert (b["whisker_low"], b["whisker_high"], b["outliers"]) == (400.0, 800.0, 1)


def test_constant_nan_and_empty_columns(spark):
    df = spark.createDataFrame([(1, 5.0, float("nan"), None), (2, 5.0, 2.0, None),
                                (3, 5.0, 4.0, None)], "k long, c double, n double, e double")
    from enginesense.sources.readings import nan_to_null
    df = df.select("k", "c", nan_to_null("n").alias("n"), "e")
    m = {r["column"]: r for r in stats.moments(df, ["c", "n", "e"]).collect()}
    assert m["c"]["std"] == 0.0 and m["c"]["skewness"] is None and m["c"]["kurtosis"] is None
    assert m["n"]["count"] == 2 and m["n"]["mean"] == 3.0
    assert m["e"]["count"] == 0 and m["e"]["mean"] is None
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, ["c", "n"]).collect()}
    assert corr[("c", "n")] is None and corr[("c", "c")] is None and corr[("n", "n")] == 1.0
    hist = [r for r in dist.histogram(df, ["c"]).collect() if r["count"]]
    assert len(hist) == 1 and hist[0]["bin"] == 5 and hist[0]["count"] == 3


def test_correlation_symmetric(spark):
    rows = [(float(i), float(i * i % 7), float(-i)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] == pytest.approx(-1.0)
    assert r[("a", "b")] == r[("b", "a")]


def test_associations_kinds(spark):
    rows = [(float(i), i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "y double, c int")
    got = {(r["col_a"], r["col_b"]): (r["kind"], r["value"])
           for r in stats.associations(df, ["y"], ["c"]).collect()}
    assert got[("c", "c")] == ("uncertainty_coefficient", 1.0)
    kind, eta = got[("c", "y")]
    assert kind == "correlation_ratio"
    # group means 4 and 5 around 4.5: between SS 2.5, total SS 82.5
    assert eta == pytest.approx(math.sqrt(2.5 / 82.5))
    assert got[("y", "c")] == got[("c", "y")]


def test_qq_normal_positions(spark, column):
    rows = dist.qq_normal(column, "x", "k").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 9))
    assert [r["sample"] for r in rows] == sorted(x for x in X if x is not None)
    from statistics import NormalDist
    assert rows[0]["theoretical"] == pytest.approx(NormalDist().inv_cdf(1 / 9))


def test_row_series_buckets(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "k long, v double")
    rows = dist.row_series(df, ["v"], "k", buckets=4).orderBy("bucket").collect()
    assert [r["rows"] for r in rows] == [3, 2, 3, 2]
    assert [r["min"] for r in rows] == [0.0, 3.0, 5.0, 8.0]


def test_pair_density_symmetric(spark):
    rows = [(float(i), float(i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r["x_col"], r["y_col"], r["x_bin"], r["y_bin"]): r["count"]
           for r in dist.pair_density(df, ["a", "b"]).collect()}
    assert len(got) == 200
    assert sum(v for k, v in got.items() if k[0] == "a") == 30
    assert all(got[(a, b, i, j)] == got[(b, a, j, i)] for (a, b, i, j) in got)
