"""Column functions: number parsing, label text, the normal quantile."""

from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from enginesense.functions.columns import decode_label, nan_to_null, normal_quantile, parse_number
from enginesense.plans.preparation import parse_requests
from enginesense.schema import FEATURES

# Typed text as a form would deliver it, with the expected parse state and value.
CASES = [
    ("700", "ok", 700.0), (" 700 ", "ok", 700.0), ("7e2", "ok", 700.0), ("+359", "ok", 359.0),
    ("0", "ok", 0.0), (" 75\n", "ok", 75.0), ("7.420e+00", "ok", 7.42), (".5", "ok", 0.5),
    ("5.", "ok", 5.0), ("nan", "ok", None), ("NaN", "ok", None), ("", "missing", None),
    (None, "missing", None), ("Enter value", "invalid", None), ("abc", "invalid", None),
    (" ", "invalid", None), ("\t", "invalid", None), ("inf", "invalid", None),
    ("-inf", "invalid", None), ("1e400", "invalid", None), ("1,5", "invalid", None),
    ("0x1A", "invalid", None), ("12..5", "invalid", None), ("--", "invalid", None),
    ("n/a", "invalid", None), ("７８．５", "invalid", None),
    ("74.3 " + "9" * 3000, "invalid", None), ("1e-400", "ok", 0.0),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(CASES)], "i int, s string")
    value, state = parse_number("s")
    got = {r["i"]: (r["state"], r["value"]) for r in df.select("i", state.alias("state"),
                                                                value.alias("value")).collect()}
    for i, (text, want_state, want_value) in enumerate(CASES):
        assert got[i] == (want_state, want_value), (text, got[i])


def test_requests_are_parsed_once(spark):
    """A typed field is stripped once, however often its number and state are used."""
    texts = [(i, *[s] * 6) for i, (s, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(texts, ["i", *FEATURES]).where("i >= 0")
    parsed = parse_requests(df)
    assert {r["i"]: (r["status"], r[FEATURES[-1]]) for r in parsed.collect()} == {
        i: (state, value) for i, (_, state, value) in enumerate(CASES)}
    plan = parsed._jdf.queryExecution().optimizedPlan().treeString()
    assert plan.count("regexp_replace") == len(FEATURES)


def test_decode_label(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "y int")
    got = [r[0] for r in df.select(decode_label("y")).collect()]
    assert got == ["Breakdown", "Not breakdown", "Not breakdown", None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, None, 1.5]


@pytest.mark.parametrize("p", [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999, 1 - 1e-10])
def test_normal_quantile_matches_stdlib(spark, p):
    got = spark.range(1).select(normal_quantile(F.lit(p))).first()[0]
    assert got == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_normal_quantile_outside_unit_interval(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-0.5,), (None,)], "p double")
    assert [r[0] for r in df.select(normal_quantile("p")).collect()] == [None] * 4
