"""Blends: the mean of probabilities, or a vote where a member has none."""

import numpy as np
import pytest

from enginesense.operators.models.blend import Blend, Member, scored_by
from enginesense.operators.models.catalog import estimator

COLS = ["x", "y"]
PROBABLE = {"logistic_regression": True, "gradient_boosting": True, "naive_bayes": True, "ridge_classifier": False,
            "adaboost": False}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings whose class follows x + y, with some noise."""
    draw = np.random.default_rng(4)
    x, y = draw.random(200), draw.random(200)
    label = (x + y + draw.normal(0, 0.3, 200) > 1).astype(int)
    return spark.createDataFrame([(i, float(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(x, y, label))],
                                 "id long, x double, y double, label int").persist()


@pytest.fixture(scope="module")
def models(rows):
    return {name: estimator(name, COLS, "label").fit(rows) for name in PROBABLE}


@pytest.mark.parametrize("names", [["logistic_regression", "gradient_boosting", "naive_bayes"],
                                   ["logistic_regression", "ridge_classifier", "adaboost"],
                                   ["gradient_boosting", "ridge_classifier"]])
def test_blend(rows, models, names):
    blend = Blend({n: Member(models[n], PROBABLE[n]) for n in names})
    got = blend.transform(rows)
    assert got.columns == [*rows.columns, "score", "prediction"]
    alone = {n: {r.id: r for r in models[n].transform(rows).collect()} for n in names}
    part = "score" if all(PROBABLE[n] for n in names) else "prediction"
    for r in got.collect():
        mean = np.mean([alone[n][r.id][part] for n in names])
        assert r.score == pytest.approx(mean) and r.prediction == int(r.score > 0.5)


def test_members_share_a_pass(rows, models):
    plan = scored_by(rows, {n: models[n] for n in PROBABLE})._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_no_members():
    with pytest.raises(ValueError):
        Blend({})
