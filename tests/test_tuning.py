"""Grid searches: schema, ranking, the best point's test score and invalid points."""

from __future__ import annotations

import pytest

from enginesense.operators.models.forests import Forest
from enginesense.plans import tuning
from enginesense.plans.automl import best_of_trees
from enginesense.plans.search import leaderboard


def test_ranks():
    assert tuning.ranked([0.5, None, 0.7, 0.7, None]) == [3, 4, 1, 2, 5]


def test_ridge(spark, small):
    rows = tuning.tune_ridge_classifier(spark, small).collect()
    assert [(r.alpha, r.class_weight) for r in rows] == [
        (a, w) for a in (0.1, 1.0, 10.0, 100.0) for w in ("none", "balanced")]
    assert [r["rank"] for r in rows] == tuning.ranked([r.cv_f1 for r in rows])
    assert all(r.valid and 0 < r.cv_f1 <= 1 and (r.test_f1 is not None) == (r["rank"] == 1) for r in rows)


def test_lda(spark, small):
    df = tuning.tune_lda(spark, small)
    assert dict(df.dtypes) == {"shrinkage": "string", "tol": "double", "n_components": "int", "valid": "boolean",
                               "cv_f1": "double", "rank": "int", "test_f1": "double"}
    rows = df.collect()
    assert len(rows) == 18 and sum(r.valid for r in rows) == 3
    for r in rows:
        assert r.valid == (r.shrinkage is None and r.n_components is None) == (r.cv_f1 is not None)
    best = min(rows, key=lambda r: r["rank"])
    assert best.tol == pytest.approx(1e-4) and best.test_f1 > 0


def test_forest_points_share_one_forest(spark, small):
    """A grid's points score as if each had a forest of its own."""
    setting = lambda trees, depth: Forest(trees=trees, max_depth=depth)
    points = [(4, None), (4, 3), (7, 3)]
    together = tuning.tuned_forest(spark, small, points, "trees int, max_depth int", setting, folds=2).collect()
    alone = tuning.tuned_forest(spark, small, points[2:], "trees int, max_depth int", setting, folds=2).first()
    assert together[2]["cv_f1"] == pytest.approx(alone["cv_f1"]) and 0.6 < alone["test_f1"] < 1
    assert sorted(r["rank"] for r in together) == [1, 2, 3]
    assert [r["test_f1"] is not None for r in together] == [r["rank"] == 1 for r in together]


def test_boosted_points_share_fits(spark, small):
    points = [(0.1, 5, 3, 4), (0.1, 5, 3, 9), (0.5, 5, 3, 4)]
    together = tuning.tune_gradient_boosting(spark, small, points, folds=2).collect()
    alone = tuning.tune_gradient_boosting(spark, small, points[:1], folds=2).first()
    assert together[0]["cv_f1"] == pytest.approx(alone["cv_f1"]) and 0.6 < alone["test_f1"] < 1
    assert sorted(r["rank"] for r in together) == [1, 2, 3]
    assert [r["test_f1"] is not None for r in together] == [r["rank"] == 1 for r in together]


def test_leaderboard(spark, small):
    rows = {r["model"]: r for r in leaderboard(spark, small, ["majority", "lda", "decision_tree"]).collect()}
    assert (rows["majority"]["balanced_accuracy"], rows["majority"]["roc_auc"]) == (0.5, 0.5)
    order = sorted(rows.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == [1, 2, 3]
    assert order == sorted(order, key=lambda r: -r["balanced_accuracy"])


def test_choice_among_trees(spark, small):
    rows = best_of_trees(spark, small).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    assert chosen[0]["test_accuracy"] > 0.55
