"""The classifier families by name, with their default parameters.

``estimator(name, cols, label, **params)`` builds an estimator whose fitted
model adds ``prediction`` and ``score``; ``params`` override the defaults.
"""

from __future__ import annotations

from dataclasses import replace

from enginesense.operators.models import mllib
from enginesense.operators.models.baseline import Majority
from enginesense.operators.models.boosting import BoostedStumps
from enginesense.operators.models.forests import Forest, ForestClassifier
from enginesense.operators.models.gradient import Boosting, GradientBoosting
from enginesense.operators.models.linear import (
    LinearDiscriminant,
    LogisticRegressionL2,
    RidgeClassifier,
    SquaredHingeSVM,
)
from enginesense.schema import KEY


def _adaboost(cols, label, n_estimators=50, learning_rate=1.0, seed=42, **_):
    return BoostedStumps(featureCols=cols, labelCol=label, numRounds=n_estimators,
                         learningRate=learning_rate, seed=seed)


def _logistic(cols, label, C=1.0, penalty="l2", max_iter=100, n=1, **_):
    if penalty == "l1":
        return mllib.l1_logistic(cols, label, C=C, n=n, max_iter=max_iter)
    return LogisticRegressionL2(featureCols=cols, labelCol=label, C=C, maxIter=max(50, max_iter // 2))


def _lda(cols, label, **_):
    return LinearDiscriminant(featureCols=cols, labelCol=label)


def _ridge(cols, label, alpha=1.0, class_weight=None, **_):
    return RidgeClassifier(featureCols=cols, labelCol=label, alpha=alpha,
                           classWeight=class_weight or "none")


def _linear_svm(cols, label, C=1.0, loss="squared_hinge", n=1, **_):
    if loss == "hinge":
        return mllib.hinge_svm(cols, label, C=C, n=n)
    return SquaredHingeSVM(featureCols=cols, labelCol=label, C=C)


# How the three forest families grow with their default parameters.
FORESTS = {
    "decision_tree": Forest(trees=1, max_features=0, bootstrap=False),
    "extra_trees": Forest(kind="random", bootstrap=False),
    "random_forest": Forest(),
}


def _forest(family):
    def build(cols, label, seed=42, key=KEY, n=None, **changes):
        return ForestClassifier(cols, label, key, replace(FORESTS[family], seed=seed, **changes))
    return build


def _gradient_boosting(cols, label, seed=42, n=None, **changes):
    return GradientBoosting(cols, label, replace(Boosting(), **changes))


def _naive_bayes(cols, label, **_):
    return mllib.naive_bayes(cols, label)


def _majority(cols, label, **_):
    return Majority(label)


FAMILIES = {
    "adaboost": _adaboost,
    "gradient_boosting": _gradient_boosting,
    "lda": _lda,
    "linear_svm": _linear_svm,
    "logistic_regression": _logistic,
    "majority": _majority,
    "naive_bayes": _naive_bayes,
    "ridge_classifier": _ridge,
    **{family: _forest(family) for family in FORESTS},
}


def register(name: str, factory) -> None:
    """Add a family (used by modules that depend on this one)."""
    FAMILIES[name] = factory


def estimator(name: str, cols: list[str], label: str, **params):
    if name not in FAMILIES:
        _load_extra()
    return FAMILIES[name](cols, label, **params)


def _load_extra() -> None:
    import importlib
    for module in ("kernel", "neighbors"):
        try:
            importlib.import_module(f"enginesense.operators.models.{module}")
        except ModuleNotFoundError as missing:
            if missing.name != f"enginesense.operators.models.{module}":
                raise
