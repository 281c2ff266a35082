"""Grid searches of classifiers by cross-validated F1 of the breakdown class.

All searches share one routine: stratified folds of the training rows,
preparation fitted inside each fold, every grid point scored by its mean F1
over the folds, and the best point refitted on all training rows and scored on
the test rows. Points that lead to the same model share its fits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.operators.metrics import summary_metrics
from enginesense.operators.models.catalog import FORESTS, estimator
from enginesense.operators.models.forests import Forest
from enginesense.operators.models.gradient import Boosting
from enginesense.operators.prep import feature_preparation
from enginesense.operators.split import fold_rule, split_rule
from enginesense.plans.folds import boosted_counts, forest_counts, prepared, prepared_folds
from enginesense.plans.modeling import SPLIT_SEED, TEST_SIZE
from enginesense.schema import FEATURES, KEY, LABEL
from enginesense.sources.readings import load_readings


def _scores(train: DataFrame, held: DataFrame, family: str, settings: list[dict]) -> list[float]:
    """F1 on the held-out rows of one model per setting, fitted on the others."""
    train = train.persist()
    preparation = feature_preparation(FEATURES).fit(train)
    fitted_on, scored_on = preparation.transform(train).persist(), preparation.transform(held).persist()
    try:
        n = fitted_on.count()
        return [summary_metrics(
            estimator(family, FEATURES, LABEL, n=n, **s).fit(fitted_on).transform(scored_on),
            LABEL, "prediction").first()["f1"] or 0.0 for s in settings]
    finally:
        for df in (train, fitted_on, scored_on):
            df.unpersist()


def ranked(scores: list[float | None]) -> list[int]:
    """Ranks from 1 by falling score; ties go to the earlier, None comes last."""
    order = sorted(range(len(scores)), key=lambda i: (scores[i] is None, -round(scores[i] or 0.0, 12), i))
    return [order.index(i) + 1 for i in range(len(scores))]


def tuned(spark: SparkSession, folder: str, family: str, points: list[tuple], columns: str,
          setting: Callable[..., dict | None], folds: int = 5) -> DataFrame:
    """Score every grid point; returns its parameters with the search's columns.

    ``setting`` turns a point into the classifier's parameters, or None if the
    classifier doesn't allow it. Adds ``valid``, ``cv_f1``, ``rank`` and, for
    the best point only, ``test_f1``.
    """
    of_point = [setting(*p) for p in points]
    settings = [s for i, s in enumerate(of_point) if s is not None and s not in of_point[:i]]
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).persist()
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
        train = readings.where(~is_test)
        fold = fold_rule(train, LABEL, KEY, folds, SPLIT_SEED)
        by_fold = [_scores(train.where(fold != k), train.where(fold == k), family, settings) for k in range(folds)]
        means = np.mean(by_fold, axis=0).tolist()
        scores = [None if s is None else means[settings.index(s)] for s in of_point]
        ranks = ranked(scores)
        best = _scores(train, readings.where(is_test), family, [of_point[ranks.index(1)]])[0]
    finally:
        readings.unpersist()
    rows = [(*p, s is not None, s, r, best if r == 1 else None) for p, s, r in zip(points, scores, ranks)]
    return spark.createDataFrame(rows, f"{columns}, valid boolean, cv_f1 double, rank int, test_f1 double")


def _f1(counts) -> float:
    wrong = counts["fp"] + counts["fn"]
    return 2 * counts["tp"] / (2 * counts["tp"] + wrong) if counts["tp"] else 0.0


def tuned_forest(spark: SparkSession, folder: str, points: list[tuple], columns: str,
                 setting: Callable[..., Forest], folds: int = 5) -> DataFrame:
    """As ``tuned``, for forests; ``setting`` turns a point into how to grow one.

    Points that differ in the number of trees, the depth and the least rows of
    a split only are cuts of one forest, which is grown once per fold.
    """
    of_point = [setting(*p) for p in points]
    whole = lambda how: replace(how, trees=max(h.trees for h in of_point), max_depth=None, min_split=2)
    sizes = tuple(sorted({h.trees for h in of_point}))
    stops = tuple(dict.fromkeys((h.max_depth, h.min_split) for h in of_point))
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).persist()
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
        with prepared_folds(readings.where(~is_test), folds, SPLIT_SEED) as parts:
            means = {}
            for how in dict.fromkeys(map(whole, of_point)):
                for r in forest_counts(parts, how, stops, sizes).collect():
                    at = how, sizes[r["variant"] // len(stops)], stops[r["variant"] % len(stops)]
                    means[at] = means.get(at, 0.0) + _f1(r) / folds
        scores = [means.get((whole(h), h.trees, (h.max_depth, h.min_split)), 0.0) for h in of_point]
        ranks = ranked(scores)
        held = prepared(readings.where(~is_test), readings.where(is_test))
        best = _f1(forest_counts([held], of_point[ranks.index(1)]).first())
        for df in held:
            df.unpersist()
    finally:
        readings.unpersist()
    rows = [(*p, True, s, r, best if r == 1 else None) for p, s, r in zip(points, scores, ranks)]
    return spark.createDataFrame(rows, f"{columns}, valid boolean, cv_f1 double, rank int, test_f1 double")


def tune_gradient_boosting(spark: SparkSession, folder: str, points: list[tuple] | None = None,
                           folds: int = 5) -> DataFrame:
    """Boosted trees over learning rate, leaves, depth and tree count.

    Points that differ in the tree count only share their fits: a model's first
    trees are the smaller model.
    """
    points = points or list(product([0.01, 0.1, 0.5], [10, 20, 30], [5, 10, 15], [50, 100, 200]))
    sizes = tuple(sorted({p[3] for p in points}))
    whole = lambda p: Boosting(trees=sizes[-1], rate=p[0], leaves=p[1], max_depth=p[2])
    settings = list(dict.fromkeys(map(whole, points)))
    place = lambda p: settings.index(whole(p)) * len(sizes) + sizes.index(p[3])
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).persist()
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
        means = [0.0] * (len(settings) * len(sizes))
        with prepared_folds(readings.where(~is_test), folds, SPLIT_SEED) as parts:
            for r in boosted_counts(parts, settings, sizes):
                means[r["variant"]] += _f1(r) / folds
        ranks = ranked([means[place(p)] for p in points])
        best = points[ranks.index(1)]
        held = prepared(readings.where(~is_test), readings.where(is_test))
        test_f1 = _f1(boosted_counts([held], [replace(whole(best), trees=best[3])], (best[3],))[0])
        for df in held:
            df.unpersist()
    finally:
        readings.unpersist()
    rows = [(*p, True, means[place(p)], r, test_f1 if r == 1 else None) for p, r in zip(points, ranks)]
    return spark.createDataFrame(rows, "learning_rate double, num_leaves int, max_depth int, n_estimators int, "
                                       "valid boolean, cv_f1 double, rank int, test_f1 double")


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest over tree count, depth, and the least rows of splits and leaves."""
    return tuned_forest(
        spark, folder, list(product([10, 50, 100, 200], [None, 10, 20, 30], [2, 5, 10], [1, 2, 4])),
        "n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int",
        lambda trees, depth, split, leaf: replace(
            FORESTS["random_forest"], trees=trees, max_depth=depth, min_split=split, min_leaf=leaf))


def tune_extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Extremely randomized trees over size, features per split, depth, least rows and resampling.

    Of six features, the square root and the binary logarithm both give two, so
    the points of all three feature settings share their forests.
    """
    return tuned_forest(
        spark, folder, list(product([10, 50, 100, 200], ["auto", "sqrt", "log2"], [None, 10, 20, 30], [2, 5, 10],
                                    [1, 2, 4], [True, False])),
        "n_estimators int, max_features string, max_depth int, min_samples_split int, min_samples_leaf int, "
        "bootstrap boolean",
        lambda trees, _, depth, split, leaf, bootstrap: replace(
            FORESTS["extra_trees"], trees=trees, max_depth=depth, min_split=split, min_leaf=leaf,
            bootstrap=bootstrap, seed=0))


def tune_ridge_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge classifier over penalty strength and class weighting."""
    return tuned(spark, folder, "ridge_classifier",
                 list(product([0.1, 1.0, 10.0, 100.0], ["none", "balanced"])),
                 "alpha double, class_weight string", lambda a, w: {"alpha": a, "class_weight": w})


def tune_lda(spark: SparkSession, folder: str) -> DataFrame:
    """Linear discriminant analysis over shrinkage, tolerance and components.

    The default solver takes no shrinkage, and two classes allow at most one
    component, so only points without either are valid. The tolerance guards
    rank detection alone and doesn't change the fit.
    """
    return tuned(spark, folder, "lda", list(product(["auto", None], [1e-4, 1e-5, 1e-6], [None, 2, 3])),
                 "shrinkage string, tol double, n_components int",
                 lambda shrinkage, _, components: {} if shrinkage is None and components is None else None)


def tune_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression over penalty strength, penalty type and iteration cap.

    The fits converge well inside every cap, so points that differ only there
    share them.
    """
    return tuned(spark, folder, "logistic_regression",
                 list(product([0.1, 1.0, 10.0, 100.0], ["l1", "l2"], [100, 500, 1000])),
                 "C double, penalty string, max_iter int",
                 lambda c, penalty, _: {"C": c, "penalty": penalty, "max_iter": 1000})
