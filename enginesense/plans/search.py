"""Model comparison and search jobs: the leaderboard of default classifiers
and cross-validated grid searches.

Each fit is distributed over the cluster; the result
tables hold one row per model or grid point, so they are small.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.operators.metrics import summary_metrics
from enginesense.operators.models.catalog import estimator
from enginesense.operators.models.linear import class_grams, ridge_solution
from enginesense.operators.prep import feature_preparation
from enginesense.plans.modeling import prepare_holdout
from enginesense.schema import FEATURES, KEY, LABEL
from enginesense.sources.readings import load_readings

# Every family the leaderboard fits with its default parameters, slow ones first.
LEADERBOARD_MODELS = [
    "calibrated_svm", "gradient_boosting", "kernel_svm", "adaboost", "extra_trees", "random_forest",
    "knn", "decision_tree", "linear_svm", "logistic_regression", "lda", "ridge_classifier",
    "naive_bayes", "majority",
]


def leaderboard(spark: SparkSession, folder: str, models: list[str] | None = None,
                parallelism: int = 5) -> DataFrame:
    """Fit each default classifier on the prepared training rows and rank
    them by balanced accuracy on the test rows (ties: model name).

    ``parallelism`` models are fitted side by side, so each one's ``seconds``
    include waiting for the others' tasks.
    """
    h = prepare_holdout(spark, folder)
    test = h.test().persist()
    try:
        n = h.train.count()

        def rate(name: str) -> tuple:
            start = time.time()
            model = estimator(name, FEATURES, LABEL, n=n).fit(h.train)
            m = summary_metrics(model.transform(test), LABEL, "prediction").first()
            return (name, m["accuracy"], m["balanced_accuracy"], m["roc_auc"], m["f1_weighted"], time.time() - start)

        with ThreadPoolExecutor(parallelism) as pool:
            rows = list(pool.map(rate, models or LEADERBOARD_MODELS))
    finally:
        h.release()
        test.unpersist()
    rows.sort(key=lambda r: (-round(r[2], 12), r[0]))
    ranked = [(*r, i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(ranked, (
        "model string, accuracy double, balanced_accuracy double, roc_auc double, "
        "f1_weighted double, seconds double, rank int"))


# Ridge grid of the search job: penalty strengths and class weighting.
RIDGE_ALPHAS = [0.1, 1.0, 10.0, 100.0]
RIDGE_CLASS_WEIGHTS = ["none", "balanced"]


def ridge_grid_search(readings: DataFrame, fold_col: str, alphas=None, class_weights=None):
    """Cross-validated F1 of the ridge classifier for every grid point.

    For each fold the chained preparation is fitted on the other folds; one
    Gram aggregate per fold serves every grid point, and one aggregate per
    fold scores all points on the held-out rows. Returns (results in grid
    order, best index).
    """
    alphas = alphas or RIDGE_ALPHAS
    class_weights = class_weights or RIDGE_CLASS_WEIGHTS
    points = [(a, cw) for a in alphas for cw in class_weights]
    folds = sorted(r[0] for r in readings.select(fold_col).distinct().collect())
    f1 = {p: [] for p in points}
    for k in folds:
        train = readings.where(F.col(fold_col) != k).persist()
        try:
            prep = feature_preparation(FEATURES).fit(train)
            grams = class_grams(prep.transform(train), FEATURES, LABEL)
        finally:
            train.unpersist()
        held = prep.transform(readings.where(F.col(fold_col) == k))
        y = F.col(LABEL)
        aggs = []
        for i, (a, cw) in enumerate(points):
            w, b = ridge_solution(grams, len(FEATURES), a, cw)
            score = F.lit(float(b))
            for c, wc in zip(FEATURES, w):
                score = score + F.col(c) * F.lit(float(wc))
            pred = (score > 0).cast("int")
            aggs += [F.count_if((y == 1) & (pred == 1)).alias(f"tp{i}"),
                     F.count_if((y == 0) & (pred == 1)).alias(f"fp{i}"),
                     F.count_if((y == 1) & (pred == 0)).alias(f"fn{i}")]
        r = held.agg(*aggs).first()
        for i, p in enumerate(points):
            den = 2 * r[f"tp{i}"] + r[f"fp{i}"] + r[f"fn{i}"]
            f1[p].append(2 * r[f"tp{i}"] / den if den else 0.0)
    results = [{"alpha": a, "class_weight": cw, "fold_f1": f1[(a, cw)],
                "mean_f1": float(np.mean(f1[(a, cw)])), "std_f1": float(np.std(f1[(a, cw)]))}
               for a, cw in points]
    best = max(range(len(results)), key=lambda i: (round(results[i]["mean_f1"], 12), -i))
    return results, best


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold grid search of the ridge classifier (folds by reading_id
    mod 5, preparation fitted inside each fold), ranked by mean F1; the best
    point is refitted on all readings."""
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL) \
        .withColumn("_fold", (F.col(KEY) % 5).cast("int")).persist()
    try:
        results, best = ridge_grid_search(readings, "_fold")
        prep = feature_preparation(FEATURES).fit(readings)
        estimator("ridge_classifier", FEATURES, LABEL, alpha=results[best]["alpha"],
                  class_weight=results[best]["class_weight"]).fit(prep.transform(readings))
    finally:
        readings.unpersist()
    order = sorted(range(len(results)), key=lambda i: (-round(results[i]["mean_f1"], 12), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(float(r["alpha"]), r["class_weight"], r["mean_f1"], r["std_f1"], rank[i])
            for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "alpha double, class_weight string, mean_f1 double, "
                                       "std_f1 double, rank int")


# Linear SVM grid: loss weight, loss, solver form, tolerance and multi-class scheme.
SVM_C = [0.1, 1.0, 10.0, 100.0]
SVM_LOSSES = ["squared_hinge", "hinge"]
SVM_DUAL = [True, False]
SVM_TOLERANCES = [1e-4, 1e-5, 1e-6]
SVM_MULTI_CLASS = ["ovr", "crammer_singer"]


def tune_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search of the linear SVM by five-fold F1 of the breakdown class on
    stratified folds of the training rows (preparation inside folds).

    ``dual`` only chooses a single-machine solver form and the tolerance only
    when it stops, so neither changes the optimum; with two classes the
    Crammer-Singer scheme is the hinge loss at 2·C. Each fold therefore fits
    one model per (effective loss, effective C) and the grid points share
    them. Ranked by mean F1, ties to the earlier point.
    """
    from enginesense.operators.split import fold_rule, split_rule
    from enginesense.plans.modeling import SPLIT_SEED, TEST_SIZE

    def effective(c, loss, scheme):
        return ("hinge", 2 * c) if scheme == "crammer_singer" else (loss, c)

    points = [(c, loss, dual, tol, scheme) for c in SVM_C for loss in SVM_LOSSES
              for dual in SVM_DUAL for tol in SVM_TOLERANCES for scheme in SVM_MULTI_CLASS]
    fits = sorted({effective(c, loss, scheme) for c, loss, _, _, scheme in points})
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).persist()
    f1: dict[tuple, list[float]] = {}
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
        train = readings.where(~is_test)
        train = train.withColumn("_fold", fold_rule(train, LABEL, KEY, 5, SPLIT_SEED)).persist()
        for k in range(5):
            fit_rows = train.where(F.col("_fold") != k).persist()
            prep = feature_preparation(FEATURES).fit(fit_rows)
            prepared = prep.transform(fit_rows).persist()
            held = prep.transform(train.where(F.col("_fold") == k)).persist()
            n = prepared.count()
            for loss, c in fits:
                model = estimator("linear_svm", FEATURES, LABEL, C=c, loss=loss, n=n).fit(prepared)
                r = summary_metrics(model.transform(held), LABEL, "prediction").first()
                f1.setdefault((loss, c), []).append(r["f1"])
            for df in (fit_rows, prepared, held):
                df.unpersist()
        train.unpersist()
    finally:
        readings.unpersist()
    scores = [f1[effective(c, loss, scheme)] for c, loss, _, _, scheme in points]
    means = [float(np.mean(s)) for s in scores]
    order = sorted(range(len(points)), key=lambda i: (-round(means[i], 12), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(c, loss, dual, tol, scheme, means[i], float(np.std(scores[i])), rank[i])
            for i, (c, loss, dual, tol, scheme) in enumerate(points)]
    return spark.createDataFrame(rows, "C double, loss string, dual boolean, tol double, "
                                       "multi_class string, mean_f1 double, std_f1 double, rank int")
