"""Automated model selection jobs, rebuilt as Spark jobs over the library's
classifiers: choosing a tree family by cross-validation, ranking every
candidate by ten-fold accuracy, and stacking diverse models.

Cross-validation folds are stratified folds of the training rows; the
chained preparation is fitted inside each fold on the other folds, once per
fold and shared by every candidate. Each fit is itself distributed; result
tables hold one row per candidate.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.operators.models.catalog import FORESTS, estimator
from enginesense.operators.models.linear import LogisticRegressionL2
from enginesense.operators.prep import feature_preparation
from enginesense.operators.split import fold_rule, split_rule
from enginesense.plans.folds import forest_counts, prepared_folds
from enginesense.plans.modeling import SPLIT_SEED, TEST_SIZE
from enginesense.schema import FEATURES, KEY, LABEL
from enginesense.sources.readings import load_readings


def _raw_training(spark: SparkSession, folder: str):
    """(raw training rows, cached; the test-row rule)."""
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).persist()
    try:
        is_test = split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED)
        train = readings.where(~is_test).persist()
        train.count()
    finally:
        readings.unpersist()
    return train, is_test


def _accuracy(scored: DataFrame) -> float:
    return scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0] or 0.0


def cross_validate(train: DataFrame, families: list[str], folds: int, seed: int,
                   params: dict | None = None, parallelism: int = 4) -> dict[str, list[float]]:
    """Accuracy per fold of every family, preparation fitted inside folds.

    The preparation is fitted once per fold. Fits run as concurrent Spark jobs
    from ``parallelism`` driver threads, as in Spark ML's own cross-validator.
    """
    params = params or {}
    with prepared_folds(train, folds, seed, parallelism) as parts:
        def run(task):
            k, family = task
            fitted, held = parts[k]
            model = estimator(family, FEATURES, LABEL, n=fitted.count(), seed=seed,
                              **params.get(family, {})).fit(fitted)
            return task, _accuracy(model.transform(held))

        # The forests of all folds grow together; other fits run side by side.
        results = {}
        for family in (f for f in families if f in FORESTS):
            how = replace(FORESTS[family], seed=seed, **params.get(family, {}))
            for r in forest_counts(parts, how).collect():
                results[r["fold"], family] = (r["tp"] + r["tn"]) / (r["tp"] + r["tn"] + r["fp"] + r["fn"])
        tasks = [(k, f) for k in range(folds) for f in families if f not in FORESTS]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results |= dict(pool.map(run, tasks))
    return {f: [results.get((k, f), 0.0) for k in range(folds)] for f in families}


# Tree families compared by the tree-family search, in preference order.
TREE_FAMILIES = ["random_forest", "decision_tree", "extra_trees"]


def best_of_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Choose among random forest, decision tree and extra trees by five-fold
    accuracy on the training rows, then score the choice on the test rows."""
    train, is_test = _raw_training(spark, folder)
    try:
        cv = cross_validate(train, TREE_FAMILIES, 5, SPLIT_SEED)
        means = {f: float(np.mean(v)) for f, v in cv.items()}
        chosen = max(TREE_FAMILIES, key=lambda f: (round(means[f], 12), -TREE_FAMILIES.index(f)))
        prep = feature_preparation(FEATURES).fit(train)
        prepared = prep.transform(train).persist()
        model = estimator(chosen, FEATURES, LABEL, seed=SPLIT_SEED).fit(prepared)
        test = prep.transform(load_readings(spark, folder).select(KEY, *FEATURES, LABEL).where(is_test))
        test_accuracy = _accuracy(model.transform(test))
        prepared.unpersist()
    finally:
        train.unpersist()
    rows = [(f, means[f], f == chosen, test_accuracy if f == chosen else None) for f in TREE_FAMILIES]
    return spark.createDataFrame(rows, "family string, cv_accuracy double, chosen boolean, "
                                       "test_accuracy double")


# Every candidate of the ten-fold comparison.
COMPARE_MODELS = ["knn", "gradient_boosting", "adaboost", "extra_trees", "logistic_regression",
                  "lda", "linear_svm", "ridge_classifier", "random_forest", "decision_tree",
                  "naive_bayes", "majority"]
COMPARE_SEED = 123


def compare_models(spark: SparkSession, folder: str, candidates: list[str] | None = None) -> DataFrame:
    """Rank every candidate by ten-fold cross-validated accuracy on the
    training rows and select the top five."""
    candidates = candidates or COMPARE_MODELS
    train, _ = _raw_training(spark, folder)
    try:
        cv = cross_validate(train, candidates, 10, COMPARE_SEED)
    finally:
        train.unpersist()
    stats = [(m, float(np.mean(cv[m])), float(np.std(cv[m]))) for m in candidates]
    order = sorted(stats, key=lambda r: (-round(r[1], 12), r[0]))
    rows = [(m, acc, std, i + 1, i < 5) for i, (m, acc, std) in enumerate(order)]
    return spark.createDataFrame(rows, "model string, cv_accuracy double, cv_std double, rank int, "
                                       "selected boolean")


# Diverse base models of the stacked ensemble and how each score becomes a
# probability of class 1.
STACK_BASES = ["logistic_regression", "lda", "naive_bayes", "adaboost", "decision_tree"]
_PROBABILITY = {
    "lda": lambda s: F.lit(1.0) / (F.lit(1.0) + F.exp(-s)),
    "adaboost": lambda s: F.lit(1.0) / (F.lit(1.0) + F.exp(-2.0 * s)),
}
STACK_SEED = 123


def _probability(family: str, score):
    return _PROBABILITY.get(family, lambda s: s)(score)


def _log_loss(df: DataFrame, prob: str) -> float:
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(LABEL)
    return df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]


def stack_models(spark: SparkSession, folder: str, bases: list[str] | None = None) -> DataFrame:
    """Train up to five diverse models with out-of-fold probabilities over
    five folds, stack them with a logistic meta-model, pick the candidate
    with the best cross-validated log loss and predict the test rows."""
    bases = (bases or STACK_BASES)[:5]
    train, is_test = _raw_training(spark, folder)
    try:
        fold = fold_rule(train, LABEL, KEY, 5, STACK_SEED)
        data = train.withColumn("_cv", fold).persist()
        oof_parts = []
        for k in range(5):
            fit_rows = data.where(F.col("_cv") != k).drop("_cv").persist()
            prep = feature_preparation(FEATURES).fit(fit_rows)
            prepared = prep.transform(fit_rows).persist()
            held = prep.transform(data.where(F.col("_cv") == k)).persist()
            cols = [KEY, LABEL, "_cv"]
            part = held.select(*cols)
            for b in bases:
                model = estimator(b, FEATURES, LABEL, seed=STACK_SEED).fit(prepared)
                probs = model.transform(held).select(KEY, _probability(b, F.col("score")).alias(f"p_{b}"))
                part = part.join(probs, KEY)
            oof_parts.append(part.checkpoint(eager=True))
            for df in (fit_rows, prepared, held):
                df.unpersist()
        oof = oof_parts[0]
        for p in oof_parts[1:]:
            oof = oof.unionByName(p)
        oof = oof.persist()
        losses = {b: _log_loss(oof, f"p_{b}") for b in bases}
        meta_cols = [f"p_{b}" for b in bases]
        meta_probs = []
        for k in range(5):
            meta = LogisticRegressionL2(featureCols=meta_cols, labelCol=LABEL, C=1e6).fit(
                oof.where(F.col("_cv") != k))
            meta_probs.append(meta.transform(oof.where(F.col("_cv") == k)).select(LABEL, "score"))
        stacked = meta_probs[0]
        for p in meta_probs[1:]:
            stacked = stacked.unionByName(p)
        losses["stacked_ensemble"] = _log_loss(stacked, "score")
        leader = min(losses, key=lambda m: (round(losses[m], 12), m))
        prep = feature_preparation(FEATURES).fit(train)
        prepared = prep.transform(train).persist()
        test = prep.transform(load_readings(spark, folder).select(KEY, *FEATURES, LABEL).where(is_test))
        if leader == "stacked_ensemble":
            meta = LogisticRegressionL2(featureCols=meta_cols, labelCol=LABEL, C=1e6).fit(oof)
            scored = test.select(KEY, LABEL, *FEATURES)
            for b in bases:
                model = estimator(b, FEATURES, LABEL, seed=STACK_SEED).fit(prepared)
                probs = model.transform(test).select(KEY, _probability(b, F.col("score")).alias(f"p_{b}"))
                scored = scored.join(probs, KEY)
            result = meta.transform(scored)
        else:
            result = estimator(leader, FEATURES, LABEL, seed=STACK_SEED).fit(prepared).transform(test)
        out = result.select(KEY, LABEL, F.col("prediction").cast("int").alias("prediction"),
                            F.lit(leader).alias("leader")).checkpoint(eager=True)
        prepared.unpersist()
        oof.unpersist()
        data.unpersist()
    finally:
        train.unpersist()
    return out


def _finite(x: float) -> bool:
    return x is not None and math.isfinite(x)


# Candidates of the time-boxed ensemble search, cheapest first.
ENSEMBLE_CANDIDATES = ["logistic_regression", "lda", "naive_bayes", "ridge_classifier", "adaboost",
                       "linear_svm", "decision_tree", "knn", "random_forest", "gradient_boosting",
                       "kernel_svm", "extra_trees"]
_MARGIN_MODELS = {"ridge_classifier", "linear_svm", "kernel_svm"}


def _ensemble_probability(family: str, score):
    if family in _MARGIN_MODELS:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return _probability(family, score)


def weighted_ensemble(spark: SparkSession, folder: str, budget_s: float = 120.0,
                      per_fit_s: float = 30.0, steps: int = 20) -> DataFrame:
    """Time-boxed model search and a weighted ensemble by greedy selection.

    Candidates are fitted on 80 % of the training rows while the total budget
    lasts; a fit that runs past ``per_fit_s`` is cancelled through its Spark
    job group and skipped. Members are then chosen greedily with replacement
    (Caruana et al., 2004): each step adds the candidate that gives the best
    validation accuracy of the averaged probability, rated for all candidates
    in one aggregate. Returns the test rows with the ensemble's prediction
    and score, and the member weights as name=weight pairs. Raises
    ``TimeoutError`` if no candidate finishes in time.
    """
    import threading
    import time
    import uuid

    sc = spark.sparkContext
    train, is_test = _raw_training(spark, folder)
    try:
        in_valid = split_rule(train, LABEL, KEY, 0.2, STACK_SEED)
        fit_rows = train.where(~in_valid).persist()
        prep = feature_preparation(FEATURES).fit(fit_rows)
        prepared = prep.transform(fit_rows).persist()
        valid = prep.transform(train.where(in_valid)).persist()
        n = prepared.count()
        started = time.time()
        fitted = {}
        wide = valid.select(KEY, LABEL)
        for family in ENSEMBLE_CANDIDATES:
            if time.time() - started > budget_s:
                break
            group = f"ensemble-{family}-{uuid.uuid4().hex[:8]}"
            sc.setJobGroup(group, f"weighted ensemble candidate {family}", interruptOnCancel=True)
            timer = threading.Timer(per_fit_s, sc.cancelJobGroup, [group])
            timer.start()
            try:
                model = estimator(family, FEATURES, LABEL, n=n, seed=STACK_SEED).fit(prepared)
                probs = model.transform(valid).select(
                    KEY, _ensemble_probability(family, F.col("score")).alias(f"p_{family}")) \
                    .checkpoint(eager=True)
                fitted[family] = model
                wide = wide.join(probs, KEY)
            except Exception:
                # An overrun (cancelled) or failed candidate is left out.
                pass
            finally:
                timer.cancel()
                sc.setLocalProperty("spark.jobGroup.id", None)
        if not fitted:
            raise TimeoutError(f"no candidate finished within {per_fit_s} s per fit and {budget_s} s in all")
        wide = wide.persist()
        names = list(fitted)
        counts = {m: 0 for m in names}
        for _ in range(steps):
            total = sum(counts.values())
            current = sum((F.col(f"p_{m}") * F.lit(float(c)) for m, c in counts.items() if c),
                          F.lit(0.0))
            rates = wide.agg(*[F.avg(((((current + F.col(f"p_{m}")) / F.lit(float(total + 1))) > 0.5)
                                      .cast("int") == F.col(LABEL)).cast("double")).alias(m)
                               for m in names]).first()
            best = max(names, key=lambda m: (round(rates[m], 12), -names.index(m)))
            counts[best] += 1
        weights = {m: c / max(sum(counts.values()), 1) for m, c in counts.items() if c}
        test = prep.transform(load_readings(spark, folder).select(KEY, *FEATURES, LABEL).where(is_test))
        scored = test.select(KEY, LABEL)
        for m in weights:
            probs = fitted[m].transform(test).select(
                KEY, _ensemble_probability(m, F.col("score")).alias(f"p_{m}"))
            scored = scored.join(probs, KEY)
        score = sum((F.col(f"p_{m}") * F.lit(w) for m, w in weights.items()), F.lit(0.0))
        members = ";".join(f"{m}={w:.4f}" for m, w in sorted(weights.items()))
        out = scored.select(KEY, LABEL, (score > 0.5).cast("int").alias("prediction"),
                            score.alias("score"), F.lit(members).alias("members")).checkpoint(eager=True)
        for df in (fit_rows, prepared, valid, wide):
            df.unpersist()
    finally:
        train.unpersist()
    return out
