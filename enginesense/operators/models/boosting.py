"""Boosted decision stumps (discrete AdaBoost, SAMME) — the served model.

Training is one distributed aggregate per boosting round:

* candidate thresholds per feature come once from counts in evenly spaced bins
  (at most ``maxBins − 1`` per feature), and every row's features
  are turned into bin numbers, which are cached in blocks of rows;
* a row's weight is ``exp(Σ α_s · [stump s misclassifies it])``. A stump looks
  at one feature, so this sum is one table lookup per feature, however many
  stumps there are, and rows carry no state from round to round;
* each round aggregates weighted class totals per (feature, bin) — a table of
  at most features × bins rows — and the driver picks the stump with the
  lowest weighted Gini impurity from running sums over the bins.

Several models (for example every fold × learning-rate pair of a grid search)
train in the same pass: each has its own membership flag and lookup tables,
so a round costs one scan for all of them.

A stump of weighted error e gets the weight α = rate · ln((1 − e)/e);
misclassified rows are multiplied by exp(α). Training stops early when e = 0
(the stump is kept with weight 1) or e ≥ 0.5 (the stump is dropped). The
score is Σ α·(±1) and the prediction is score > 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginesense.operators.models.base import ClassifierParams, with_prediction
from enginesense.operators.quantiles import long_values

Batches = Iterator[pa.RecordBatch]

# Bins per feature in which rows are counted to place the thresholds.
FINE_BINS = 1 << 16
# Least rows of a full block. Their weights are worked out at once and stay in a core's cache.
BLOCK_ROWS = 1 << 14


@dataclass(frozen=True)
class Stump:
    """x[feature] < threshold → ``left`` else ``right``, voted with ``alpha``."""
    feature: int
    threshold: float
    left: int
    right: int
    alpha: float
    bin: int = 0


def candidate_thresholds(df: DataFrame, cols: list[str], max_bins: int = 256) -> list[list[float]]:
    """Split points of each column that leave about equally many rows between them.

    Rows are counted in ``FINE_BINS`` evenly spaced bins per column, and a
    point is the least value of a bin that holds one of the wanted ranks. So
    the points depend on the values alone, not on the order of the rows.
    """
    values = long_values(df, cols).withColumn("value", F.col("value").cast("double")).where(
        "not isnan(value) and abs(value) < double('Infinity')")
    ranges = values.groupBy("column").agg(F.min("value").alias("low"), F.max("value").alias("high"),
                                          F.count("*").alias("rows"))
    place = F.coalesce(F.floor(F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")) * FINE_BINS),
                       F.lit(0))
    fine = (values.join(F.broadcast(ranges), "column").groupBy("column", "rows", place.alias("place"))
            .agg(F.count("*").alias("n"), F.min("value").alias("value")))
    up_to = F.sum("n").over(Window.partitionBy("column").orderBy("place"))
    wanted = lambda n: F.least(F.floor(n * max_bins / F.col("rows")), F.lit(max_bins - 1))
    points = fine.withColumn("up_to", up_to).where(wanted(F.col("up_to")) > wanted(F.col("up_to") - F.col("n")))
    found = points.select("column", "value").collect()
    return [sorted({r["value"] for r in found if r["column"] == c}) for c in cols]


def sql_double(x: float) -> str:
    """A Spark SQL double literal that round-trips ``x`` exactly."""
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{float(x)!r}D"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _vote_sql(s: Stump, feature_sql: str, threshold_sql: str) -> str:
    if math.isinf(s.threshold):
        return str(s.right)
    return f"(CASE WHEN {feature_sql} < {threshold_sql} THEN {s.left} ELSE {s.right} END)"


def score_sql(stumps: list[Stump], cols: list[str]) -> str:
    """Σ α · (+1 for class 1, −1 for class 0) as a SQL expression."""
    terms = []
    for s in stumps:
        x = f"CAST({_quote(cols[s.feature])} AS DOUBLE)"
        terms.append(f"{sql_double(s.alpha)} * (2 * {_vote_sql(s, x, sql_double(s.threshold))} - 1)")
    return "(" + (" + ".join(terms) if terms else "0.0D") + ")"


def score_expression(stumps: list[Stump], cols: list[str]) -> Column:
    """Σ α · (+1 for class 1, −1 for class 0) over the stumps."""
    return F.expr(score_sql(stumps, cols))


def _best_stump(w1: np.ndarray, w: np.ndarray, thresholds: list[list[float]]):
    """Lowest weighted Gini over all (feature, bin boundary) splits.

    ``w1[f, b]`` and ``w[f, b]`` hold class-1 and total weights per bin.
    Returns (feature, boundary j, left label, right label, error); j = 0
    means no valid split (a constant stump).
    """
    total = w[0].sum()
    total1 = w1[0].sum()
    best = None
    for f, thr in enumerate(thresholds):
        m = len(thr)
        if m == 0:
            continue
        l_all = np.cumsum(w[f])[:m]
        l_one = np.cumsum(w1[f])[:m]
        r_all, r_one = total - l_all, total1 - l_one
        valid = (l_all > 0) & (r_all > 0)
        if not valid.any():
            continue
        with np.errstate(divide="ignore", invalid="ignore"):
            l_zero, r_zero = l_all - l_one, r_all - r_one
            gini = (l_all - (l_one ** 2 + l_zero ** 2) / l_all) + \
                   (r_all - (r_one ** 2 + r_zero ** 2) / r_all)
        gini = np.where(valid, np.round(gini / total, 12), np.inf)
        j = int(np.argmin(gini))
        if best is None or gini[j] < best[0]:
            best = (gini[j], f, j + 1, l_one[j], l_all[j] - l_one[j], r_one[j], r_all[j] - r_one[j])
    if best is None:
        label = 1 if total1 > total - total1 else 0
        err = (total - total1 if label == 1 else total1) / total
        return 0, 0, label, label, err
    _, f, j, l1, l0, r1, r0 = best
    left = 1 if l1 > l0 else 0
    right = 1 if r1 > r0 else 0
    err = (min(l1, l0) + min(r1, r0)) / total
    return f, j, left, right, err


def _cell_type(n_cells: int) -> type:
    return np.uint16 if n_cells <= 1 << 16 else np.uint32


def _blocks(thresholds: list[list[float]], n_models: int, width: int) -> Callable[[Batches], Batches]:
    """Turn rows into blocks that the same models train on: for each feature, the rows'
    cells (twice the bin plus the label), and which models these are."""
    kind, full = _cell_type(2 * width), BLOCK_ROWS

    def as_block(cells: np.ndarray, models: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([cells.tobytes()], pa.binary()), pa.array([models], pa.binary())],
                                          ["cells", "models"])

    def blocks(batches: Batches) -> Batches:
        waiting: dict[bytes, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            label = batch.column(0).to_numpy() == 1
            members = np.array([batch.column(1 + m).to_numpy(zero_copy_only=False) for m in range(n_models)], np.bool_)
            cells = np.empty((len(thresholds), batch.num_rows), kind)
            for f, (cuts, x) in enumerate(zip(thresholds, batch.columns[1 + n_models:])):
                place = np.searchsorted(cuts, x.to_numpy(zero_copy_only=False), side="right")
                place[x.is_null().to_numpy(zero_copy_only=False)] = width - 1
                cells[f] = 2 * place + label
            packed = np.ascontiguousarray(np.packbits(members, axis=0).T)
            _, first, group = np.unique(packed.view(f"S{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
            for g, row in enumerate(first):
                models, found = members[:, row].tobytes(), cells[:, group == g]
                if models in waiting:
                    found = np.hstack([waiting.pop(models), found])
                if found.shape[1] < full:
                    waiting[models] = found
                else:
                    yield as_block(found, models)
        for models, found in waiting.items():
            yield as_block(found, models)
    return blocks


def _weigher(log_weights: np.ndarray, active: set[int]) -> Callable[[Iterator[tuple]], Iterator[np.ndarray]]:
    """Sum the row weights of each active model per feature and cell.

    ``log_weights`` has for each model what each feature's cell adds to the
    logarithm of a row's weight.
    """
    _, n_feat, n_cells = log_weights.shape
    kind = _cell_type(n_cells)

    def weigh(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        sums = np.zeros(log_weights.shape)
        for cells, models in blocks:
            cells = np.frombuffer(cells, kind).reshape(n_feat, -1).astype(np.intp)
            logs, part = np.empty((2, cells.shape[1]))
            for m in active.intersection(np.flatnonzero(np.frombuffer(models, np.bool_))):
                # All cells exist; "clip" only saves numpy a copy.
                np.take(log_weights[m, 0], cells[0], out=logs, mode="clip")
                for f in range(1, n_feat):
                    logs += np.take(log_weights[m, f], cells[f], out=part, mode="clip")
                weights = np.exp(logs, out=logs)
                for f in range(n_feat):
                    sums[m, f] += np.bincount(cells[f], weights, n_cells)
        yield sums
    return weigh


def fit_stump_ensembles(df: DataFrame, cols: list[str], label: str, members: list[Column],
                        rates: list[float], rounds: int, max_bins: int = 256) -> list[list[Stump]]:
    """Train one boosted-stump model per (membership, rate) pair in shared passes.

    ``members[m]`` selects the rows model ``m`` trains on. A round sums the
    weights per (feature, bin, label) for every model at once; the new stumps
    then change the tables that the next round's weights are looked up in, so
    the rows are cached once and never rewritten. Returns the stumps of every
    model, in round order.
    """
    n_models, n_feat = len(members), len(cols)
    thresholds = candidate_thresholds(df, cols, max_bins)
    # Bins per feature; the last one has the rows whose value is missing.
    width = max(map(len, thresholds), default=0) + 2
    flags = [F.coalesce(m, F.lit(False)).alias(f"_m{i}") for i, m in enumerate(members)]
    blocks = (df.select(F.col(label).cast("int").alias("_y"), *flags,
                        *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
              .where("_y is not null")
              .mapInArrow(_blocks(thresholds, n_models, width), "cells binary, models binary")
              .repartition(df.sparkSession.sparkContext.defaultParallelism)
              # An RDD, so that no round has to plan a query over all that made the blocks.
              .rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK))
    stumps: list[list[Stump]] = [[] for _ in range(n_models)]
    sizes: list[float | None] = [None] * n_models
    active = set(range(n_models))
    log_weights = np.zeros((n_models, n_feat, 2 * width))
    try:
        for _ in range(rounds):
            if not active:
                break
            # One short table per partition, of which there are as many as cores.
            weights = sum(blocks.mapPartitions(_weigher(log_weights, active)).collect())
            # Weights by model, feature, bin and label, without missing values.
            weights = weights.reshape(n_models, n_feat, width, 2)[:, :, :-1]
            for m in sorted(active):
                w1, w = weights[m, :, :, 1], weights[m].sum(axis=2)
                total = w[0].sum()
                if sizes[m] is None:
                    sizes[m] = total
                if total <= 0:
                    active.discard(m)
                    continue
                f, j, left, right, err = _best_stump(w1, w, thresholds)
                thr = thresholds[f][j - 1] if j > 0 else -math.inf
                if err <= 0:
                    stumps[m].append(Stump(f, thr, left, right, 1.0, j))
                    active.discard(m)
                    continue
                if err >= 0.5:
                    active.discard(m)
                    continue
                alpha = rates[m] * math.log((1 - err) / err)
                stumps[m].append(Stump(f, thr, left, right, alpha, j))
                votes = np.where(np.arange(width) < j, left, right)
                log_weights[m, f] += alpha * (votes[:, None] != [0, 1]).ravel()
                # Renormalize so the members' weights keep summing to their count.
                log_weights[m, 0] -= math.log(total * ((1 - err) + err * math.exp(alpha)) / sizes[m])
    finally:
        blocks.unpersist()
    return stumps


class _StumpParams(ClassifierParams):
    numRounds = Param(Params._dummy(), "numRounds", "boosting rounds",
                      typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "shrinkage of each stump's weight",
                         typeConverter=TypeConverters.toFloat)
    maxBins = Param(Params._dummy(), "maxBins", "candidate thresholds per feature + 1",
                    typeConverter=TypeConverters.toInt)


class BoostedStumps(Estimator, _StumpParams, DefaultParamsReadable, DefaultParamsWritable):
    """Discrete AdaBoost over weighted-Gini stumps."""

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, numRounds=50, learningRate=1.0, maxBins=256):
        super().__init__()
        self._set_defaults()
        self._setDefault(numRounds=50, learningRate=1.0, maxBins=256)
        self._apply(self._input_kwargs)

    def _fit(self, df: DataFrame) -> "BoostedStumpsModel":
        cols = self.getFeatureCols()
        stumps = fit_stump_ensembles(df, cols, self.getOrDefault(self.labelCol), [F.lit(True)],
                                     [self.getOrDefault(self.learningRate)],
                                     self.getOrDefault(self.numRounds),
                                     self.getOrDefault(self.maxBins))[0]
        return BoostedStumpsModel.from_stumps(stumps, self)


class BoostedStumpsModel(Model, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    stumpFeatures = Param(Params._dummy(), "stumpFeatures", "feature index per stump",
                          typeConverter=TypeConverters.toListInt)
    stumpThresholds = Param(Params._dummy(), "stumpThresholds", "threshold per stump",
                            typeConverter=TypeConverters.toListFloat)
    stumpLeft = Param(Params._dummy(), "stumpLeft", "class below the threshold",
                      typeConverter=TypeConverters.toListInt)
    stumpRight = Param(Params._dummy(), "stumpRight", "class at or above the threshold",
                       typeConverter=TypeConverters.toListInt)
    stumpAlphas = Param(Params._dummy(), "stumpAlphas", "vote weight per stump",
                        typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, scoreCol=None,
                 seed=None, stumpFeatures=None, stumpThresholds=None, stumpLeft=None,
                 stumpRight=None, stumpAlphas=None):
        super().__init__()
        self._set_defaults()
        self._apply(self._input_kwargs)

    @classmethod
    def from_stumps(cls, stumps: list[Stump], params: ClassifierParams) -> "BoostedStumpsModel":
        model = cls(stumpFeatures=[s.feature for s in stumps],
                    stumpThresholds=[s.threshold for s in stumps],
                    stumpLeft=[s.left for s in stumps], stumpRight=[s.right for s in stumps],
                    stumpAlphas=[s.alpha for s in stumps])
        return params._copy_common(model)

    def stumps(self) -> list[Stump]:
        g = self.getOrDefault
        return [Stump(f, t, lft, rgt, a) for f, t, lft, rgt, a in zip(
            g(self.stumpFeatures), g(self.stumpThresholds), g(self.stumpLeft),
            g(self.stumpRight), g(self.stumpAlphas))]

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_prediction(df, score_expression(self.stumps(), self.getFeatureCols()), 0.0, self)


def _steps(models: list[list[Stump]], n_feat: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The scores of several models as step functions of each feature.

    A feature has its cuts in order and, for each model, the summed votes
    between them. A row's score is the sum over the features.
    """
    steps = []
    for f in range(n_feat):
        cuts = np.unique([s.threshold for stumps in models for s in stumps if s.feature == f])
        votes = np.zeros((len(cuts) + 1, len(models)))
        for m, stumps in enumerate(models):
            for s in (s for s in stumps if s.feature == f):
                below = np.arange(len(votes)) <= np.searchsorted(cuts, s.threshold)
                votes[:, m] += s.alpha * (2 * np.where(below, s.left, s.right) - 1)
        steps.append((cuts, votes))
    return steps


def _tally(steps_of: dict) -> Callable[[Batches], Batches]:
    """Count right and wrong predictions of the models that belong to each row's fold."""
    def tally(batches: Batches) -> Batches:
        for batch in batches:
            fold, y, *features = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for k, steps in steps_of.items():
                rows = fold == k
                found = sum(votes[np.searchsorted(cuts, x[rows], side="right")]
                            for x, (cuts, votes) in zip(features, steps)) > 0
                one, zero = (y[rows] == 1)[:, None], (y[rows] == 0)[:, None]
                counts = [(one & found).sum(axis=0), (zero & found).sum(axis=0), (one & ~found).sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * found.shape[1], batch.schema.field(0).type), pa.array(range(found.shape[1]), pa.int32()),
                     *(pa.array(c, pa.int64()) for c in counts)], ["fold", "point", "tp", "fp", "fn"])
    return tally


def cv_f1(df: DataFrame, cols: list[str], label: str, fold_col: str, folds: list,
          fold_stumps: dict, rounds_grid: list[int], rate_grid: list[float]) -> list[dict]:
    """Held-out F1 of class 1 for every (rounds, rate) point, from stumps
    trained without each fold; ``fold_stumps[(fold, rate)]`` holds them.

    One pass scores all points: each row is scored only by the models
    that did not see it, and the rounds values are prefixes of one run.
    """
    points = [(p, rate) for p in rounds_grid for rate in rate_grid]
    steps_of = {k: _steps([fold_stumps[(k, rate)][:p] for p, rate in points], len(cols)) for k in folds}
    counts = {(r["fold"], r["point"]): r for r in (
        df.select(fold_col, label, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
        .mapInArrow(_tally(steps_of), f"fold {dict(df.dtypes)[fold_col]}, point int, tp long, fp long, fn long")
        .groupBy("fold", "point").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")]).collect())}
    results = []
    for i, (p, rate) in enumerate(points):
        f1s = []
        for k in folds:
            r = counts[(k, i)]
            den = 2 * r["tp"] + r["fp"] + r["fn"]
            f1s.append(2 * r["tp"] / den if den else 0.0)
        results.append({"rounds": p, "rate": rate, "fold_f1": f1s,
                        "mean_f1": float(np.mean(f1s)), "std_f1": float(np.std(f1s))})
    return results


def tune_boosted_stumps(df: DataFrame, cols: list[str], label: str, fold_col: str,
                        rounds_grid: list[int], rate_grid: list[float], max_bins: int = 256,
                        refit: bool = True):
    """Grid search of boosted stumps by cross-validated F1 of class 1.

    Every fold × rate model and, with ``refit``, one model per rate on all
    rows train in the same passes for max(rounds_grid) rounds; the rounds
    values are prefixes. Returns (results in grid order with rounds major,
    index of the best point (ties: first), the refitted best stumps or None).
    """
    folds = sorted(r[fold_col] for r in df.select(fold_col).distinct().collect())
    pairs = [(k, rate) for k in folds for rate in rate_grid]
    members = [F.col(fold_col) != F.lit(k) for k, _ in pairs]
    rates = [r for _, r in pairs]
    if refit:
        members += [F.lit(True) for _ in rate_grid]
        rates += list(rate_grid)
    trained = fit_stump_ensembles(df, cols, label, members, rates, max(rounds_grid), max_bins)
    fold_stumps = {pair: trained[i] for i, pair in enumerate(pairs)}
    results = cv_f1(df, cols, label, fold_col, folds, fold_stumps, rounds_grid, rate_grid)
    best = max(range(len(results)), key=lambda i: (round(results[i]["mean_f1"], 12), -i))
    refitted = None
    if refit:
        full = trained[len(pairs) + rate_grid.index(results[best]["rate"])]
        refitted = full[:results[best]["rounds"]]
    return results, best, refitted
