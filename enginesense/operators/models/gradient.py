"""Gradient-boosted trees on log loss, grown leaf by leaf.

Each feature is cut into at most ``max_bins`` bins, and a node is known by its
sums of gradients, curvatures and rows per feature and bin. The next node to
split is always the one whose best split gains most, until the tree has
``leaves`` leaves (Friedman, 2001; Ke et al., 2017). Only the smaller child of a
split is measured: the other's sums are what is left of the parent's.

Gradients are whole multiples of 2^-20, so their sums are exact and a model
doesn't depend on the order or the partitions of the rows.

Training sets of up to ``task_rows`` rows are trained in one task per setting,
so a search fits its settings side by side. Larger sets stay spread out: Spark
aggregates the sums, several nodes at a time. Nodes opened ahead of their turn
are used only if their turn comes, so both ways grow the same trees.

A model has at most ``trees`` x ``leaves`` leaves however large the data is, so
it is kept on the driver and sent to the tasks that score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginesense.operators.models.boosting import candidate_thresholds
from enginesense.session import checkpoint_dir

TASK_ROWS = 200_000
UNIT = float(1 << 20)
LEAST_CURVATURE = 1e-3
CHECKPOINT_EVERY = 10
_TREE = ("feature", "threshold", "below", "value")

# A node's number: the root is 1, and the children of i are 2i and 2i + 1.
Sums = np.ndarray
Tree = dict[str, np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """How to boost; a leaf keeps at least ``min_leaf`` rows."""
    trees: int = 100
    rate: float = 0.1
    leaves: int = 31
    max_depth: int | None = None
    min_leaf: int = 20


@dataclass(frozen=True)
class Split:
    """Rows whose bin is at most ``bin`` go to the lower child."""
    gain: float
    feature: int
    bin: int
    low_rows: float
    high_rows: float


def best_split(sums: Sums, how: Boosting) -> Split | None:
    """The split that gains most, from sums of shape (3, features, bins); ties go to the first."""
    total = sums[:, 0].sum(axis=1)[:, None, None]
    low = np.cumsum(sums, axis=2)[:, :, :-1]
    high = total - low
    least = LEAST_CURVATURE * UNIT
    fits = (np.minimum(low[2], high[2]) >= how.min_leaf) & (np.minimum(low[1], high[1]) >= least)
    if not fits.any():
        return None
    gain = low[0] ** 2 / np.maximum(low[1], 1) + high[0] ** 2 / np.maximum(high[1], 1)
    gain = np.where(fits, gain - total[0] ** 2 / total[1], 0.0)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    # Splits that gain nothing but a rounding error don't count.
    return Split(float(gain[f, b]), int(f), int(b), float(low[2, f, b]), float(high[2, f, b])) if gain[f, b] > 1e-6 * UNIT else None


def grow_tree(measure: Callable[[dict[int, Split], list[int]], dict[int, Sums]], how: Boosting,
              ahead: int) -> tuple[dict[int, Split], dict[int, float]]:
    """Grow a tree best-first; returns its splits and the value of each leaf.

    ``measure`` returns the sums of the numbered nodes, given the splits above
    them. Up to ``ahead`` nodes are opened per call.
    """
    sums = measure({}, [1])
    split = {1: best_split(sums[1], how) if how.max_depth is None or how.max_depth > 0 else None}
    opened: dict[int, Split] = {}
    while True:
        kept, closed, leaves = {}, [], 1
        waiting = [(-split[1].gain, 1)] if split[1] else []
        while waiting and leaves < how.leaves:
            _, node = heapq.heappop(waiting)
            kept[node], leaves = split[node], leaves + 1
            if node not in opened:
                closed.append(node)
                continue
            for child in (2 * node, 2 * node + 1):
                if split[child]:
                    heapq.heappush(waiting, (-split[child].gain, child))
        if not closed:
            break
        closed = closed[:ahead]
        opened |= {node: split[node] for node in closed}
        found = measure(opened, [2 * i + (split[i].high_rows < split[i].low_rows) for i in closed])
        for child, these in found.items():
            sums[child], sums[child ^ 1] = these, sums[child >> 1] - these
            for node in (child, child ^ 1):
                deeper = how.max_depth is None or node.bit_length() - 1 < how.max_depth
                split[node] = best_split(sums[node], how) if deeper else None
    ends = [c for i in kept for c in (2 * i, 2 * i + 1) if c not in kept] or [1]
    totals = {i: sums[i][:, 0].sum(axis=1) for i in ends}
    return kept, {i: float(-how.rate * g / h) if h else 0.0 for i, (g, h, _) in totals.items()}


def _as_arrays(kept: dict[int, Split], values: dict[int, float], cuts: list[list[float]]) -> Tree:
    """The tree as arrays: ``below`` has the place of a node's lower child, -1 for leaves."""
    order = sorted([*kept, *values])
    # Siblings are neighbours, since their numbers are.
    place = {node: i for i, node in enumerate(order)}
    splits = [kept.get(node) for node in order]
    return {"feature": np.array([s.feature if s else 0 for s in splits], np.int32),
            "threshold": np.array([[*cuts[s.feature], math.inf][s.bin] if s else 0.0 for s in splits]),
            "below": np.array([place[2 * node] if node in kept else -1 for node in order], np.int32),
            "value": np.array([values.get(node, 0.0) for node in order])}


def boost(bins: np.ndarray, y: np.ndarray, cuts: list[list[float]], start: float, how: Boosting) -> list[Tree]:
    """Train on rows that are all here; ``bins`` has a row per reading and a column per feature."""
    n, d = bins.shape
    width = max(map(len, cuts)) + 2
    codes = bins + width * np.arange(d)
    raw, trees = np.full(n, start), []
    for _ in range(how.trees):
        p = 1 / (1 + np.exp(-raw))
        weights = np.stack([np.rint((p - y) * UNIT), np.rint(p * (1 - p) * UNIT), np.ones(n)])
        members = {1: np.arange(n)}

        def measure(splits: dict[int, Split], nodes: list[int]) -> dict[int, Sums]:
            for node in nodes:
                if node > 1:
                    rows, s = members[node >> 1], splits[node >> 1]
                    low = bins[rows, s.feature] <= s.bin
                    members[node & ~1], members[node | 1] = rows[low], rows[~low]
            return {node: np.stack([np.bincount(codes[members[node]].ravel(), np.repeat(w[members[node]], d), d * width)
                                    for w in weights]).reshape(3, d, width) for node in nodes}

        kept, values = grow_tree(measure, how, ahead=1)
        for leaf, value in values.items():
            raw[members[leaf]] += value
        trees.append(_as_arrays(kept, values, cuts))
    return trees


def _place(splits: dict[int, Split], ends: dict[int, float], node: int = 1) -> Column:
    """For each row, what ``ends`` has for the node where it comes to rest."""
    if node in ends or node not in splits:
        return F.lit(ends.get(node))
    s = splits[node]
    return F.when(F.col(f"b{s.feature}") <= s.bin, _place(splits, ends, 2 * node)).otherwise(
        _place(splits, ends, 2 * node + 1))


def _boost_spread(binned: DataFrame, cuts: list[list[float]], start: float, how: Boosting) -> list[Tree]:
    """Train on rows that stay in Spark, with one aggregate for each set of nodes opened together."""
    checkpoint_dir(binned.sparkSession)
    d, width, trees = len(cuts), max(map(len, cuts)) + 2, []
    p = 1 / (1 + F.exp(-F.col("raw")))
    gradients = {"g": F.rint((p - F.col("y")) * UNIT), "h": F.rint(p * (1 - p) * UNIT)}
    table = binned.withColumn("raw", F.lit(start)).withColumns(gradients).persist()
    by_feature = f"stack({d}, {', '.join(f'{i}, b{i}' for i in range(d))}) as (f, b)"
    for done in range(1, how.trees + 1):
        def measure(splits: dict[int, Split], nodes: list[int]) -> dict[int, Sums]:
            found = {node: np.zeros((3, d, width)) for node in nodes}
            at = _place(splits, {node: i for i, node in enumerate(nodes)}).cast("int")
            for r in (table.withColumn("at", at).where("at is not null").selectExpr("at", "g", "h", by_feature)
                      .groupBy("at", "f", "b").agg(F.sum("g"), F.sum("h"), F.count("*")).collect()):
                found[nodes[r[0]]][:, r[1], r[2]] = r[3:]
            return found

        kept, values = grow_tree(measure, how, ahead=how.leaves)
        trees.append(_as_arrays(kept, values, cuts))
        before = table
        table = table.withColumn("raw", F.col("raw") + _place(kept, values)).withColumns(gradients)
        table = table.checkpoint() if done % CHECKPOINT_EVERY == 0 else table.persist()
        table.count()
        before.unpersist()
    table.unpersist()
    return trees


@dataclass
class Boosted:
    """A trained model: where its scores start, and its trees."""
    start: float
    trees: list[Tree]


def fit_boosted(rows: DataFrame, cols: list[str], label: str, settings: list[Boosting], *, max_bins: int = 256,
                task_rows: int = TASK_ROWS) -> list[Boosted]:
    """Train one model per setting on the same rows. NULL, NaN and infinity count as one value above all others."""
    cuts = [c or [0.0] for c in candidate_thresholds(rows, cols, max_bins)]
    known = lambda c: F.when(F.col(c).cast("double") < math.inf, F.col(c).cast("double")).otherwise(math.nan)
    data = rows.select(F.col(label).cast("double").alias("y"), *[known(c).alias(f"x{i}") for i, c in enumerate(cols)])
    codes = [f"b{i}" for i in range(len(cols))]
    binned = Bucketizer(splitsArray=[[-math.inf, *c, math.inf] for c in cuts], inputCols=[f"x{i}" for i in range(len(cols))],
                        outputCols=codes, handleInvalid="keep").transform(data).select(
        "y", *[F.col(c).cast("int").alias(c) for c in codes])
    n, ones = binned.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    share = min(max(ones / max(n, 1), 1e-12), 1 - 1e-12)
    start = math.log(share / (1 - share))
    if n == 0:
        return [Boosted(0.0, []) for _ in settings]
    if n > task_rows:
        return [Boosted(start, _boost_spread(binned, cuts, start, how)) for how in settings]

    def train(group: pd.DataFrame) -> pd.DataFrame:
        at = int(group["setting"].iloc[0])
        trees = boost(group[codes].to_numpy(), group["y"].to_numpy(), cuts, start, settings[at])
        return pd.DataFrame([{"setting": at, "tree": i, **t} for i, t in enumerate(trees)])

    each = binned.withColumn("setting", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))))
    found = each.repartition(4 * len(settings), "setting").groupBy("setting").applyInPandas(
        train, "setting int, tree int, feature array<int>, threshold array<double>, below array<int>, value array<double>")
    models = [Boosted(start, []) for _ in settings]
    for r in sorted(found.collect(), key=lambda r: (r["setting"], r["tree"])):
        models[r["setting"]].trees.append({p: np.array(r[p]) for p in _TREE})
    return models


def staged_scores(x: np.ndarray, model: Boosted, sizes: list[int]) -> np.ndarray:
    """Probability of class 1 after each of the numbers of trees, one row per reading."""
    raw, every, stages = np.full(len(x), model.start), np.arange(len(x)), {0: np.full(len(x), model.start)}
    for done, tree in enumerate(model.trees, 1):
        at = np.zeros(len(x), np.int64)
        while (inner := tree["below"][at] >= 0).any():
            high = ~(x[every, tree["feature"][at]] < tree["threshold"][at])
            at = np.where(inner, tree["below"][at] + high, at)
        raw = raw + tree["value"][at]
        if done in sizes:
            stages[done] = raw
    return 1 / (1 + np.exp(-np.column_stack([stages.get(size, raw) for size in sizes])))


def staged_column(models: list[Boosted], cols: list[str], sizes: list[int]) -> Column:
    """An array with the score of every model at every size, sizes within models."""
    @F.pandas_udf("array<double>")
    def score(*features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(float) for f in features])
        return pd.Series(list(np.hstack([staged_scores(x, m, sizes) for m in models])))
    return score(*[F.col(c).cast("double") for c in cols])


class GradientBoosting(Estimator):
    """Fits one boosted model, which adds ``score``, the probability of class 1, and ``prediction``."""

    def __init__(self, cols: list[str], label: str, how: Boosting = Boosting(), max_bins: int = 256,
                 task_rows: int = TASK_ROWS):
        super().__init__()
        self.cols, self.label, self.how, self.max_bins, self.task_rows = list(cols), label, how, max_bins, task_rows

    def _fit(self, df: DataFrame) -> "GradientBoostingModel":
        return GradientBoostingModel(fit_boosted(df, self.cols, self.label, [self.how], max_bins=self.max_bins,
                                                 task_rows=self.task_rows)[0], self.cols)


class GradientBoostingModel(Model):
    def __init__(self, model: Boosted, cols: list[str]):
        super().__init__()
        self.model, self.cols = model, cols

    def _transform(self, df: DataFrame) -> DataFrame:
        score = F.get(staged_column([self.model], self.cols, [len(self.model.trees)]), F.lit(0))
        return df.withColumn("score", score).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
