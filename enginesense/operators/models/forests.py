"""Forests of classification trees: random forests, single trees and extremely
randomized trees, grown for many training sets at once.

A forest is a table of splits. Each row holds a tree, or the part of one below
a node, as arrays with an entry per node. Scoring sends rows through these
arrays, so a forest is grown once, can be saved, and is never sent whole to the
driver or to a task.

A node's id is a hash of the seed, the tree and the path to the node, and the
node's random draws are hashes of that id. So they depend on nothing else, and
a tree with a smaller depth or a larger least node is the same tree, cut off
earlier. One forest therefore answers for all such limits, and its first trees
for every smaller forest.

Growing starts with whole training sets. One with up to ``task_rows`` rows goes
to a task with a block of trees, which grows them level by level over all nodes
at once. The nodes of larger sets are first split in Spark, one aggregate for
the ranges and one for the candidates per level, until their rows fit a task.

Random forests and single trees (``kind="best"``) try every boundary between
two values of a node's drawn features; nodes above ``task_rows`` rows try
``EVEN_CUTS`` evenly spaced ones. Extremely randomized trees (Geurts, Ernst and
Wehenkel, 2006; ``kind="random"``) try one uniform threshold per drawn feature.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.session import work_dir

TASK_ROWS = 200_000
TREES_PER_TASK = 5
EVEN_CUTS = 63
# Chance that a row is drawn at most 0, 1, 2, ... times with replacement from many.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])).tolist()
_LOW53 = (1 << 53) - 1
_PARTS = ("feature", "threshold", "below", "share", "size")
_SCHEMA = ("model int, tree int, node long, depth int, feature array<int>, threshold array<double>, "
           "below array<int>, share array<double>, size array<double>")


@dataclass(frozen=True)
class Forest:
    """How to grow a forest; ``max_features`` 0 stands for all."""
    kind: str = "best"
    trees: int = 100
    max_features: int = 2
    bootstrap: bool = True
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    seed: int = 42


def hashed(item, seed=np.uint64(42)) -> np.ndarray:
    """Spark's ``xxhash64`` of long integers, continued from an earlier hash."""
    p = [np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                0x27D4EB2F165667C5)]
    turn = lambda h, n: h << np.uint64(n) | h >> np.uint64(64 - n)
    item = np.asarray(item, np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        h = (np.asarray(seed, np.uint64) + p[4] + np.uint64(8)) ^ turn(item * p[1], 31) * p[0]
        h = turn(h, 27) * p[0] + p[3]
        h = (h ^ h >> np.uint64(33)) * p[1]
        h = (h ^ h >> np.uint64(29)) * p[2]
        return h ^ h >> np.uint64(32)


def _unit(node: np.ndarray, item) -> np.ndarray:
    """A number from 0 up to 1 for each node and item."""
    return (hashed(item, hashed(node)) & np.uint64(_LOW53)) / float(1 << 53)


def _unit_column(node: Column, item: Column) -> Column:
    return F.xxhash64(node, item.cast("long")).bitwiseAND(F.lit(_LOW53)).cast("double") / float(1 << 53)


def _child(node: np.ndarray, right: np.ndarray) -> np.ndarray:
    return hashed(-1 - np.asarray(right, np.int64), hashed(node)).view(np.int64)


def _impurity(n, ones):
    """Rows times Gini impurity, half of it; 0 for no rows."""
    return ones * (n - ones) / np.maximum(n, 1e-300)


def _best_cuts(x: np.ndarray, rank: np.ndarray, y: np.ndarray, w: np.ndarray, node: np.ndarray, n: np.ndarray,
               ones: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Impurity and threshold of the best boundary of one feature in each node; ``rank`` has the order of ``x``."""
    order = np.argsort(node * (rank.max() + 1) + rank)
    x, node, w, y = x[order], node[order], w[order], y[order]
    first = np.searchsorted(node, np.arange(len(n)))
    left, left_ones = (np.cumsum(v) for v in (w, w * y))
    left -= np.concatenate([[0], left])[first][node]
    left_ones -= np.concatenate([[0], left_ones])[first][node]
    right, right_ones = n[node] - left, ones[node] - left_ones
    cost = _impurity(left, left_ones) + _impurity(right, right_ones)
    last = np.append((node[1:] != node[:-1]) | (x[1:] == x[:-1]), True)
    cost[last | (left < min_leaf) | (right < min_leaf)] = np.inf
    best = np.minimum.reduceat(cost, first)
    hit = np.flatnonzero(cost == best[node])
    at = np.full(len(n), len(x) - 1)
    at[node[hit][::-1]] = hit[::-1]
    after = x[np.minimum(at + 1, len(x) - 1)]
    middle = (x[at] + after) / 2
    return best, np.where(middle < after, middle, x[at])


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, root: int, depth: int, how: Forest) -> dict[str, np.ndarray]:
    """Grow one tree below a node from its rows; returns its nodes as arrays.

    ``below`` has the place of a node's lower child, the other one comes next;
    leaves have -1. ``share`` is the share of ones among the node's rows.
    """
    nodes = {p: [] for p in _PARTS}
    node, ids, total = np.zeros(len(y), np.int64), np.array([root]), 1
    # One integer then tells node and value, and sorts faster than the two.
    ranks = np.column_stack([np.unique(v, return_inverse=True)[1] for v in x.T]) if how.kind == "best" else None
    while len(ids):
        n, ones = np.bincount(node, w, len(ids)), np.bincount(node, w * y, len(ids))
        order = np.argsort(node, kind="stable")
        first = np.searchsorted(node[order], np.arange(len(ids)))
        low, high = (f.reduceat(x[order], first) for f in (np.minimum, np.maximum))
        going = (ones > 0) & (ones < n) & (n >= max(how.min_split, 2)) & (how.max_depth is None or depth < how.max_depth)
        d = x.shape[1]
        rank = np.where(high > low, _unit(ids[:, None], np.arange(d)), np.inf)
        best = np.full(len(ids), np.inf)
        feature, threshold = np.full(len(ids), -1), np.zeros(len(ids))
        drawn = np.argsort(rank, axis=1, kind="stable")[:, :how.max_features or d]
        for f in drawn.T:
            usable = going & np.isfinite(rank[np.arange(len(ids)), f])
            rows = np.flatnonzero(usable[node])
            if not len(rows):
                continue
            # The nodes in question, counted from 0.
            place = np.cumsum(usable) - 1
            value, here = x[rows, f[node[rows]]], place[node[rows]]
            if how.kind == "random":
                lo, hi = (v[usable, f[usable]] for v in (low, high))
                cut = lo + _unit(ids[usable], f[usable] + d) * (hi - lo)
                left = value <= cut[here]
                nl = np.bincount(here[left], w[rows][left], len(cut))
                ol = np.bincount(here[left], (w * y)[rows][left], len(cut))
                nr = n[usable] - nl
                cost = _impurity(nl, ol) + _impurity(nr, ones[usable] - ol)
                cost[(nl < how.min_leaf) | (nr < how.min_leaf)] = np.inf
            else:
                cost, cut = _best_cuts(value, ranks[rows, f[node[rows]]], y[rows], w[rows], here, n[usable], ones[usable], how.min_leaf)
            better = np.flatnonzero(usable)[cost < best[usable]]
            best[better], feature[better], threshold[better] = cost[place[better]], f[better], cut[place[better]]
        split = feature >= 0
        below = np.where(split, total + 2 * (np.cumsum(split) - 1), -1)
        for part, values in zip(_PARTS, (feature, threshold, below, ones / n, n)):
            nodes[part].append(values)
        rows = split[node]
        right = x[rows, feature[node[rows]]] > threshold[node[rows]]
        node = 2 * (np.cumsum(split) - 1)[node[rows]] + right
        x, y, w = x[rows], y[rows], w[rows]
        ranks = ranks[rows] if how.kind == "best" else None
        ids = np.column_stack([_child(ids[split], np.full(split.sum(), side)) for side in (0, 1)]).ravel()
        total, depth = total + len(ids), depth + 1
    return {p: np.concatenate(v) for p, v in nodes.items()}


def _grower(cols: list[str], how: Forest) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        one = {c: rows[c].iloc[0] for c in ("model", "first", "last", "node", "depth")}
        x, y, key = rows[cols].to_numpy(float), rows["y"].to_numpy(float), rows["key"].to_numpy()
        grown = []
        for tree in range(int(one["first"]), int(one["last"]) + 1):
            root = hashed(tree, hashed(how.seed)).view(np.int64) if pd.isna(one["node"]) else one["node"]
            if how.bootstrap:
                w = np.searchsorted(DRAWN, _unit(key, tree), side="right").astype(float)
            else:
                w = np.ones(len(y))
            some = w > 0
            if some.any():
                parts = grow_tree(x[some], y[some], w[some], int(root), int(one["depth"]), how)
                grown.append({"model": one["model"], "tree": tree, "node": int(root), "depth": one["depth"], **parts})
        return pd.DataFrame(grown, columns=["model", "tree", "node", "depth", *_PARTS])
    return grow


def _cuts_below(value: Column) -> Column:
    """How many of the evenly spaced ``cuts`` between ``from`` and ``to`` are less than the value.

    The spacing gives the number, and the cuts beside it correct its rounding.
    Where rounding moves the cuts themselves, they are counted.
    """
    n = F.size("cuts")
    narrow = F.col("to") - F.col("from") < 1e-12 * F.greatest(F.abs("from"), F.abs("to"))
    near = F.least(F.floor((value - F.col("from")) / (F.col("to") - F.col("from")) * (n + 1)).cast("int"), n)
    less = lambda i: F.coalesce(F.get("cuts", i) < value, F.lit(False)).cast("int")
    first = F.greatest(near - 2, F.lit(0))
    return F.when(narrow, F.size(F.filter("cuts", lambda c: c < value))).otherwise(
        first + sum((less(first + i) for i in range(4)), F.lit(0)))


def _split_large(state: DataFrame, cols: list[str], how: Forest, save: Callable[[DataFrame], DataFrame],
                 task_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes until their rows fit a task; returns the rows with their nodes, and the splits."""
    d, at = len(cols), ["model", "first", "node"]
    weight = sum(((_unit_column(F.col("key"), F.col("first")) >= c).cast("double") for c in DRAWN), F.lit(0.0)) \
        if how.bootstrap else F.lit(1.0)
    state = save(state.withColumn("w", weight).where("w > 0"))
    done, splits = [], []
    while True:
        ranges = state.groupBy(*at).agg(
            F.count("*").alias("rows"), F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("ones"),
            F.first("depth").alias("depth"),
            F.array(*[F.min(c) for c in cols]).alias("low"), F.array(*[F.max(c) for c in cols]).alias("high"))
        nodes = save(ranges.withColumn("large", (F.col("rows") > task_rows) & (F.col("ones") > 0)
                                       & (F.col("ones") < F.col("n"))
                                       & F.lit(how.max_depth is None or F.col("depth") < how.max_depth)))
        large = nodes.where("large")
        varying = F.filter(F.array(*[F.struct(_unit_column(F.col("node"), F.lit(j)).alias("u"), F.lit(j).alias("f"))
                                     for j in range(d)]),
                           lambda v: F.get("high", v["f"]) > F.get("low", v["f"]))
        drawn = F.slice(F.array_sort(varying), 1, how.max_features or d)
        low, high = F.get("low", F.col("f")), F.get("high", F.col("f"))
        cuts = F.array(low + _unit_column(F.col("node"), F.col("f") + d) * (high - low)) if how.kind == "random" else \
            F.transform(F.sequence(F.lit(1), F.lit(EVEN_CUTS)), lambda i: low + (high - low) * i / (EVEN_CUTS + 1))
        tried = (large.select(*at, "n", "ones", "low", "high", F.posexplode(drawn).alias("turn", "v"))
                 .withColumn("f", F.col("v.f"))
                 .select(*at, "n", "ones", "turn", "f", cuts.alias("cuts"), low.alias("from"), high.alias("to")))
        value = F.get(F.array(*cols), F.col("f"))
        place = _cuts_below(value)
        binned = (state.join(tried.select(*at, "turn", "f", "cuts", "from", "to"), at).withColumn("place", place)
                  .groupBy(*at, "turn", "place").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("ones")))
        bins = binned.groupBy(*at, "turn").agg(F.collect_list(F.struct("place", "n", "ones")).alias("bins"))

        def costs(cut: Column, i: Column) -> Column:
            """Impurity of splitting at the i-th cut."""
            side = lambda c: F.aggregate(F.filter("bins", lambda b: b["place"] <= i), F.lit(0.0), lambda s, b: s + b[c])
            nl, ol = side("n"), side("ones")
            nr, right = F.col("n") - nl, F.col("ones") - ol
            cost = F.try_divide(ol * (nl - ol), nl) + F.try_divide(right * (nr - right), nr)
            return F.struct(F.when((nl >= how.min_leaf) & (nr >= how.min_leaf), cost).alias("cost"), F.col("turn"),
                            cut.alias("cut"), F.col("f"))
        best = F.array_min(F.filter(F.transform("cuts", costs), lambda c: c["cost"].isNotNull()))
        chosen = save(tried.join(bins, [*at, "turn"]).select(*at, best.alias("best"))
                      .groupBy(*at).agg(F.min("best").alias("best")).where("best is not null")
                      .select(*at, F.col("best.f").alias("f"), F.col("best.cut").alias("cut")))
        moving = state.join(chosen, at)
        done.append(state.join(chosen, at, "left_anti"))
        if chosen.isEmpty():
            break
        splits.append(nodes.join(chosen, at).select(*at, "depth", "f", "cut", (F.col("ones") / F.col("n")).alias("share"), "n"))
        state = save(moving.withColumn("node", F.xxhash64("node", F.when(value <= F.col("cut"), -1).otherwise(-2).cast("long")))
                     .withColumn("depth", F.col("depth") + 1).drop("f", "cut"))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    return rows.drop("w"), splits


def _partitions(spark: SparkSession, rows: int, task_rows: int) -> int:
    """Enough partitions for all cores, though the rows are few and the work on them is long."""
    return max(4 * spark.sparkContext.defaultParallelism, rows // task_rows)


def grow_forests(rows: DataFrame, cols: list[str], label: str, key: str, how: Forest, *, model: str | None = None,
                 task_rows: int = TASK_ROWS) -> DataFrame:
    """Grow a forest on each set of rows with the same ``model`` number; returns the table of splits.

    ``key`` is a long that tells the rows of a set apart. Features may not be
    NULL. Rows that repeat a key are drawn alike.
    """
    folder, saved = work_dir(rows.sparkSession, "forest"), []

    def save(df: DataFrame) -> DataFrame:
        saved.append(f"{folder}/{len(saved)}")
        df.write.parquet(saved[-1])
        return df.sparkSession.read.schema(df.schema).parquet(saved[-1])

    rows = rows.select((F.col(model) if model else F.lit(0)).cast("int").alias("model"), F.col(key).cast("long").alias("key"),
                       F.col(label).cast("double").alias("y"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    cols = [f"x{i}" for i in range(len(cols))]
    most, total = rows.groupBy("model").count().agg(F.coalesce(F.max("count"), F.lit(0)),
                                                    F.coalesce(F.sum("count"), F.lit(0))).first()
    per_task = TREES_PER_TASK if most <= task_rows else 1
    state = rows.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(how.trees - 1), F.lit(per_task)))).withColumns({
        "last": F.least(F.col("first") + per_task, F.lit(how.trees)) - 1, "depth": F.lit(0), "node": F.lit(None).cast("long")})
    tops = []
    if most > task_rows:
        root = F.xxhash64(F.lit(how.seed).cast("long"), F.col("first").cast("long"))
        state, tops = _split_large(state.withColumn("node", root), cols, how, save, task_rows)
    parts = _partitions(rows.sparkSession, total * -(-how.trees // per_task), task_rows)
    forest = state.repartition(parts, "model", "first", "node").groupBy("model", "first", "node").applyInPandas(_grower(cols, how), _SCHEMA)
    for top in tops:
        # A split made in Spark: its two children are found by their ids.
        forest = forest.unionByName(top.select(
            "model", F.col("first").alias("tree"), "node", "depth", F.array("f").alias("feature"),
            F.array("cut").alias("threshold"), F.array(F.lit(-2)).alias("below"), F.array("share").alias("share"),
            F.array("n").alias("size")))
    return save(forest)


Stop = tuple[int | None, int]


def _walk(x: np.ndarray, tree: dict, stops: list[Stop]) -> tuple[np.ndarray, np.ndarray]:
    """For each stop, the share at the node where each row ends, and the next node's id for rows that go on."""
    feature, threshold, below, share, size = (np.asarray(tree[p]) for p in _PARTS)
    at, depth = np.zeros(len(x), np.int64), int(tree["depth"])
    found = np.full((len(stops), len(x)), np.nan)
    onward = np.zeros(len(x), np.int64)
    if below[0] == -2:
        right = x[:, feature[0]] > threshold[0]
        onward = _child(np.full(len(x), tree["node"]), right)
        for k, (most, least) in enumerate(stops):
            if (most is not None and depth >= most) or size[0] < least:
                found[k] = share[0]
        return found, onward
    rows = np.arange(len(x))
    while len(rows):
        here = at[rows]
        leaf = below[here] < 0
        for k, (most, least) in enumerate(stops):
            ends = leaf | (size[here] < least) if most is None or depth < most else np.ones(len(rows), bool)
            ends &= np.isnan(found[k, rows])
            found[k, rows[ends]] = share[here[ends]]
        rows, here = rows[~leaf], here[~leaf]
        at[rows] = below[here] + (x[rows, feature[here]] > threshold[here])
        depth += 1
    return found, onward


def score_forests(rows: DataFrame, forest: DataFrame, cols: list[str], key: str, *, model: str | None = None,
                  stops: tuple[Stop, ...] = ((None, 2),), sizes: tuple[int, ...] = (1 << 30,),
                  task_rows: int = TASK_ROWS) -> DataFrame:
    """Mean share of ones over the trees, for each row of ``rows`` and the forest of its ``model``.

    Returns ``model``, the key and ``scores``: for each of ``sizes``, the first
    so many trees, and within it for each of ``stops``, a largest depth (or
    None) and a least number of rows to split a node.
    """
    stops, count = list(stops), rows.count()
    chunks = -(-count // task_rows) or 1
    parts = forest.withColumn("block", F.floor(F.col("tree") / TREES_PER_TASK).cast("int"))
    n_blocks = (parts.agg(F.max("block")).first()[0] or 0) + 1
    rows = (rows.select((F.col(model) if model else F.lit(0)).cast("int").alias("model"), F.col(key).cast("long").alias("key"),
                        F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
            .withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    parts = parts.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def score(some: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if some.empty or trees.empty:
            return pd.DataFrame({"model": [], "key": [], "tree_scores": []}, dtype=object)
        x, by_tree = np.stack(some["x"].to_numpy()), []
        for tree, pieces in trees.groupby("tree", sort=True):
            nodes = {p["node"]: p for p in pieces.to_dict("records")}
            root = min(nodes.values(), key=lambda p: p["depth"])["node"]
            found, waiting = np.full((len(stops), len(x)), np.nan), {root: np.arange(len(x))}
            while waiting:
                node, at = waiting.popitem()
                ends, onward = _walk(x[at], nodes[node], stops)
                found[:, at] = np.where(np.isnan(found[:, at]), ends, found[:, at])
                if nodes[node]["below"][0] == -2:
                    waiting |= {i: at[onward == i] for i in np.unique(onward)}
            by_tree.append(np.stack([((tree < n) * found) for n in sizes]).reshape(-1, len(x)))
        return pd.DataFrame({"model": some["model"], "key": some["key"], "tree_scores": list(sum(by_tree).T)})

    n_trees = forest.groupBy("model").agg(F.array(*[F.count_distinct(F.when(F.col("tree") < n, F.col("tree")))
                                                    for n in sizes]).alias("n_trees"))
    groups = _partitions(rows.sparkSession, count * n_blocks, task_rows), "model", "chunk", "block"
    sums = (rows.repartition(*groups).groupBy(*groups[1:]).cogroup(parts.repartition(*groups).groupBy(*groups[1:]))
            .applyInPandas(score, "model int, key long, tree_scores array<double>")
            .groupBy("model", "key").agg(F.array(*[
                F.sum(F.get("tree_scores", F.lit(i))) for i in range(len(sizes) * len(stops))]).alias("sums")))
    return (sums.join(F.broadcast(n_trees), "model")
            .select("model", F.col("key").alias(key), F.transform(
                "sums", lambda s, i: s / F.get("n_trees", F.floor(i / len(stops)).cast("int"))).alias("scores")))


class ForestClassifier(Estimator):
    """Fits one forest; its model adds ``score``, the mean share of ones, and ``prediction``."""

    def __init__(self, cols: list[str], label: str, key: str, how: Forest, task_rows: int = TASK_ROWS):
        super().__init__()
        self.cols, self.label, self.key, self.how, self.task_rows = list(cols), label, key, how, task_rows

    def _fit(self, df: DataFrame) -> "ForestModel":
        forest = grow_forests(df, self.cols, self.label, self.key, self.how, task_rows=self.task_rows)
        return ForestModel(forest, self.cols, self.key, self.how)


class ForestModel(Model):
    def __init__(self, forest: DataFrame, cols: list[str], key: str, how: Forest):
        super().__init__()
        self.forest, self.cols, self.key, self.how = forest, cols, key, how

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = score_forests(df, self.forest, self.cols, self.key).select(
            self.key, F.get("scores", F.lit(0)).alias("score"))
        return df.join(scores.dropDuplicates([self.key]), self.key).withColumn(
            "prediction", (F.col("score") > 0.5).cast("int"))

    def save(self, path: str) -> None:
        """Write the table of splits and what is needed to read it."""
        self.forest.write.parquet(f"{path}/splits")
        stated = json.dumps({"cols": self.cols, "key": self.key, "how": asdict(self.how)})
        self.forest.sparkSession.createDataFrame([(stated,)], "stated string").coalesce(1).write.text(f"{path}/forest")


def load_forest(spark: SparkSession, path: str) -> ForestModel:
    """A forest that ``ForestModel.save`` wrote."""
    stated = json.loads(spark.read.text(f"{path}/forest").first()[0])
    return ForestModel(spark.read.parquet(f"{path}/splits"), stated["cols"], stated["key"], Forest(**stated["how"]))
