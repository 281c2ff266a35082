"""k-nearest-neighbour classification without comparing all pairs.

Space is cut into regions that hold about equally many training points, by cuts
found on a sample. Training points and queries meet in tasks by region. A query
is first searched in its own region. The distance of its k-th neighbour there
tells which other regions can hold a nearer one, and only these are searched
too, so the result is exact. Inside a task the region is cut further in the
same way, and a query is compared with the small cells that it can reach.

Each row moves once to its region, and a query once more for every other region
that it reaches, so what is shuffled grows in proportion to the rows. The sample
has ``SAMPLE_PER_REGION`` points a region. It only decides how even the regions
are, never which neighbours are found.

Ties: equal distances are ordered by the training key, smaller first. So of equal
training points only the k smallest keys can count, and most others are dropped
before they move: a point repeated a million times does not fill a region.

Approximate search passes over regions that lie beyond half the distance of the
k-th neighbour found, which seldom hold a nearer one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.operators.models import catalog
from enginesense.operators.models.base import ClassifierParams

SAMPLE_PER_REGION = 200
# Regions that a table is cut into for the sake of many cores, if it has rows enough.
LEAST_REGIONS = 32
CELL_POINTS = 256
# Queries that are compared with a cell at once.
SLICE_QUERIES = 4096
_NEAR = "array<struct<dist: double, id: long, label: int>>"


@dataclass(frozen=True)
class Cells:
    """Space cut in two again and again. A part that is cut has the ``axis``, the
    ``cut`` and the place of its lower half in ``below``, the upper one comes next;
    cells have -1. ``low`` and ``high`` are the edges of each part."""
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def find(self, x: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at, every = np.zeros(len(x), np.int64), np.arange(len(x))
        while (inner := self.below[at] >= 0).any():
            at = np.where(inner, self.below[at] + (x[every, self.axis[at]] > self.cut[at]), at)
        return at

    def reached(self, x: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell that lies within the radius of some points, with these points' places."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            part, rows = waiting.pop()
            gap = np.maximum(np.maximum(self.low[part] - x[rows], x[rows] - self.high[part]), 0)
            rows = rows[np.sqrt((gap * gap).sum(axis=1)) <= radius[rows] * (1 + 1e-9)]
            if len(rows) and self.below[part] >= 0:
                waiting += [(self.below[part], rows), (self.below[part] + 1, rows)]
            elif len(rows):
                yield part, rows


def cut_space(x: np.ndarray, size: int) -> tuple[Cells, dict[int, np.ndarray]]:
    """Cut at medians until cells hold at most ``size`` points, or equal ones; returns each cell's points too."""
    edge = np.full(x.shape[1], math.inf)
    parts, members, waiting = [], {}, [(np.arange(len(x)), -edge, edge)]
    for at, (rows, low, high) in enumerate(waiting):
        spread = np.ptp(x[rows], axis=0) if len(rows) > size else np.zeros(1)
        axis = int(np.argmax(spread))
        if not spread[axis] > 0:
            parts.append((-1, 0.0, -1, low, high))
            members[at] = rows
            continue
        values = x[rows, axis]
        cut = np.median(values)
        if cut >= values.max():
            cut = values[values < values.max()].max()
        parts.append((axis, cut, len(waiting), low, high))
        here = np.arange(x.shape[1]) == axis
        waiting += [(rows[values <= cut], low, np.where(here, cut, high)), (rows[values > cut], np.where(here, cut, low), high)]
    return Cells(*map(np.array, zip(*parts))), members


def nearest(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k points nearest to each query, within its radius.

    Returns the queries' places in rising order, the points' places and the
    distances, nearest first.
    """
    cells, members = cut_space(x, CELL_POINTS)
    middle = x.mean(axis=0)
    p, q = x - middle, queries - middle
    pp, qq = (p * p).sum(axis=1), (q * q).sum(axis=1)
    # More than the rounding error of squared distances that are worked out as products.
    error = 1e-13 * (pp.max() + qq)

    def squared(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        return qq[rows, None] + pp[points] - 2 * (q[rows] @ p[points].T)

    # The k-th neighbour within the query's own cell is no nearer than the one sought.
    home = cells.find(queries)
    order = np.argsort(home, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        points = members[home[rows[0]]]
        for part in np.split(rows, range(SLICE_QUERIES, len(rows), SLICE_QUERIES)) if len(points) >= k else []:
            kth = np.partition(squared(part, points), k - 1, axis=1)[:, k - 1]
            radius[part] = np.minimum(radius[part], np.sqrt(np.maximum(kth, 0) + error[part]))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for cell, rows in cells.reached(queries, radius):
        points = members[cell]
        for part in np.split(rows, range(SLICE_QUERIES, len(rows), SLICE_QUERIES)):
            i, j = np.nonzero(squared(part, points) <= (radius[part] ** 2 + error[part])[:, None])
            i, j = part[i], points[j]
            distance = np.sqrt(sum((queries[i, c] - x[j, c]) ** 2 for c in range(x.shape[1])))
            found.append((i, j, distance))
    i, j, distance = map(np.concatenate, zip(*found))
    order = np.lexsort((ids[j], distance, i))
    i, j, distance = i[order], j[order], distance[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[kept], j[kept], distance[kept]


def _matrix(table: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([table[c].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[c].to_numpy()
                            for c in names])


def _placer(regions: Cells, names: list[str], k: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each row's region. With ``k``, equal points of a batch keep their k smallest ids."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch, names)
                order = np.lexsort((batch["id"].to_numpy(), *x.T))
                new = np.append(True, (x[order][1:] != x[order][:-1]).any(axis=1))
                first = np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
                batch = batch.take(pa.array(order[np.arange(len(x)) - first < k]))
            if batch.num_rows:
                region = pa.array(regions.find(_matrix(batch, names)), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, region], [*batch.schema.names, "region"])
    return place


def _searcher(regions: Cells, names: list[str], k: int, share: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search the queries of a region; a query without ``radius`` is at home there and
    also gets the ``others``, the regions that lie within a share of its k-th distance."""
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        q = _matrix(queries, names)
        radius = queries["radius"].to_numpy().astype(float)
        at_home = np.isnan(radius)
        radius[at_home] = math.inf
        i, j, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if points.num_rows and len(q):
            i, j, distance = nearest(_matrix(points, names), points["id"].to_numpy(), q, radius.copy(), k)
        ends = np.searchsorted(i, np.arange(len(q) + 1))
        near = pa.StructArray.from_arrays([pa.array(distance), points["id"].combine_chunks().take(pa.array(j)),
                                           points["label"].combine_chunks().take(pa.array(j))], ["dist", "id", "label"])
        full = np.diff(ends) == k
        reach = np.where(at_home, math.inf, -1.0)
        reach[full & at_home] = share * distance[ends[1:][full & at_home] - 1]
        pairs = [(rows, np.full(len(rows), region)) for region, rows in regions.reached(q, reach)]
        rows, others = map(np.concatenate, zip(*pairs)) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        away = others != queries["region"].to_numpy()[rows]
        rows, others = rows[away], others[away]
        order = np.argsort(rows, kind="stable")
        starts = np.searchsorted(rows[order], np.arange(len(q) + 1))
        return pa.table({**{c: queries[c] for c in names},
                         "near": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near),
                         "others": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(others[order], pa.int32()))})
    return search


def knn_vote(train: DataFrame, test: DataFrame, cols: list[str], key: str, label: str, k: int = 5,
             exact: bool = True, test_key: str | None = None, max_reach: int = 100_000) -> DataFrame:
    """(test key, prediction, score) for every test row by a k-nearest vote.

    A region holds about ``max_reach`` training rows at most.
    """
    test_key = test_key or key
    names = [f"x{i}" for i in range(len(cols))]
    features = [F.col(c).cast("double").alias(x) for c, x in zip(cols, names)]
    typed = ", ".join(f"{x} double" for x in names)
    rows = train.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), *features).persist()
    asked = test.select(F.col(test_key).alias("_key"), *features).persist()
    held = [rows, asked]
    try:
        n = rows.count()
        wanted = max(-(-n // max_reach), min(LEAST_REGIONS, n // 1000), 1)
        share = min(1.0, wanted * SAMPLE_PER_REGION / max(n, 1))
        drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select(*names).toArrow()
        regions, _ = cut_space(_matrix(drawn, names), max(-(-drawn.num_rows // wanted), 1))
        # Kept by region, so that both searches find the points in place.
        points = (rows.mapInArrow(_placer(regions, names, k), f"id long, label int, {typed}, region int")
                  .repartition(wanted, "region").persist())
        held.append(points)
        points.count()
        rows.unpersist()

        def search(queries: DataFrame) -> DataFrame:
            return (points.groupBy("region").cogroup(queries.repartition(wanted, "region").groupBy("region"))
                    .applyInArrow(_searcher(regions, names, k, 1.0 if exact else 0.5),
                                  f"{typed}, near {_NEAR}, others array<int>"))

        # Equal queries have the same neighbours and are searched once.
        placed = asked.select(*names).distinct().mapInArrow(_placer(regions, names, None), f"{typed}, region int")
        home = search(placed.withColumn("radius", F.lit(None).cast("double"))).persist()
        held.append(home)
        kth = F.when(F.size("near") == k, F.get("near", F.lit(k - 1))["dist"]).otherwise(math.inf)
        away = search(home.select(*names, F.explode("others").alias("region"), kth.alias("radius")))
        near = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
        votes = home.unionByName(away.where(F.size("near") > 0)).groupBy(*names).agg(near.alias("near"))
        ones = F.aggregate("near", F.lit(0), lambda s, r: s + r["label"])
        return (asked.join(votes, names)
                .select(F.col("_key").alias(test_key), (ones / F.size("near")).alias("score"),
                        (ones * 2 > F.size("near")).cast("int").alias("prediction"))
                .checkpoint(eager=True))
    finally:
        for table in held:
            table.unpersist()


class NearestNeighbors(Estimator, ClassifierParams):
    """Majority vote of the k nearest training rows (Euclidean)."""

    def __init__(self, cols: list[str], label: str, key: str, k: int = 5, exact: bool = True):
        super().__init__()
        self._set_defaults()
        self._set(featureCols=cols, labelCol=label)
        self.key, self.k, self.exact = key, k, exact

    def _fit(self, df: DataFrame) -> "NearestNeighborsModel":
        return NearestNeighborsModel(df, self.getFeatureCols(), self.getOrDefault(self.labelCol),
                                     self.key, self.k, self.exact)


class NearestNeighborsModel(Model):
    def __init__(self, train, cols, label, key, k, exact):
        super().__init__()
        self.train, self.cols, self.label, self.key, self.k, self.exact = train, cols, label, key, k, exact

    def _transform(self, df: DataFrame) -> DataFrame:
        votes = knn_vote(self.train, df, self.cols, self.key, self.label, self.k, self.exact)
        return df.join(votes, self.key)


def _knn(cols, label, k=5, key="reading_id", **_):
    return NearestNeighbors(cols, label, key, k, exact=True)


def _approx_knn(cols, label, k=5, key="reading_id", **_):
    return NearestNeighbors(cols, label, key, k, exact=False)


catalog.register("knn", _knn)
catalog.register("approx_knn", _approx_knn)
