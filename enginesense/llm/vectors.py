"""Exact search for the largest inner products, with a KD-tree per shard."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginesense.llm.scratch import Scratch


@dataclass
class Tree:
    """A KD-tree: node ``i`` has the children 2i + 1 and 2i + 2.

    ``low`` and ``high`` are the tight bounding boxes of the nodes' points,
    which are the rows ``start`` to ``end`` of ``points``.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf: int = 256) -> Tree:
        depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / leaf))))
        order, nodes = np.arange(len(ids)), (1 << depth + 1) - 1
        low, high = np.zeros((2, nodes, points.shape[1]))
        start, end = np.zeros((2, nodes), np.int64)
        end[0] = len(ids)
        for i in range(nodes):
            own = order[start[i]:end[i]]
            low[i], high[i] = points[own].min(0), points[own].max(0)
            if 2 * i + 2 < nodes:
                middle = len(own) // 2
                widest = points[own, (high[i] - low[i]).argmax()]
                order[start[i]:end[i]] = own[np.argpartition(widest, middle)]
                start[2 * i + 1], end[2 * i + 1] = start[i], start[i] + middle
                start[2 * i + 2], end[2 * i + 2] = start[i] + middle, end[i]
        return cls(ids[order], points[order], low, high, start, end)

    def search(self, own: int, query: np.ndarray, bounds: list[float], k: int,
               least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best points, ties to smaller ids.

        Nodes are visited from the best bound down, until none can reach the
        kth score so far, or ``least``, the kth score known from elsewhere.
        The point with the id ``own`` takes no part.
        """
        ids, scores = np.empty(0, np.int64), np.empty(0)
        inner = len(bounds) // 2
        agenda = [(-bounds[0], 0)]
        while agenda and -agenda[0][0] >= least:
            _, i = heappop(agenda)
            if i < inner:
                for child in (2 * i + 1, 2 * i + 2):
                    if bounds[child] >= least:
                        heappush(agenda, (-bounds[child], child))
                continue
            rows = slice(self.start[i], self.end[i])
            found = self.points[rows] @ query
            fits = (found >= least) & (self.ids[rows] != own)
            ids = np.concatenate([ids, self.ids[rows][fits]])
            scores = np.concatenate([scores, found[fits]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores[-1])
        return ids, scores


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(len(column), -1)


def _searcher(k: int):
    def search(trees: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        out = []
        for tree in map(pickle.loads, trees["tree"]):
            for ids, queries, least in map(pickle.loads, blocks["queries"]):
                bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
                for own, query, bound, floor in zip(ids, queries, bounds.tolist(), least):
                    found, scores = tree.search(own, query, bound, k, floor)
                    out.append(pd.DataFrame({"query_id": own, "id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})
    return search


def finite(vector: Column | str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & (F.size(vector) > 0), F.lit(False))


def top_inner_products(points: DataFrame, queries: DataFrame, k: int = 20, *, shard_rows: int = 16_384,
                       block_rows: int = 4_096) -> DataFrame:
    """The ``k`` points with the largest inner product with each query, exactly.

    Both tables have ``id`` (long) and ``vector`` (array<double>). Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id, and a point with the query's own id takes no part. With fewer points a
    query gets all of them.

    Points are dealt into shards and queries into blocks of bounded size, and
    a task holds one of each. Every block first searches one shard; the kth
    score found there prunes the search of the others. Vectors that are NULL,
    empty or not finite take no part, and vectors of different lengths don't
    meet. Repeated points count each by itself.
    """
    scratch = Scratch(points.sparkSession, "top-k")
    dealt = lambda df, rows, name: df.where(finite("vector") & F.col("id").isNotNull()).select(
        "id", "vector", F.size("vector").alias("dim"),
        F.pmod(F.xxhash64("id"), F.lit(max(1, -(-df.count() // rows)))).cast("int").alias(name))

    def plant(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = Tree.build(rows["id"].to_numpy(), _matrix(rows["vector"]))
        return pd.DataFrame({"dim": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = (rows["id"].to_numpy(), _matrix(rows["vector"]), rows["least"].to_numpy(float))
        return pd.DataFrame({"dim": [key[0]], "block": [key[1]], "queries": [pickle.dumps(block)]})

    trees = scratch.save(dealt(points, shard_rows, "shard").groupBy("dim", "shard")
                         .applyInPandas(plant, "dim int, shard int, tree binary"))
    asked = scratch.save(dealt(queries, block_rows, "block"))

    # Which shard each block searches first, and which ones later.
    shards = trees.groupBy("dim").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    meetings = scratch.save(
        asked.select("dim", "block").distinct().join(shards, "dim")
        .select("dim", "block", F.posexplode("shards").alias("place", "shard"),
                (F.col("block") % F.size("shards")).alias("home"))
        .select("dim", "block", "shard", (F.col("place") == F.col("home")).alias("first")))

    def searched(blocks: DataFrame, meet: DataFrame) -> DataFrame:
        keys = ["dim", "shard", "block"]
        # The two sides of a cogroup may not share columns of one table.
        meet_again = meet.select(*(F.col(c).alias(c) for c in keys))
        return scratch.save(
            trees.join(meet.select(*keys), ["dim", "shard"]).groupBy(*keys)
            .cogroup(blocks.join(meet_again, ["dim", "block"]).groupBy(*keys))
            .applyInPandas(_searcher(k), "query_id long, id long, score double"))

    packed = lambda df: df.groupBy("dim", "block").applyInPandas(pack, "dim int, block int, queries binary")
    home = searched(packed(asked.withColumn("least", F.lit(float("-inf")))), meetings.where("first"))
    known = (home.groupBy("query_id").agg(F.count("id").alias("n"), F.min("score").alias("kth"))
             .where(F.col("n") >= k).select(F.col("query_id").alias("id"), "kth"))
    later = asked.join(known, "id", "left").withColumn("least", F.coalesce("kth", F.lit(float("-inf"))))
    away = searched(packed(later), meetings.where("not first"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (home.unionByName(away).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
