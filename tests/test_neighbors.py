"""Nearest-neighbour votes against brute force, with repeated points and ties."""

import numpy as np
import pytest

from enginesense.operators.models.neighbors import cut_space, knn_vote


def brute_force(train_x, train_y, train_id, query, k):
    d = np.sqrt(((train_x - query) ** 2).sum(axis=1))
    order = np.lexsort((train_id, d))[:k]
    ones = train_y[order].sum()
    return ones / k, int(ones * 2 > k)


@pytest.fixture()
def tables(spark):
    rng = np.random.default_rng(5)
    # Coarse grid values force equal distances; a block of identical points
    # stands for a heavily repeated reading.
    x = rng.integers(0, 6, size=(700, 3)).astype(float) / 5.0
    x[:150] = [0.4, 0.4, 0.4]
    # A dense cluster of distinct points, far denser than the rest.
    x[150:350] = 0.7 + rng.random((200, 3)) * 1e-4
    y = (rng.random(700) < 0.3 + 0.4 * x[:, 0]).astype(int)
    ids = rng.permutation(700) + 1000
    test_x = np.vstack([rng.random((60, 3)), [[0.4, 0.4, 0.4]], [[3.0, 3.0, 3.0]],
                        0.7 + rng.random((5, 3)) * 1e-4])
    train = spark.createDataFrame([(int(ids[i]), *map(float, x[i]), int(y[i])) for i in range(700)],
                                  "k long, a double, b double, c double, y int").repartition(4)
    test = spark.createDataFrame([(i, *map(float, test_x[i])) for i in range(len(test_x))],
                                 "k long, a double, b double, c double")
    return train, test, x, y, ids, test_x


def test_exact_vote_matches_brute_force(tables):
    train, test, x, y, ids, test_x = tables
    got = {r["k"]: (r["score"], r["prediction"])
           for r in knn_vote(train, test, ["a", "b", "c"], "k", "y", 5, exact=True).collect()}
    assert len(got) == len(test_x)
    for i, q in enumerate(test_x):
        score, pred = brute_force(x, y, ids, q, 5)
        assert got[i] == (pytest.approx(score), pred), i


def test_dense_queries_refine_and_stay_exact(tables):
    train, test, x, y, ids, test_x = tables
    got = {r["k"]: (r["score"], r["prediction"])
           for r in knn_vote(train, test, ["a", "b", "c"], "k", "y", 5, exact=True,
                             max_reach=40).collect()}
    for i, q in enumerate(test_x):
        score, pred = brute_force(x, y, ids, q, 5)
        assert got[i] == (pytest.approx(score), pred), i


def test_approximate_vote_mostly_agrees(tables):
    train, test, x, y, ids, test_x = tables
    got = {r["k"]: r["prediction"]
           for r in knn_vote(train, test, ["a", "b", "c"], "k", "y", 5, exact=False).collect()}
    agree = sum(got[i] == brute_force(x, y, ids, q, 5)[1] for i, q in enumerate(test_x))
    assert agree >= 0.9 * len(test_x)


def test_a_query_goes_to_few_of_the_regions():
    x = np.random.default_rng(3).random((20_000, 6))
    regions, members = cut_space(x, 400)
    assert sorted(np.concatenate(list(members.values()))) == list(range(len(x)))
    queries = x[:200]
    kth = np.sort(((queries[:, None] - x) ** 2).sum(axis=2), axis=1)[:, 4] ** 0.5
    reached = {(i, cell) for cell, rows in regions.reached(queries, kth) for i in rows}
    near = ((queries[:, None] - x) ** 2).sum(axis=2) <= kth[:, None] ** 2
    home = regions.find(x)
    assert {(i, home[j]) for i, j in zip(*np.nonzero(near))} <= reached
    assert len(reached) < 16 * len(queries)
