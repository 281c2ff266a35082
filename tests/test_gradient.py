"""Boosted trees: leaf-wise growth against a plain version, and no dependence on partitions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from enginesense.operators.models.gradient import Boosting, GradientBoosting, fit_boosted, staged_scores

COLS = ["x", "y", "z"]
HOW = Boosting(trees=6, rate=0.3, leaves=7, min_leaf=5)


@pytest.fixture(scope="module")
def points():
    """Made-up readings with few distinct values; the last feature never varies."""
    draw = np.random.default_rng(8)
    x = np.column_stack([draw.integers(0, 12, 400), draw.integers(0, 9, 400), np.ones(400)]).astype(float)
    return x, ((x[:, 0] > 5) ^ (x[:, 1] > 3) ^ (draw.random(400) < 0.15)).astype(int)


@pytest.fixture(scope="module")
def rows(spark, points):
    x, y = points
    data = [(i, *map(float, a), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, x double, y double, z double, label int").persist()


def plain(x, y, how):
    """Scores of boosted trees that look at every row for every possible split."""
    raw = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(how.trees):
        p = 1 / (1 + np.exp(-raw))
        g, h = p - y, p * (1 - p)
        worth = lambda rows: g[rows].sum() ** 2 / h[rows].sum()

        def best(rows, depth):
            found = (1e-6, None, None)
            for f in range(x.shape[1]) if how.max_depth is None or depth < how.max_depth else ():
                for cut in np.unique(x[rows, f])[1:]:
                    low, high = rows[x[rows, f] < cut], rows[x[rows, f] >= cut]
                    gain = worth(low) + worth(high) - worth(rows)
                    if min(len(low), len(high)) >= how.min_leaf and gain > found[0] + 1e-9:
                        found = gain, low, high
            return found
        leaves = [(np.arange(len(y)), 0)]
        while len(leaves) < how.leaves:
            options = [best(*leaf) for leaf in leaves]
            at = int(np.argmax([o[0] for o in options]))
            if options[at][1] is None:
                break
            _, depth = leaves.pop(at)
            leaves += [(options[at][1], depth + 1), (options[at][2], depth + 1)]
        for leaf, _ in leaves:
            raw[leaf] -= how.rate * g[leaf].sum() / h[leaf].sum()
    return 1 / (1 + np.exp(-raw))


@pytest.mark.parametrize("how", [HOW, replace(HOW, max_depth=2), replace(HOW, leaves=2), replace(HOW, leaves=40)])
def test_same_as_plain_version(rows, points, how):
    model = fit_boosted(rows, COLS, "label", [how])[0]
    assert max((t["below"] < 0).sum() for t in model.trees) <= how.leaves
    assert staged_scores(points[0], model, [how.trees])[:, 0] == pytest.approx(plain(*points, how), abs=1e-4)


def test_spread_rows_grow_the_same_trees(rows, points):
    whole = fit_boosted(rows, COLS, "label", [HOW])[0]
    spread = fit_boosted(rows.orderBy(F.desc("id")).repartition(5), COLS, "label", [HOW], task_rows=50)[0]
    assert len(whole.trees) == len(spread.trees) == HOW.trees
    for a, b in zip(whole.trees, spread.trees):
        assert all((a[part] == b[part]).all() for part in ("feature", "threshold", "below"))
        assert a["value"] == pytest.approx(b["value"])


def test_fewer_trees_are_a_prefix(rows, points):
    many, few = fit_boosted(rows, COLS, "label", [HOW, replace(HOW, trees=2)])
    both = staged_scores(points[0], many, [2, 6])
    assert (both[:, 0] == staged_scores(points[0], few, [2])[:, 0]).all() and (both[:, 0] != both[:, 1]).any()


def test_odd_rows(spark, rows):
    gaps = rows.withColumn("x", F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 7 == 1, float("nan")).otherwise(F.col("x")))
    model = GradientBoosting(COLS, "label", HOW).fit(gaps)
    scored = model.transform(gaps).select("score", "prediction").collect()
    assert len(scored) == 400 and all(0 < r.score < 1 and r.prediction == (r.score > 0.5) for r in scored)
    one_class = GradientBoosting(COLS, "label", HOW).fit(rows.where("label = 1")).transform(rows)
    assert one_class.where("prediction = 1").count() == 400
    assert GradientBoosting(COLS, "label", HOW).fit(rows.limit(0)).transform(rows).first()["score"] == 0.5
