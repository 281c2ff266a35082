"""Forests depend on their rows and seed alone, and one forest answers for smaller ones."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from enginesense.operators.models.catalog import FORESTS
from enginesense.operators.models.forests import (
    Forest,
    ForestClassifier,
    _cuts_below,
    grow_forests,
    grow_tree,
    hashed,
    load_forest,
    score_forests,
)

COLS = ["x", "y", "z"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings whose class follows x + y, with some noise; z never varies."""
    draw = np.random.default_rng(3)
    x, y = draw.random(300), draw.random(300)
    label = (x + y + draw.normal(0, 0.1, 300) > 1).astype(int)
    data = [(i, float(a), float(b), 1.0, int(c)) for i, (a, b, c) in enumerate(zip(x, y, label))]
    df = spark.createDataFrame(data, "id long, x double, y double, z double, label int")
    return df.where("id < 240").persist(), df.where("id >= 240").persist()


def scores(forest, test, **options):
    return {r.id: r.scores for r in score_forests(test, forest, COLS, "id", **options).collect()}


def test_hashes_are_those_of_spark(spark):
    numbers = [0, 1, -1, 12345678901, -(1 << 63)]
    got = spark.createDataFrame([(n,) for n in numbers], "n long").select(
        F.xxhash64("n"), F.xxhash64("n", F.lit(7).cast("long"))).collect()
    once = hashed(numbers)
    assert [tuple(r) for r in got] == list(zip(once.view(np.int64).tolist(), hashed(7, once).view(np.int64).tolist()))


@pytest.mark.parametrize("family", ["extra_trees", "random_forest", "decision_tree"])
def test_large_nodes_are_split_in_spark(rows, family):
    how = replace(FORESTS[family], trees=min(FORESTS[family].trees, 12))
    whole = scores(grow_forests(*[rows[0], COLS, "label", "id"], how), rows[1])
    parted = scores(grow_forests(*[rows[0].repartition(3), COLS, "label", "id"], how, task_rows=70), rows[1], task_rows=25)
    labels = {r.id: r.label for r in rows[1].collect()}
    for found in (whole, parted):
        assert np.mean([(found[i][0] > 0.5) == labels[i] for i in labels]) > 0.8
    if how.kind == "random":
        # The draws are the same wherever a node is split.
        assert {i: s[0] for i, s in parted.items()} == pytest.approx({i: s[0] for i, s in whole.items()})


def test_cuts_below_a_value(spark):
    draw = np.random.default_rng(4)
    rows = []
    for low, high in [(0.0, 1.0), (-3.7, 0.1), (1e9, 1e9 + 1e-6), (0.1, 0.1 + 1e-16 * 3)]:
        for cuts in ([low + (high - low) * i / 64 for i in range(1, 64)], [low + 0.9 * (high - low)]):
            for value in [low, high, *cuts, *draw.uniform(low, high, 50)]:
                rows.append((low, high, cuts, float(value), sum(bool(c < value) for c in cuts)))
    got = spark.createDataFrame(rows, "from double, to double, cuts array<double>, value double, want int").select(
        _cuts_below(F.col("value")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


@pytest.mark.parametrize("how", [Forest(trees=12), Forest("random", 12, bootstrap=False)])
def test_limits_and_sizes_are_cuts_of_one_forest(rows, how):
    stops, sizes = ((None, 2), (2, 2), (None, 30)), (3, 12)
    together = scores(grow_forests(rows[0], COLS, "label", "id", how), rows[1], stops=stops, sizes=sizes)
    for i, (n, (depth, least)) in enumerate((n, stop) for n in sizes for stop in stops):
        alone = grow_forests(rows[0], COLS, "label", "id", replace(how, trees=n, max_depth=depth, min_split=least))
        assert {k: s[0] for k, s in scores(alone, rows[1]).items()} == pytest.approx({k: s[i] for k, s in together.items()})


def test_best_first_split():
    draw = np.random.default_rng(1)
    x, y, w = draw.integers(0, 20, (80, 3)).astype(float), draw.integers(0, 2, 80).astype(float), draw.integers(1, 4, 80)
    tree = grow_tree(x, y, w.astype(float), 5, 0, Forest(max_features=0, max_depth=1, min_leaf=9))

    def cost(f, cut):
        sides = [x[:, f] <= cut, x[:, f] > cut]
        if min(w[s].sum() for s in sides) < 9:
            return np.inf
        return sum((w * y)[s].sum() * (w * (1 - y))[s].sum() / w[s].sum() for s in sides)
    assert cost(tree["feature"][0], tree["threshold"][0]) == pytest.approx(
        min(cost(f, c + 0.5) for f in range(3) for c in range(19)))


def test_saved_forest_gives_the_same_scores(spark, rows, tmp_dir):
    model = ForestClassifier(COLS, "label", "id", Forest(trees=5)).fit(rows[0])
    model.save(f"{tmp_dir}/forest")
    again = load_forest(spark.newSession(), f"{tmp_dir}/forest")
    want = {r.id: r.score for r in model.transform(rows[1]).collect()}
    assert {r.id: r.score for r in again.transform(rows[1]).collect()} == want and len(want) == 60
