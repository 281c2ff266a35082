"""Boosted stumps against a direct NumPy implementation of the same rules."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from enginesense.operators.models.boosting import (
    BoostedStumps,
    BoostedStumpsModel,
    Stump,
    _blocks,
    _steps,
    _weigher,
    candidate_thresholds,
    tune_boosted_stumps,
)
from enginesense.session import checkpoint_dir


def numpy_samme(x: np.ndarray, y: np.ndarray, rounds: int, rate: float):
    """Discrete AdaBoost with exhaustive weighted-Gini stumps 'x < t'."""
    n, d = x.shape
    w = np.ones(n)
    stumps = []
    for _ in range(rounds):
        best = None
        total = w.sum()
        for f in range(d):
            for t in np.unique(x[:, f])[1:]:
                left = x[:, f] < t
                parts = []
                for side in (left, ~left):
                    ws, w1 = w[side].sum(), w[side & (y == 1)].sum()
                    parts.append(ws - (w1 ** 2 + (ws - w1) ** 2) / ws)
                g = round(sum(parts) / total, 12)
                if best is None or g < best[0]:
                    best = (g, f, t)
        _, f, t = best
        left = x[:, f] < t
        lab_l = int(w[left & (y == 1)].sum() > w[left & (y == 0)].sum())
        lab_r = int(w[~left & (y == 1)].sum() > w[~left & (y == 0)].sum())
        pred = np.where(left, lab_l, lab_r)
        err = w[pred != y].sum() / total
        if err <= 0:
            stumps.append((f, t, lab_l, lab_r, 1.0))
            break
        if err >= 0.5:
            break
        alpha = rate * math.log((1 - err) / err)
        stumps.append((f, t, lab_l, lab_r, alpha))
        w = w * np.exp(alpha * (pred != y))
    return stumps


def numpy_score(x, stumps):
    s = np.zeros(len(x))
    for f, t, lab_l, lab_r, a in stumps:
        s += a * (2 * np.where(x[:, f] < t, lab_l, lab_r) - 1)
    return s


@pytest.fixture()
def small_table(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, size=(400, 3)).astype(float)
    noise = rng.random(400) < 0.15
    y = (((x[:, 0] > 5) & (x[:, 1] < 8)) ^ noise).astype(int)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, y int")
    return df.repartition(3), x, y


def test_matches_numpy_reference(small_table):
    df, x, y = small_table
    model = BoostedStumps(featureCols=["a", "b", "c"], labelCol="y", numRounds=12,
                          learningRate=0.5).fit(df)
    ref = numpy_samme(x, y, 12, 0.5)
    got = model.stumps()
    assert len(got) == len(ref)
    for s, (f, t, lab_l, lab_r, a) in zip(got, ref):
        assert (s.feature, s.threshold, s.left, s.right) == (f, t, lab_l, lab_r)
        assert s.alpha == pytest.approx(a, rel=1e-9)
    scored = model.transform(df).orderBy("k").collect()
    want = numpy_score(x, ref)
    assert [r["score"] for r in scored] == pytest.approx(list(want), rel=1e-9, abs=1e-9)
    assert [r["prediction"] for r in scored] == [int(v > 0) for v in want]


def test_stops_on_perfect_stump(spark):
    df = spark.createDataFrame([(float(i), int(i >= 5)) for i in range(10)], "a double, y int")
    model = BoostedStumps(featureCols=["a"], labelCol="y", numRounds=10).fit(df)
    assert len(model.stumps()) == 1 and model.stumps()[0].alpha == 1.0
    assert [r["prediction"] for r in model.transform(df).collect()] == [int(i >= 5) for i in range(10)]


def test_save_load_keeps_predictions(small_table, tmp_dir):
    df, _, _ = small_table
    model = BoostedStumps(featureCols=["a", "b", "c"], labelCol="y", numRounds=8).fit(df)
    PipelineModel(stages=[model]).write().overwrite().save(tmp_dir + "/m")
    again = PipelineModel.load(tmp_dir + "/m")
    assert isinstance(again.stages[0], BoostedStumpsModel)
    a = [r["score"] for r in model.transform(df).orderBy("k").collect()]
    b = [r["score"] for r in again.transform(df).orderBy("k").collect()]
    assert a == b


def test_tuning_prefixes_equal_separate_fits(small_table):
    df, x, y = small_table
    folded = df.withColumn("fold", (F.col("k") % 3).cast("int"))
    results, best, refit = tune_boosted_stumps(folded, ["a", "b", "c"], "y", "fold", [2, 4], [0.5, 1.0])
    assert [(r["rounds"], r["rate"]) for r in results] == [(2, 0.5), (2, 1.0), (4, 0.5), (4, 1.0)]
    r = results[best]
    ref = numpy_samme(x, y, r["rounds"], r["rate"])
    assert [(s.feature, s.threshold) for s in refit] == [(f, t) for f, t, *_ in ref]
    k = np.arange(400)
    held = numpy_samme(x[k % 3 != 0], y[k % 3 != 0], 4, 1.0)
    pred = numpy_score(x[k % 3 == 0], held) > 0
    truth = y[k % 3 == 0] == 1
    tp, fp, fn = (pred & truth).sum(), (pred & ~truth).sum(), (~pred & truth).sum()
    assert results[3]["fold_f1"][0] == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_same_model_for_any_row_order(spark):
    """Thresholds come from the values alone, so a new order of the rows changes no score."""
    draw = np.random.default_rng(8)
    x = draw.normal(size=(4000, 2)).round(4)
    rows = [(i, float(a), float(b), int(a + b + draw.normal() > 0)) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    found = []
    for order in (df.coalesce(1), df.orderBy(F.xxhash64("id")).repartition(5, "b")):
        model = BoostedStumps(featureCols=["a", "b"], labelCol="label", numRounds=8).fit(order)
        found.append({r.id: r.score for r in model.transform(df).select("id", "score").collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_thresholds_part_the_rows_evenly(spark):
    df = spark.range(10_000).selectExpr("cast(id as double) x", "cast(id % 3 as double) y", "1.0D z", "cast(null as double) n")
    x, y, z, n = candidate_thresholds(df, ["x", "y", "z", "n"], max_bins=10)
    assert x == pytest.approx([1000 * i for i in range(1, 10)], abs=2)
    assert (y, z, n) == ([0.0, 1.0, 2.0], [1.0], [])


def test_rounds_write_no_rows(small_table, spark):
    """Weights come from the stumps so far, so long training stores no copies of the table."""
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*"))
    df = small_table[0]
    assert len(BoostedStumps(featureCols=["a", "b", "c"], labelCol="y", numRounds=12, learningRate=0.5).fit(df).stumps()) == 12
    assert folder.exists() and set(folder.rglob("*")) == before


def test_score_as_steps_equals_the_votes():
    """A score is a sum of one step function per feature, also for missing and extreme values."""
    stumps = [Stump(0, 2.0, 0, 1, 0.7), Stump(1, 5.0, 1, 0, 0.4), Stump(0, 3.0, 1, 0, 0.2), Stump(0, -math.inf, 0, 1, 0.1)]
    x = np.array([[1.0, 5.0], [2.0, 4.9], [3.0, 9.0], [np.nan, np.nan], [-math.inf, math.inf]])
    for stumps_so_far in (stumps, stumps[:2], []):
        steps = _steps([stumps_so_far, stumps[:1]], 2)
        found = sum(votes[np.searchsorted(cuts, x[:, f], side="right")] for f, (cuts, votes) in enumerate(steps))
        assert found[:, 0] == pytest.approx(numpy_score(x, [(s.feature, s.threshold, s.left, s.right, s.alpha)
                                                             for s in stumps_so_far]))


def test_a_round_is_one_job(spark, small_table):
    def jobs(rounds: int) -> int:
        group = f"rounds-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        BoostedStumps(featureCols=["a", "b", "c"], labelCol="y", numRounds=rounds, learningRate=0.5).fit(small_table[0])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    first = jobs(3)
    assert first > 3 and jobs(7) == first + 4


def test_rows_are_weighed_only_for_models_they_train():
    """Rows lie in blocks with others of the same models, and finished models cost nothing."""
    n = 50_000
    fold, y, x = np.arange(n) % 3, np.arange(n) % 2, np.arange(n) % 7.0
    members = [fold != 0, fold != 1, np.ones(n, bool)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c[i:i + 10_000]) for c in (y, *members, x)], list("yabcx"))
               for i in range(0, n, 10_000)]
    blocks = [(cells.as_py(), models.as_py()) for b in _blocks([[1.0, 4.0]], 3, 4)(batches) for cells, models in zip(*b.columns)]
    assert {models for _, models in blocks} == {bytes([0, 1, 1]), bytes([1, 0, 1]), bytes([1, 1, 1])}
    assert sum(len(cells) for cells, _ in blocks) == 2 * n
    sums, = _weigher(np.zeros((3, 1, 8)), {0, 2})(iter(blocks))
    cell = 2 * np.searchsorted([1.0, 4.0], x, side="right") + y
    assert (sums[0, 0] == np.bincount(cell[members[0]], minlength=8)).all() and not sums[1].any()
    assert (sums[2, 0] == np.bincount(cell, minlength=8)).all()
