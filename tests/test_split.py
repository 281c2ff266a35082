"""Stratified split and folds: exact sizes, disjoint, repeatable."""

import math

from pyspark.sql import functions as F

from enginesense.operators.split import stratified_folds, stratified_split, holdout_quotas


def labelled(spark, n=1003, ones=587):
    rows = [(1000 + i * 7, 1 if i < ones else 0) for i in range(n)]
    return spark.createDataFrame(rows, "k long, y int")


def test_quotas_largest_remainder():
    assert holdout_quotas({0: 4, 1: 6}, 0.2) == {0: 1, 1: 1}
    q = holdout_quotas({0: 416, 1: 587}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 1003)


def test_split_exact_and_repeatable(spark):
    df = labelled(spark)
    a = stratified_split(df, "y", "k", 0.2, 42)
    counts = {(r["split"], r["y"]): r["count"] for r in a.groupBy("split", "y").count().collect()}
    q = holdout_quotas({0: 416, 1: 587}, 0.2)
    assert counts[("test", 0)] == q[0] and counts[("test", 1)] == q[1]
    assert counts[("train", 0)] + counts[("test", 0)] == 416
    b = stratified_split(df.repartition(7), "y", "k", 0.2, 42)
    ta = {r["k"] for r in a.where("split = 'test'").collect()}
    tb = {r["k"] for r in b.where("split = 'test'").collect()}
    assert ta == tb
    other = {r["k"] for r in stratified_split(df, "y", "k", 0.2, 7).where("split = 'test'").collect()}
    assert other != ta


def test_folds_balanced(spark):
    df = labelled(spark)
    f = stratified_folds(df, "y", "k", 5, 42)
    sizes = {}
    for r in f.groupBy("y", "fold").count().collect():
        sizes.setdefault(r["y"], []).append(r["count"])
    for y, s in sizes.items():
        assert len(s) == 5 and max(s) - min(s) <= 1
    assert f.count() == 1003 and f.where(F.col("fold").isNull()).count() == 0


def test_split_and_folds_exact_under_hash_ties(spark, monkeypatch):
    """A coarse stand-in hash makes many rows share an order value; the key
    then breaks ties and sizes stay exact."""
    import enginesense.operators.split as split_module

    monkeypatch.setattr(split_module, "seeded_hash", lambda seed, key: (F.col(key) % 7).cast("long"))
    df = labelled(spark)
    a = split_module.stratified_split(df, "y", "k", 0.2, 42)
    counts = {(r["split"], r["y"]): r["count"] for r in a.groupBy("split", "y").count().collect()}
    q = holdout_quotas({0: 416, 1: 587}, 0.2)
    assert counts[("test", 0)] == q[0] and counts[("test", 1)] == q[1]
    test_keys = sorted(r["k"] for r in a.where("split = 'test' AND y = 1").collect())
    ones = sorted((k % 7, k) for k in [r["k"] for r in df.where("y = 1").collect()])
    assert test_keys == sorted(k for _, k in ones[:q[1]])
    f = split_module.stratified_folds(df, "y", "k", 5, 42)
    for y in (0, 1):
        sizes = [r["count"] for r in f.where(F.col("y") == y).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
