"""Boosted trees find a class boundary between any two of many readings."""

from enginesense.operators.models.gradient import Boosting, GradientBoosting


def test_fine_boundary(spark):
    rows = spark.range(200).selectExpr("cast(id as double) x", "cast(id >= 103 as int) label").coalesce(1)
    how = Boosting(trees=1, max_depth=1)
    wrong = {bins: GradientBoosting(["x"], "label", how, bins).fit(rows).transform(rows).where("prediction != label").count()
             for bins in (256, 32)}
    assert wrong[256] == 0 < wrong[32]
