"""How far the values of some columns have moved away from those of a reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginesense.operators.rank import with_running_totals


def _long(df: DataFrame, cols: list[str], *keep: Column) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def _summary(values: DataFrame, by: list[str], prefix: str = "") -> DataFrame:
    return values.groupBy(*by).agg(
        F.count("*").alias(f"{prefix}readings"),
        F.avg(F.col("value").isNull().cast("double")).alias(f"{prefix}missing_share"),
        F.avg("value").alias(f"{prefix}mean"), F.count("value").alias(f"{prefix}values"))


def distribution_drift(df: DataFrame, reference: DataFrame, cols: list[str], period: str) -> DataFrame:
    """Compare each period's values of each column with all values of ``reference``.

    One row per period and column (``feature``), with the share of NULLs and
    the mean on both sides, and ``distance``: the largest difference between
    the two shares of values up to any number (Kolmogorov-Smirnov), exact and
    NULL if a side has no values. Values are first counted, so that common ones
    cost one row, and their running totals are built in many tasks.
    """
    current = _long(df, cols, F.col(period))
    past = _long(reference, cols)
    counted = lambda rows, by: rows.where("value is not null").groupBy(*by, "value").agg(F.count("*").alias("n"))
    here = with_running_totals(counted(current, ["feature", period]), ["feature", period], "value", ["n"])
    # The reference's totals at every value of either side.
    both = (counted(past, ["feature"]).withColumnRenamed("n", "past")
            .unionByName(counted(current, ["feature"]).select("feature", "value", F.lit(0).cast("long").alias("past")))
            .groupBy("feature", "value").agg(F.sum("past").alias("past")))
    there = with_running_totals(both, ["feature"], "value", ["past"])
    summary = _summary(current, [period, "feature"]).join(
        F.broadcast(_summary(past, ["feature"], "labelled_")), "feature", "left")
    # Between two values of the period its share stands still, so the largest gap is at or just before one.
    share = lambda upto, total: F.try_divide(F.col(upto), F.col(total))
    before = lambda upto, n, total: F.try_divide(F.col(upto) - F.col(n), F.col(total))
    gap = F.greatest(F.abs(share("upto_n", "values") - share("upto_past", "labelled_values")),
                     F.abs(before("upto_n", "n", "values") - before("upto_past", "past", "labelled_values")))
    distances = (here.join(there, ["feature", "value"])
                 .join(F.broadcast(summary.select("feature", period, "values", "labelled_values")), ["feature", period])
                 .groupBy("feature", period).agg(F.max(gap).alias("distance")))
    return summary.join(distances, ["feature", period], "left").select(
        period, "feature", "readings", "missing_share", "mean", "labelled_missing_share", "labelled_mean", "distance")
