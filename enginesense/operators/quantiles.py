"""Exact order statistics and quantiles without a single-task buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global quantile ends in one task holding the whole
column. This module finds order statistics by iterative refinement instead:

1. one aggregate gives each group's count, minimum and maximum;
2. each round joins the values to a small table of open brackets (broadcast,
   one row per requested rank) and counts values per equal-width sub-bucket
   of each bracket, keeping each sub-bucket's observed minimum and maximum;
3. the sub-bucket holding the wanted rank becomes the new bracket;
4. once a bracket holds at most ``collect_limit`` values, one more round
   counts its distinct values and picks the exact one.

The walk over sub-buckets (or distinct values) runs in Spark as a running sum
over a window per bracket; a bracket holds at most ``bins`` buckets or
``collect_limit`` values, so each window is small and only one row per wanted
rank returns to the driver.

Every round is a map-side-combined aggregate whose output is bounded by
``targets × bins`` rows, so hot values (a third of all rows equal) cost the
same as any other. Brackets
shrink to observed extremes, so continuous data needs two or three rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Hashable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a 0-based rank, with how many values are below and equal."""
    value: float | int
    below: int
    equal: int


@dataclass
class _Bracket:
    group: Hashable
    rank: int          # wanted 0-based rank among all values of the group
    lo: object
    hi: object
    below: int         # values of the group strictly below ``lo``
    size: int          # values inside [lo, hi]


def long_values(df: DataFrame, cols: list[str], name_col: str = "column",
                value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows, cast to double, NULLs dropped."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return (cast.unpivot([], cols, name_col, value_col)
            .where(F.col(value_col).isNotNull()))


def group_counts(long: DataFrame, group: str, value: str) -> dict:
    """Count, minimum and maximum of ``value`` per group (one small aggregate)."""
    rows = long.groupBy(group).agg(
        F.count(value).alias("n"), F.min(value).alias("lo"),
        F.max(value).alias("hi")).collect()
    return {r[group]: (r["n"], r["lo"], r["hi"]) for r in rows}


def order_statistics(long: DataFrame, group: str, value: str,
                     ranks_for: Callable[[Hashable, int], list[int]],
                     bins: int = 4096, collect_limit: int = 4096,
                     stats: dict | None = None) -> dict[tuple, OrderStatistic]:
    """Exact order statistics of ``value`` within each ``group``.

    ``ranks_for(group, n)`` lists the 0-based ranks wanted for a group with
    ``n`` non-NULL values. Returns ``{(group, rank): OrderStatistic}``.
    ``long`` should be persisted by the caller when it is expensive to
    recompute: it is scanned once per round.
    """
    spark = long.sparkSession
    long = long.where(F.col(value).isNotNull())
    value_type = long.schema[value].dataType
    group_type = long.schema[group].dataType
    if stats is None:
        stats = group_counts(long, group, value)
    results: dict[tuple, OrderStatistic] = {}
    open_brackets: dict[int, _Bracket] = {}
    next_id = 0
    for g, (n, lo, hi) in stats.items():
        for k in sorted(set(ranks_for(g, n))):
            if not 0 <= k < n:
                raise ValueError(f"rank {k} outside 0..{n - 1} for {g!r}")
            if lo == hi:
                results[(g, k)] = OrderStatistic(lo, 0, n)
            else:
                open_brackets[next_id] = _Bracket(g, k, lo, hi, 0, n)
                next_id += 1

    schema = T.StructType([
        T.StructField("_rid", T.IntegerType()),
        T.StructField("_g", group_type),
        T.StructField("_lo", value_type),
        T.StructField("_hi", value_type),
        T.StructField("_exact", T.BooleanType()),
        T.StructField("_width", T.DoubleType()),
    ])
    while open_brackets:
        # Ranks that are still looked for in the same range share its counts.
        ranges: dict[tuple, tuple] = {}
        wanted = []
        for tid, b in open_brackets.items():
            exact = b.size <= collect_limit
            width = (float(b.hi) - float(b.lo)) / bins
            if not math.isfinite(width) or width <= 0:
                exact = True
                width = 1.0
            row = ranges.setdefault((b.group, b.lo, b.hi), (len(ranges), b.group, b.lo, b.hi, exact, width))
            wanted.append((tid, row[0], b.rank - b.below, exact))
        brackets = F.broadcast(spark.createDataFrame(list(ranges.values()), schema))
        wants = F.broadcast(spark.createDataFrame(wanted, "_tid int, _rid int, _want long, _exact boolean"))
        v = F.col(value)
        joined = long.join(brackets, F.col(group) == F.col("_g")) \
            .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
        bucket = F.when(F.col("_exact"), F.lit(-1)).otherwise(
            F.least(F.floor((v.cast("double") - F.col("_lo").cast("double"))
                            / F.col("_width")).cast("int"), F.lit(bins - 1)))
        exact_value = F.when(F.col("_exact"), v)
        parts = (joined.groupBy(F.col("_rid"), bucket.alias("_bucket"),
                                exact_value.alias("_value"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"),
                      F.max(v).alias("_max")))
        # Each range holds at most ``bins`` buckets or ``collect_limit``
        # distinct values, so a window per range stays small.
        earlier = (Window.partitionBy("_rid").orderBy("_bucket", "_min")
                   .rowsBetween(Window.unboundedPreceding, -1))
        chosen = (parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                  .join(wants, "_rid")
                  .where((F.col("_before") <= F.col("_want"))
                         & (F.col("_want") < F.col("_before") + F.col("_n")))
                  .collect())
        found = {r["_tid"]: r for r in chosen}
        for tid in list(open_brackets):
            b = open_brackets[tid]
            r = found.get(tid)
            if r is None:
                raise RuntimeError("order statistic lost its bracket; input changed between scans")
            below = b.below + r["_before"]
            if r["_exact"] or r["_min"] == r["_max"]:
                results[(b.group, b.rank)] = OrderStatistic(r["_min"], below, r["_n"])
                del open_brackets[tid]
            else:
                open_brackets[tid] = _Bracket(b.group, b.rank, r["_min"], r["_max"],
                                              below, r["_n"])
    return results


def interpolated_ranks(n: int, probs: list[float]) -> list[int]:
    """Ranks needed for linear interpolation at positions p·(n−1)."""
    ranks = []
    for p in probs:
        h = p * (n - 1)
        lo = int(math.floor(h))
        ranks.append(lo)
        if lo + 1 < n and h > lo:
            ranks.append(lo + 1)
    return ranks


def interpolate(stats: dict, group, n: int, p: float) -> float:
    """The quantile at ``p`` by linear interpolation between order statistics."""
    h = p * (n - 1)
    lo = int(math.floor(h))
    v_lo = float(stats[(group, lo)].value)
    if h == lo or lo + 1 >= n:
        return v_lo
    v_hi = float(stats[(group, lo + 1)].value)
    return v_lo + (h - lo) * (v_hi - v_lo)


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    **kwargs) -> dict[str, list[float | None]]:
    """Exact quantiles of each column at ``probs``, by linear interpolation
    between order statistics at position p·(n−1); NULLs are skipped and an
    all-NULL column gives NULLs."""
    long = long_values(df, cols)
    counts = group_counts(long, "column", "value")
    stats = order_statistics(long, "column", "value",
                             lambda g, n: interpolated_ranks(n, probs),
                             stats=counts, **kwargs)
    out: dict[str, list[float | None]] = {}
    for c in cols:
        n = counts.get(c, (0, None, None))[0]
        out[c] = [interpolate(stats, c, n, p) if n else None for p in probs]
    return out
