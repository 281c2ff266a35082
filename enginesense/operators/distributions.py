"""Distribution summaries: histograms, box plots, Q-Q tables, joint bin
counts and row-order series, as tables instead of charts.

Bin edges and fences are computed first by small aggregates and applied as
literals, so the counting pass is one narrow projection plus a grouped count
with map-side combining; only tables bounded by columns × bins reach the
driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.functions.columns import normal_quantile
from enginesense.operators.quantiles import exact_quantiles
from enginesense.operators.rank import with_positions


def bin_edges(df: DataFrame, cols: list[str], bins: int = 10) -> dict[str, tuple[float, float]]:
    """(lower edge, bin width) per column with values; a constant column
    spans its value ± 0.5."""
    row = df.agg(*[x for c in cols for x in (F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                                             F.max(F.col(c).cast("double")).alias(f"hi_{c}"))]
                 ).first()
    edges = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, (hi - lo) / bins)
    return edges


def bin_of(c, lo: float, width: float, bins: int):
    """Equal-width bin of a value: min(floor((x − lo) / width), bins − 1)."""
    x = F.col(c).cast("double") if isinstance(c, str) else c
    # least() skips NULLs, so a missing value is kept missing explicitly.
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)),
                                         F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column with empty bins kept."""
    spark = df.sparkSession
    edges = bin_edges(df, cols, bins)
    used = [c for c in cols if c in edges]
    if not used:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, count bigint")
    binned = df.select(*[bin_of(c, *edges[c], bins).alias(c) for c in used])
    counts = (binned.unpivot([], used, "column", "bin").where(F.col("bin").isNotNull())
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame(
        [(c, b, edges[c][0] + b * edges[c][1], edges[c][0] + (b + 1) * edges[c][1])
         for c in used for b in range(bins)],
        "column string, bin int, lower double, upper double")
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def fences(q1: float | None, q3: float | None, fold: float = 1.5):
    """Tukey fences q1 − fold·IQR and q3 + fold·IQR."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - fold * iqr, q3 + fold * iqr


def box_stats(df: DataFrame, cols: list[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and the
    number of values outside the fences, per column."""
    spark = df.sparkSession
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for c in cols:
        lo, hi = fences(q[c][0], q[c][2], whis)
        x = F.col(c).cast("double")
        if lo is None:
            aggs += [F.lit(None).cast("double").alias(f"wl_{c}"),
                     F.lit(None).cast("double").alias(f"wh_{c}"),
                     F.lit(0).cast("long").alias(f"o_{c}")]
            continue
        aggs += [F.min(F.when(x >= lo, x)).alias(f"wl_{c}"),
                 F.max(F.when(x <= hi, x)).alias(f"wh_{c}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"o_{c}")]
    row = df.agg(*aggs).first()
    out = [(c, q[c][0], q[c][1], q[c][2], row[f"wl_{c}"], row[f"wh_{c}"], row[f"o_{c}"])
           for c in cols]
    return spark.createDataFrame(out, (
        "column string, q1 double, median double, q3 double, whisker_low double, "
        "whisker_high double, outliers bigint"))


def qq_normal(df: DataFrame, col: str, key: str) -> DataFrame:
    """Normal Q-Q table: the i-th smallest value against the standard normal
    quantile of i/(n+1), with the line mean + s·theoretical (s the population
    standard deviation). ``key`` breaks ties so positions are repeatable."""
    values = df.select(F.col(col).cast("double").alias("sample"), F.col(key)) \
        .where(F.col("sample").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.avg("sample").alias("mean"),
                       F.stddev_pop("sample").alias("s")).first()
    n = stats["n"]
    if not n:
        return df.sparkSession.createDataFrame(
            [], "position bigint, sample double, theoretical double, line double")
    ranked = with_positions(values, [F.col("sample"), F.col(key)])
    theoretical = normal_quantile((F.col("position") + 1) / F.lit(float(n + 1)))
    return ranked.select(
        (F.col("position") + 1).cast("long").alias("position"),
        F.col("sample"),
        theoretical.alias("theoretical"),
        (F.lit(stats["mean"]) + F.lit(stats["s"]) * theoretical).alias("line"))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Joint bin counts of every ordered pair of different columns, zero cells
    kept; each column is binned as in :func:`histogram`."""
    spark = df.sparkSession
    edges = bin_edges(df, cols, bins)
    binned = {c: bin_of(c, *edges[c], bins) for c in cols if c in edges}
    pairs = [(a, b) for a, b in combinations(cols, 2) if a in binned and b in binned]
    cells = bins * bins
    codes = [F.when(binned[a].isNotNull() & binned[b].isNotNull(),
                    F.lit(k * cells) + binned[a] * bins + binned[b])
             for k, (a, b) in enumerate(pairs)]
    counts = {}
    if codes:
        got = (df.select(F.explode(F.array(*codes)).alias("code"))
               .where(F.col("code").isNotNull())
               .groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect())
        counts = {r["code"]: r["n"] for r in got}
    rows = []
    for k, (a, b) in enumerate(pairs):
        for i in range(bins):
            for j in range(bins):
                n = counts.get(k * cells + i * bins + j, 0)
                rows.append((a, b, i, j, n))
                rows.append((b, a, j, i, n))
    return spark.createDataFrame(rows, "x_col string, y_col string, x_bin int, y_bin int, count bigint")


def row_series(df: DataFrame, cols: list[str], order_col: str, buckets: int = 1000) -> DataFrame:
    """Values along row order, summarized per position bucket.

    Rows ordered by ``order_col`` (unique) get positions p = 0..n−1 and bucket
    floor(p·B/n). One row per (column, bucket): rows in the bucket and the
    non-NULL min, mean and max.
    """
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [], "column string, bucket int, rows bigint, min double, mean double, max double")
    ranked = with_positions(df.select(order_col, *cols), [F.col(order_col)])
    bucketed = ranked.withColumn(
        "bucket", F.expr(f"CAST((position * {int(buckets)}) DIV {int(n)} AS INT)"))
    per_bucket = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.min(F.col(c).cast("double")).alias("min"),
                   F.avg(F.col(c).cast("double")).alias("mean"),
                   F.max(F.col(c).cast("double")).alias("max")).alias(c) for c in cols])
    stacked = per_bucket.unpivot(["bucket", "rows"], cols, "column", "s")
    return stacked.select("column", "bucket", F.col("rows").cast("long"),
                          F.col("s.min").alias("min"), F.col("s.mean").alias("mean"),
                          F.col("s.max").alias("max"))


__all__ = ["bin_edges", "bin_of", "box_stats", "fences", "histogram", "pair_density",
           "qq_normal", "row_series"]
