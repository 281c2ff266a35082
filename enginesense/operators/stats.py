"""Per-column statistics of a readings table.

Each function takes a DataFrame and a list of numeric columns and returns a
small DataFrame with one row per column (or per column pair). Statistics skip
NULLs. Moments come from one grouped aggregate over the unpivoted columns, so
each statistic is a single scan with map-side combining; quantiles use the
exact distributed order statistics of :mod:`enginesense.operators.quantiles`.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enginesense.operators.quantiles import (
    exact_quantiles,
    group_counts,
    interpolate,
    interpolated_ranks,
    long_values,
    order_statistics,
)


def _null_nan(c):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def column_info(df: DataFrame, cols: list[str]) -> DataFrame:
    """Type, row count and non-NULL count of each column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(c).alias(c) for c in cols])
    stacked = counts.select("_rows", *[F.col(c).cast("long") for c in cols]) \
        .unpivot(["_rows"], cols, "column", "non_null")
    type_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return stacked.select(
        F.col("column"), type_of[F.col("column")].alias("data_type"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("non_null").cast("long").alias("non_null"))


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std and variance, min, max, population skewness and
    excess kurtosis of each column, from one grouped aggregate."""
    long = long_values(df, cols)
    got = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.var_samp("value").alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"))
    # Columns without any value still get a row, with NULL statistics.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(got, "column", "left").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[_null_nan(F.col(c)).alias(c) for c in
          ["mean", "std", "variance", "min", "max", "skewness", "kurtosis"]])


def single_moment(df: DataFrame, cols: list[str], stat: str) -> DataFrame:
    """One statistic of :func:`moments`, as (column, stat)."""
    return moments(df, cols).select("column", F.col(stat).alias(
        {"std": "std", "variance": "variance"}.get(stat, stat)))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column."""
    spark = df.sparkSession
    m = {r["column"]: r for r in moments(df, cols).collect()}
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = [(c, m[c]["count"], m[c]["mean"], m[c]["std"], m[c]["min"],
             q[c][0], q[c][1], q[c][2], m[c]["max"]) for c in cols]
    return spark.createDataFrame(rows, (
        "column string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double"))


def medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median of each column."""
    q = exact_quantiles(df, cols, [0.5])
    return df.sparkSession.createDataFrame(
        [(c, q[c][0]) for c in cols], "column string, median double")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, count) for every distinct non-NULL value."""
    return (long_values(df, cols).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("frequency")))


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every value tied for the highest frequency in its column."""
    counts = value_counts(df, cols)
    top = counts.groupBy("column").agg(F.max("frequency").alias("_top"))
    return (counts.join(F.broadcast(top), "column")
            .where(F.col("frequency") == F.col("_top"))
            .select("column", "value", F.col("frequency").cast("long")))


def _pair_name(i: int, j: int) -> str:
    return f"_p{i}_{j}"


def pearson(a: str, b: str):
    """Pearson r over rows where both columns are non-NULL, as an aggregate.

    Built from population covariance and the two variances over the same
    rows; ``try_divide`` makes a constant column give NULL instead of a
    division error.
    """
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    vx = F.var_pop(F.when(y.isNotNull(), x))
    vy = F.var_pop(F.when(x.isNotNull(), y))
    return F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair, over rows where both are non-NULL.

    NULL when fewer than two such rows or either column is constant there.
    The diagonal is 1 for a column with two or more distinct values.
    """
    pairs = list(combinations(range(len(cols)), 2))
    aggs = [pearson(cols[i], cols[j]).alias(_pair_name(i, j)) for i, j in pairs]
    aggs += [F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)]
    aggs += [F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    out = []
    for i, a in enumerate(cols):
        n, v = row[f"_n{i}"], row[f"_v{i}"]
        diag = 1.0 if (n is not None and n >= 2 and v is not None and v > 0) else None
        out.append((a, a, diag))
    for i, j in pairs:
        r = row[_pair_name(i, j)]
        if r is not None and (math.isnan(r) or math.isinf(r)):
            r = None
        if r is not None:
            r = max(-1.0, min(1.0, r))
        out.append((cols[i], cols[j], r))
        out.append((cols[j], cols[i], r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, r double")


def _entropy(counts: DataFrame) -> float:
    """Natural-log entropy of the shares in the column ``count``."""
    n = F.col("count").cast("double")
    r = counts.agg(F.sum(n).alias("n"), F.sum(n * F.log(n)).alias("nlogn"), F.count(n).alias("values")).first()
    return math.log(r["n"]) - r["nlogn"] / r["n"] if r["values"] > 1 else 0.0


def associations(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Association of every ordered pair of columns.

    Two numeric columns: Pearson r. A categorical and a numeric column (either
    order): the correlation ratio sqrt(between-group SS / total SS). Two
    categorical columns: the uncertainty coefficient U(a|b) with natural-log
    entropies (1 on the diagonal). NULL when undefined.
    """
    spark = df.sparkSession
    cols = numeric + categorical
    values: dict[tuple[str, str], tuple[str, float | None]] = {}
    if numeric:
        corr = {(r["col_a"], r["col_b"]): r["r"]
                for r in correlation_matrix(df, numeric).collect()}
        for k, v in corr.items():
            values[k] = ("pearson", v)
    for c in categorical:
        if numeric:
            known = df.where(F.col(c).isNotNull())
            groups = known.groupBy(c).agg(*[F.count(y).alias(f"n_{y}") for y in numeric],
                                          *[F.sum(y).alias(f"s_{y}") for y in numeric],
                                          *[F.var_pop(y).alias(f"v_{y}") for y in numeric])
            # Between-group squares are sums over groups of n·(mean - grand mean)².
            grand = known.agg(*[F.avg(y).alias(y) for y in numeric]).first()
            shift = lambda y: F.col(f"s_{y}") / F.col(f"n_{y}") - F.lit(grand[y])
            squares = groups.agg(
                *[F.sum(F.when(F.col(f"n_{y}") > 0, F.col(f"n_{y}") * shift(y) ** 2)).alias(f"b_{y}") for y in numeric],
                *[F.sum(F.when(F.col(f"n_{y}") > 0, F.col(f"n_{y}") * F.col(f"v_{y}"))).alias(f"w_{y}")
                  for y in numeric]).first()
            for y in numeric:
                between, total = squares[f"b_{y}"], (squares[f"b_{y}"] or 0.0) + (squares[f"w_{y}"] or 0.0)
                eta = math.sqrt(max(0.0, min(1.0, between / total))) if total > 0 else None
                values[(c, y)] = ("correlation_ratio", eta)
                values[(y, c)] = ("correlation_ratio", eta)
        for b in categorical:
            both = df.where(F.col(c).isNotNull() & F.col(b).isNotNull())
            h_a = _entropy(both.groupBy(c).count())
            if h_a <= 0:
                u = None
            elif c == b:
                u = 1.0
            else:
                # H(a|b) = H(a, b) - H(b)
                u = (h_a - _entropy(both.groupBy(c, b).count()) + _entropy(both.groupBy(b).count())) / h_a
            values[(c, b)] = ("uncertainty_coefficient", u)
    rows = [(a, b, *values[(a, b)]) for a in cols for b in cols]
    return spark.createDataFrame(rows, "col_a string, col_b string, kind string, value double")


def auto_profile(df: DataFrame, cols: list[str], categorical_max: int = 2) -> DataFrame:
    """An automatic data profile with one row per column.

    kind ('categorical' for at most ``categorical_max`` distinct values, else
    'numeric'), missing, distinct, zeros, most frequent value (ties: smallest)
    and its count, exact quantiles q05..q95, range, IQR, mean, sample std,
    population skewness and excess kurtosis; duplicate_rows counts readings
    beyond the distinct tuples of ``cols`` (NULLs equal) and repeats on every row.
    """
    spark = df.sparkSession
    info = {r["column"]: r for r in column_info(df, cols).collect()}
    m = {r["column"]: r for r in moments(df, cols).collect()}
    counts = value_counts(df, cols)
    per_col = {r["column"]: r for r in counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum(F.when(F.col("value") == 0, F.col("frequency")).otherwise(0)).alias("zeros"),
        F.max(F.struct(F.col("frequency"), (-F.col("value")).alias("neg"))).alias("top"),
    ).collect()}
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = exact_quantiles(df, cols, probs)
    rows_total = df.count()
    distinct_rows = df.select(*cols).distinct().count()
    duplicates = rows_total - distinct_rows
    out = []
    for c in cols:
        pc = per_col.get(c)
        distinct = pc["distinct"] if pc else 0
        zeros = pc["zeros"] if pc else 0
        top_value = -pc["top"]["neg"] if pc else None
        top_count = pc["top"]["frequency"] if pc else None
        mm = m[c]
        qs = q[c]
        rng = (mm["max"] - mm["min"]) if mm["max"] is not None else None
        iqr = (qs[3] - qs[1]) if qs[1] is not None else None
        out.append((c, "categorical" if distinct <= categorical_max else "numeric",
                    info[c]["rows"] - info[c]["non_null"], distinct, zeros,
                    top_value, top_count, *qs, rng, iqr, mm["mean"], mm["std"],
                    mm["skewness"], mm["kurtosis"], duplicates))
    schema = T.StructType([
        T.StructField("column", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("missing", T.LongType()), T.StructField("distinct", T.LongType()),
        T.StructField("zeros", T.LongType()), T.StructField("top_value", T.DoubleType()),
        T.StructField("top_count", T.LongType()),
        *[T.StructField(n, T.DoubleType()) for n in ["q05", "q25", "q50", "q75", "q95"]],
        T.StructField("range", T.DoubleType()), T.StructField("iqr", T.DoubleType()),
        T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
        T.StructField("skewness", T.DoubleType()), T.StructField("kurtosis", T.DoubleType()),
        T.StructField("duplicate_rows", T.LongType()),
    ])
    return spark.createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles with a bounded-memory sketch.

    ``percentile_approx`` merges fixed-size summaries, so memory does not grow
    with the data; its accuracy parameter ``1 / rank_error`` bounds the rank
    error of each returned value (which is always a value of the column) by
    ``rank_error · n``.
    """
    accuracy = int(math.ceil(1.0 / rank_error))
    long = long_values(df, cols)
    got = long.groupBy("column").agg(
        F.percentile_approx("value", probs, accuracy).alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return got.select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_counts(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the distinct non-NULL values of each column.

    The sketches merge map-side; ``rsd`` is the relative standard deviation,
    so 0.01 keeps estimates well within 5 percent. Deterministic for a given
    input.
    """
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    agg = cast.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return agg.unpivot([], cols, "column", "approx_distinct").select(
        "column", F.col("approx_distinct").cast("long"))


def order_stat_table(df: DataFrame, cols: list[str], probs: list[float]):
    """Exact order statistics and counts for quantile positions, for callers
    that need more than the interpolated values (fences, whiskers)."""
    long = long_values(df, cols)
    counts = group_counts(long, "column", "value")
    stats = order_statistics(long, "column", "value",
                             lambda g, n: interpolated_ranks(n, probs), stats=counts)
    return counts, {c: [interpolate(stats, c, counts[c][0], p) if c in counts else None
                        for p in probs] for c in cols}
