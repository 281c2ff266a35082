"""Profiling jobs over the labelled readings.

Every job reads ``engine_readings`` from a folder, reduces it to the canonical
readings (one row per reading, NaN as NULL) and profiles the six features and
the label. The SQL constants state the same results in plain SQL over the
raw table; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.operators import distributions as dist
from enginesense.operators import stats
from enginesense.operators.rank import with_positions
from enginesense.plans.sql import LONG_CTE, NAMES_CTE, READINGS_CTE
from enginesense.schema import COLUMNS, FEATURES, KEY, LABEL, VEHICLE
from enginesense.sources.readings import load_readings


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(spark, folder)


def _cached(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder).persist()


def column_info_report(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and non-NULL count of the seven columns."""
    return stats.column_info(_readings(spark, folder), COLUMNS)


COLUMN_INFO_SQL = "WITH " + READINGS_CTE + """
SELECT c AS "column",
       CASE WHEN c = 'Engine_Condition' THEN 'int' ELSE 'double' END AS data_type,
       (SELECT count(*) FROM readings) AS rows,
       CASE c WHEN 'Engine_rpm' THEN count(Engine_rpm)
              WHEN 'Lub_oil_pressure' THEN count(Lub_oil_pressure)
              WHEN 'Fuel_pressure' THEN count(Fuel_pressure)
              WHEN 'Coolant_pressure' THEN count(Coolant_pressure)
              WHEN 'lub_oil_temp' THEN count(lub_oil_temp)
              WHEN 'Coolant_temp' THEN count(Coolant_temp)
              ELSE count(Engine_Condition) END AS non_null
FROM readings, (VALUES ('Engine_rpm'), ('Lub_oil_pressure'), ('Fuel_pressure'),
                       ('Coolant_pressure'), ('lub_oil_temp'), ('Coolant_temp'),
                       ('Engine_Condition')) t(c)
GROUP BY c
"""


def describe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    df = _cached(spark, folder)
    try:
        return stats.describe(df, COLUMNS)
    finally:
        df.unpersist()


DESCRIBE_SQL = "WITH " + LONG_CTE + "," + NAMES_CTE + """
SELECT n."column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM names n LEFT JOIN long l ON l."column" = n."column"
GROUP BY n."column"
"""


def means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each column."""
    return stats.single_moment(_readings(spark, folder), COLUMNS, "mean")


MEANS_SQL = "WITH " + LONG_CTE + "," + NAMES_CTE + """
SELECT n."column", avg(value) AS mean
FROM names n LEFT JOIN long l ON l."column" = n."column" GROUP BY n."column"
"""


def medians_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each column."""
    df = _cached(spark, folder)
    try:
        return stats.medians(df, COLUMNS)
    finally:
        df.unpersist()


MEDIANS_SQL = "WITH " + LONG_CTE + "," + NAMES_CTE + """
SELECT n."column", quantile_cont(value, 0.5) AS median
FROM names n LEFT JOIN long l ON l."column" = n."column" GROUP BY n."column"
"""


def modes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every most frequent value of each column, ties included."""
    return stats.modes(_readings(spark, folder), COLUMNS)


MODES_SQL = "WITH " + LONG_CTE + """,
counts AS (SELECT "column", value, count(*) AS frequency FROM long GROUP BY ALL)
SELECT "column", value, frequency FROM counts
QUALIFY frequency = max(frequency) OVER (PARTITION BY "column")
"""


def stddevs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each column."""
    return stats.single_moment(_readings(spark, folder), COLUMNS, "std")


STDDEVS_SQL = "WITH " + LONG_CTE + "," + NAMES_CTE + """
SELECT n."column", stddev_samp(value) AS std
FROM names n LEFT JOIN long l ON l."column" = n."column" GROUP BY n."column"
"""


def variances_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample variance of each column."""
    return stats.single_moment(_readings(spark, folder), COLUMNS, "variance")


VARIANCES_SQL = "WITH " + LONG_CTE + "," + NAMES_CTE + """
SELECT n."column", var_samp(value) AS variance
FROM names n LEFT JOIN long l ON l."column" = n."column" GROUP BY n."column"
"""

# Population central moments m_k = sum((x - mean)^k) / n per column.
_CENTRAL_MOMENTS = LONG_CTE + "," + NAMES_CTE + """,
mu AS (SELECT "column", avg(value) AS mean, count(value) AS n FROM long GROUP BY ALL),
m AS (
  SELECT l."column", avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
         avg(power(value - mean, 4)) AS m4
  FROM long l JOIN mu USING ("column") GROUP BY ALL
)"""


def skewness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population skewness m3 / m2^1.5 of each column."""
    return stats.single_moment(_readings(spark, folder), COLUMNS, "skewness")


SKEWNESS_SQL = "WITH " + _CENTRAL_MOMENTS + """
SELECT n."column", CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness
FROM names n LEFT JOIN m ON m."column" = n."column"
"""


def kurtosis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population excess kurtosis m4 / m2² − 3 of each column."""
    return stats.single_moment(_readings(spark, folder), COLUMNS, "kurtosis")


KURTOSIS_SQL = "WITH " + _CENTRAL_MOMENTS + """
SELECT n."column", CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM names n LEFT JOIN m ON m."column" = n."column"
"""


def correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven columns."""
    return stats.correlation_matrix(_readings(spark, folder), COLUMNS)


CORRELATION_SQL = "WITH " + READINGS_CTE + """,
wide AS (SELECT Engine_rpm AS c1, Lub_oil_pressure AS c2, Fuel_pressure AS c3,
                Coolant_pressure AS c4, lub_oil_temp AS c5, Coolant_temp AS c6,
                CAST(Engine_Condition AS DOUBLE) AS c7 FROM readings),
names AS (SELECT * FROM (VALUES (1, 'Engine_rpm'), (2, 'Lub_oil_pressure'), (3, 'Fuel_pressure'),
                                (4, 'Coolant_pressure'), (5, 'lub_oil_temp'), (6, 'Coolant_temp'),
                                (7, 'Engine_Condition')) t(i, name)),
pairs AS (
  SELECT a.i AS i, b.i AS j, a.name AS col_a, b.name AS col_b FROM names a, names b
),
vals AS (
  SELECT p.col_a, p.col_b, p.i, p.j,
         CASE p.i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
                  WHEN 5 THEN c5 WHEN 6 THEN c6 ELSE c7 END AS x,
         CASE p.j WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
                  WHEN 5 THEN c5 WHEN 6 THEN c6 ELSE c7 END AS y
  FROM pairs p, wide
)
SELECT col_a, col_b,
       CASE WHEN count(x + y) >= 2 AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0
                 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0
            THEN CASE WHEN i = j THEN 1.0 ELSE corr(y, x) END END AS r
FROM vals GROUP BY col_a, col_b, i, j
"""


def histogram_report(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width ten-bin histogram of each column, empty bins kept."""
    return dist.histogram(_readings(spark, folder), COLUMNS, bins=10)


HISTOGRAM_SQL = "WITH " + LONG_CTE + """,
bounds AS (
  SELECT "column",
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN 0.1 ELSE (max(value) - min(value)) / 10 END AS w
  FROM long GROUP BY ALL
),
binned AS (
  SELECT l."column", least(floor((value - lo) / w), 9) AS bin
  FROM long l JOIN bounds b USING ("column")
),
grid AS (SELECT "column", lo, w, range AS bin FROM bounds, range(10))
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower,
       g.lo + (g.bin + 1) * g.w AS upper, count(b.bin) AS count
FROM grid g LEFT JOIN binned b ON b."column" = g."column" AND b.bin = g.bin
GROUP BY ALL
"""


def box_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the six features at 1.5 IQR."""
    df = _cached(spark, folder)
    try:
        return dist.box_stats(df, FEATURES, whis=1.5)
    finally:
        df.unpersist()


BOX_STATS_SQL = "WITH " + LONG_CTE + """,
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long WHERE "column" <> 'Engine_Condition' GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f."column", q1, median, q3,
       min(CASE WHEN value >= lf THEN value END) AS whisker_low,
       max(CASE WHEN value <= uf THEN value END) AS whisker_high,
       count(CASE WHEN value < lf OR value > uf THEN 1 END) AS outliers
FROM f JOIN long l ON l."column" = f."column"
GROUP BY f."column", q1, median, q3
"""


def qq_normal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q table of engine speed with its reference line."""
    return dist.qq_normal(_readings(spark, folder), "Engine_rpm", KEY)


def pair_density_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-by-ten joint bin counts of every ordered pair of columns."""
    df = _cached(spark, folder)
    try:
        return dist.pair_density(df, COLUMNS, bins=10)
    finally:
        df.unpersist()


PAIR_DENSITY_SQL = "WITH " + READINGS_CTE + """,
wide AS (SELECT Engine_rpm AS c1, Lub_oil_pressure AS c2, Fuel_pressure AS c3,
                Coolant_pressure AS c4, lub_oil_temp AS c5, Coolant_temp AS c6,
                CAST(Engine_Condition AS DOUBLE) AS c7 FROM readings),
long AS (UNPIVOT wide ON c1, c2, c3, c4, c5, c6, c7 INTO NAME c VALUE v),
bounds AS (
  SELECT c, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
            CASE WHEN min(v) = max(v) THEN 0.1 ELSE (max(v) - min(v)) / 10 END AS w
  FROM long GROUP BY c
),
b AS (
  SELECT CASE WHEN c1 IS NOT NULL THEN least(floor((c1 - b1.lo) / b1.w), 9) END AS c1, CASE WHEN c2 IS NOT NULL THEN least(floor((c2 - b2.lo) / b2.w), 9) END AS c2,
         CASE WHEN c3 IS NOT NULL THEN least(floor((c3 - b3.lo) / b3.w), 9) END AS c3, CASE WHEN c4 IS NOT NULL THEN least(floor((c4 - b4.lo) / b4.w), 9) END AS c4,
         CASE WHEN c5 IS NOT NULL THEN least(floor((c5 - b5.lo) / b5.w), 9) END AS c5, CASE WHEN c6 IS NOT NULL THEN least(floor((c6 - b6.lo) / b6.w), 9) END AS c6,
         CASE WHEN c7 IS NOT NULL THEN least(floor((c7 - b7.lo) / b7.w), 9) END AS c7
  FROM wide, (SELECT * FROM bounds WHERE c = 'c1') b1, (SELECT * FROM bounds WHERE c = 'c2') b2,
       (SELECT * FROM bounds WHERE c = 'c3') b3, (SELECT * FROM bounds WHERE c = 'c4') b4,
       (SELECT * FROM bounds WHERE c = 'c5') b5, (SELECT * FROM bounds WHERE c = 'c6') b6,
       (SELECT * FROM bounds WHERE c = 'c7') b7
),
bl AS (SELECT row_number() OVER () AS rid, * FROM b),
cells AS (UNPIVOT bl ON c1, c2, c3, c4, c5, c6, c7 INTO NAME c VALUE bin),
names AS (SELECT * FROM (VALUES ('c1', 'Engine_rpm'), ('c2', 'Lub_oil_pressure'),
                                ('c3', 'Fuel_pressure'), ('c4', 'Coolant_pressure'),
                                ('c5', 'lub_oil_temp'), ('c6', 'Coolant_temp'),
                                ('c7', 'Engine_Condition')) t(c, name)),
joint AS (
  SELECT x.c AS xc, y.c AS yc, x.bin AS xb, y.bin AS yb, count(*) AS n
  FROM cells x JOIN cells y ON x.rid = y.rid AND x.c <> y.c GROUP BY ALL
),
grid AS (SELECT a.c AS xc, b.c AS yc, i.range AS xb, j.range AS yb
         FROM names a, names b, range(10) i, range(10) j WHERE a.c <> b.c)
SELECT na.name AS x_col, nb.name AS y_col, CAST(g.xb AS INTEGER) AS x_bin,
       CAST(g.yb AS INTEGER) AS y_bin, coalesce(j.n, 0) AS count
FROM grid g JOIN names na ON na.c = g.xc JOIN names nb ON nb.c = g.yc
LEFT JOIN joint j ON j.xc = g.xc AND j.yc = g.yc AND j.xb = g.xb AND j.yb = g.yb
"""


def row_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Min, mean and max of each column per bucket of 1000 along reading order."""
    return dist.row_series(_readings(spark, folder), COLUMNS, KEY, buckets=1000)


ROW_SERIES_SQL = "WITH " + READINGS_CTE + """,
pos AS (
  SELECT *, CAST((row_number() OVER (ORDER BY reading_id) - 1) * 1000
                 // (SELECT count(*) FROM readings) AS INTEGER) AS bucket
  FROM readings
)
SELECT 'Engine_rpm' AS "column", bucket, count(*) AS rows, min(CAST(Engine_rpm AS DOUBLE)) AS min,
       avg(CAST(Engine_rpm AS DOUBLE)) AS mean, max(CAST(Engine_rpm AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'Lub_oil_pressure' AS "column", bucket, count(*) AS rows, min(CAST(Lub_oil_pressure AS DOUBLE)) AS min,
       avg(CAST(Lub_oil_pressure AS DOUBLE)) AS mean, max(CAST(Lub_oil_pressure AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'Fuel_pressure' AS "column", bucket, count(*) AS rows, min(CAST(Fuel_pressure AS DOUBLE)) AS min,
       avg(CAST(Fuel_pressure AS DOUBLE)) AS mean, max(CAST(Fuel_pressure AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'Coolant_pressure' AS "column", bucket, count(*) AS rows, min(CAST(Coolant_pressure AS DOUBLE)) AS min,
       avg(CAST(Coolant_pressure AS DOUBLE)) AS mean, max(CAST(Coolant_pressure AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'lub_oil_temp' AS "column", bucket, count(*) AS rows, min(CAST(lub_oil_temp AS DOUBLE)) AS min,
       avg(CAST(lub_oil_temp AS DOUBLE)) AS mean, max(CAST(lub_oil_temp AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'Coolant_temp' AS "column", bucket, count(*) AS rows, min(CAST(Coolant_temp AS DOUBLE)) AS min,
       avg(CAST(Coolant_temp AS DOUBLE)) AS mean, max(CAST(Coolant_temp AS DOUBLE)) AS max FROM pos GROUP BY bucket
UNION ALL
SELECT 'Engine_Condition' AS "column", bucket, count(*) AS rows, min(CAST(Engine_Condition AS DOUBLE)) AS min,
       avg(CAST(Engine_Condition AS DOUBLE)) AS mean, max(CAST(Engine_Condition AS DOUBLE)) AS max FROM pos GROUP BY bucket
"""


def auto_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic per-column profile of the readings, duplicates included."""
    df = _cached(spark, folder)
    try:
        return stats.auto_profile(df, COLUMNS)
    finally:
        df.unpersist()


AUTO_PROFILE_SQL = "WITH " + LONG_CTE + """,
counts AS (SELECT "column", value, count(*) AS c FROM long GROUP BY ALL),
top AS (SELECT "column", arg_max(value, c * 1e12 - value) AS top_value, max(c) AS top_count,
               count(*) AS distinct_values, coalesce(sum(CASE WHEN value = 0 THEN c END), 0) AS zeros
        FROM counts GROUP BY ALL),
mu AS (SELECT "column", avg(value) AS mean FROM long GROUP BY ALL),
m AS (SELECT l."column", avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
             avg(power(value - mean, 4)) AS m4 FROM long l JOIN mu USING ("column") GROUP BY ALL),
s AS (
  SELECT "column", count(value) AS n, quantile_cont(value, 0.05) AS q05,
         quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95,
         max(value) - min(value) AS range, avg(value) AS mean, stddev_samp(value) AS std
  FROM long GROUP BY ALL
),
total AS (SELECT count(*) AS rows FROM readings),
dups AS (SELECT (SELECT rows FROM total) - count(*) AS duplicate_rows FROM (
  SELECT DISTINCT Engine_rpm, Lub_oil_pressure, Fuel_pressure, Coolant_pressure, lub_oil_temp,
                  Coolant_temp, Engine_Condition FROM readings))
SELECT s."column", CASE WHEN t.distinct_values <= 2 THEN 'categorical' ELSE 'numeric' END AS kind,
       (SELECT rows FROM total) - s.n AS missing, t.distinct_values AS "distinct", t.zeros,
       t.top_value, t.top_count, q05, q25, q50, q75, q95, range, q75 - q25 AS iqr, s.mean, std,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       (SELECT duplicate_rows FROM dups) AS duplicate_rows
FROM s JOIN top t USING ("column") JOIN m USING ("column")
"""


def associations_report(spark: SparkSession, folder: str) -> DataFrame:
    """Association matrix: Pearson, correlation ratio, uncertainty coefficient."""
    df = _cached(spark, folder)
    try:
        return stats.associations(df, FEATURES, [LABEL])
    finally:
        df.unpersist()


def approx_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each feature within 0.001·n in rank."""
    return stats.approx_quantiles(_readings(spark, folder), FEATURES, [0.25, 0.5, 0.75],
                                  rank_error=0.0005)


def approx_distinct_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of the seven columns and vehicle_id."""
    return stats.approx_distinct_counts(_readings(spark, folder), COLUMNS + [VEHICLE], rsd=0.01)


def profile_table(df: DataFrame, cols: list[str], boxcox_col: str | None = "Engine_rpm") -> DataFrame:
    """One long (column, statistic, value) table of the readings profile.

    Statistics per column: rows, non_null, mean, std, variance, min, q25,
    median, q75, max, skewness, kurtosis, mode_1.. (all tied modes in
    ascending order), corr_<other> for every other column and, for
    ``boxcox_col``, boxcox_lambda. Undefined values are NULL.
    """
    from enginesense.operators.prep import BoxCox

    spark = df.sparkSession
    info = {r["column"]: r for r in stats.column_info(df, cols).collect()}
    m = {r["column"]: r for r in stats.moments(df, cols).collect()}
    q = stats.exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, cols).collect()}
    rows = []
    for c in cols:
        mc = m[c]
        rows += [(c, "rows", float(info[c]["rows"])), (c, "non_null", float(info[c]["non_null"])),
                 (c, "mean", mc["mean"]), (c, "std", mc["std"]), (c, "variance", mc["variance"]),
                 (c, "min", mc["min"]), (c, "q25", q[c][0]), (c, "median", q[c][1]),
                 (c, "q75", q[c][2]), (c, "max", mc["max"]), (c, "skewness", mc["skewness"]),
                 (c, "kurtosis", mc["kurtosis"])]
        rows += [(c, f"corr_{o}", corr[(c, o)]) for o in cols if o != c]
    if boxcox_col in cols:
        try:
            lam = BoxCox(inputCol=boxcox_col, outputCol="_bc").fit(df).getLambda()
        except ValueError:
            lam = None
        rows.append((boxcox_col, "boxcox_lambda", lam))
    # A column without repeated values has as many modes as rows, so these stay in Spark.
    modes = with_positions(stats.modes(df, cols).select("column", F.col("value").cast("double").alias("value")),
                           ["column", "value"])
    first = modes.groupBy("column").agg(F.min("position").alias("first"))
    numbered = modes.join(F.broadcast(first), "column").select(
        "column", F.concat(F.lit("mode_"), F.col("position") - F.col("first") + 1).alias("statistic"), "value")
    return spark.createDataFrame(rows, "column string, statistic string, value double").union(numbered)


def profile_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Profile the readings as one long table and write it."""
    from enginesense.session import work_dir
    df = _cached(spark, folder)
    try:
        table = profile_table(df, COLUMNS)
    finally:
        df.unpersist()
    output = output or work_dir(spark, "readings-profile")
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
