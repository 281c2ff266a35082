"""Feature preparation and data-shaping jobs over the readings.

Each job fits its stages on the canonical readings and returns one row per
reading. The SQL constants restate the results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.functions.columns import decode_label, parse_number, strip_white_space
from enginesense.operators.distributions import box_stats
from enginesense.operators.prep import (
    BoxCox,
    IqrCapper,
    MeanImputer,
    RangeScaler,
    feature_preparation,
    serving_order_preparation,
)
from enginesense.operators.split import fold_rule, split_rule
from enginesense.plans.sql import READINGS_CTE
from enginesense.schema import FEATURES, KEY, LABEL, REQUEST_KEY, SOURCE_TO_CANONICAL
from enginesense.sources.readings import (
    current_verdicts,
    distinct_requests,
    load_field_readings,
    load_readings,
    read_table,
)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(spark, folder).select(KEY, *FEATURES)


def _fit_transform(stage, spark: SparkSession, folder: str) -> DataFrame:
    """Fit ``stage`` on cached readings, then apply it to a fresh scan.

    The fitted stage is a projection of literals, so the returned plan reads
    the source once more instead of keeping the cache alive.
    """
    cached = _features(spark, folder).persist()
    try:
        model = stage.fit(cached)
    finally:
        cached.unpersist()
    return model.transform(_features(spark, folder)).select(KEY, *FEATURES)


def impute_mean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Missing feature values replaced by the feature's mean over the readings."""
    return _fit_transform(MeanImputer(inputCols=FEATURES), spark, folder)


IMPUTE_MEAN_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id,
  coalesce(Engine_rpm, avg(Engine_rpm) OVER ()) AS Engine_rpm,
  coalesce(Lub_oil_pressure, avg(Lub_oil_pressure) OVER ()) AS Lub_oil_pressure,
  coalesce(Fuel_pressure, avg(Fuel_pressure) OVER ()) AS Fuel_pressure,
  coalesce(Coolant_pressure, avg(Coolant_pressure) OVER ()) AS Coolant_pressure,
  coalesce(lub_oil_temp, avg(lub_oil_temp) OVER ()) AS lub_oil_temp,
  coalesce(Coolant_temp, avg(Coolant_temp) OVER ()) AS Coolant_temp
FROM readings
"""


def winsorize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature clipped to its 1.5-IQR fences fitted on the readings;
    NULLs stay NULL and no row is dropped."""
    return _fit_transform(IqrCapper(inputCols=FEATURES, fold=1.5), spark, folder)


def _clip_sql(source: str, stats: str) -> str:
    cols = ",\n  ".join(
        f"CASE WHEN {c} IS NULL OR {c}_q3 = {c}_q1 THEN {c} "
        f"WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
        f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) "
        f"ELSE {c} END AS {c}" for c in FEATURES)
    return f"SELECT reading_id,\n  {cols}\nFROM {source}, {stats}"


def _quartiles_sql(source: str) -> str:
    return "SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3"
        for c in FEATURES) + f" FROM {source}"


def _scale_sql(source: str) -> str:
    stats = "SELECT " + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES) + \
        f" FROM {source}"
    cols = ",\n  ".join(
        f"({c} - {c}_lo) / CASE WHEN {c}_hi > {c}_lo THEN {c}_hi - {c}_lo ELSE 1 END AS {c}"
        for c in FEATURES)
    return f"SELECT reading_id,\n  {cols}\nFROM {source}, ({stats}) s"


def _impute_sql(source: str) -> str:
    cols = ",\n  ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FEATURES)
    return f"SELECT reading_id,\n  {cols}\nFROM {source}"


WINSORIZE_SQL = "WITH " + READINGS_CTE + ",\nq AS (" + _quartiles_sql("readings") + ")\n" + \
    _clip_sql("readings", "q")


def minmax_scale_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature scaled to [0, 1] by its minimum and maximum."""
    return _fit_transform(RangeScaler(inputCols=FEATURES), spark, folder)


MINMAX_SCALE_SQL = "WITH " + READINGS_CTE + "\n" + _scale_sql("readings")


def fit_feature_prep_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The chained preparation (impute, cap, scale) fitted and applied on all
    readings."""
    return _fit_transform(feature_preparation(FEATURES), spark, folder)


FIT_FEATURE_PREP_SQL = "WITH " + READINGS_CTE + ",\nimputed AS (" + _impute_sql("readings") + \
    "),\nq AS (" + _quartiles_sql("imputed") + "),\ncapped AS (" + _clip_sql("imputed", "q") + \
    ")\n" + _scale_sql("capped")


def serving_order_prep_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed app's order: impute, scale, then clip with raw-unit fences,
    all three stages fitted independently on the raw readings."""
    cached = _features(spark, folder).persist()
    try:
        model = serving_order_preparation(cached, FEATURES)
    finally:
        cached.unpersist()
    return model.transform(_features(spark, folder)).select(KEY, *FEATURES)


def _serving_sql() -> str:
    stats = ("SELECT " + ", ".join(
        f"avg({c}) AS {c}_mu, min({c}) AS {c}_lo, max({c}) AS {c}_hi, "
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3"
        for c in FEATURES) + " FROM readings")
    scaled = ",\n  ".join(
        f"(coalesce({c}, {c}_mu) - {c}_lo) / CASE WHEN {c}_hi > {c}_lo THEN {c}_hi - {c}_lo "
        f"ELSE 1 END AS {c}" for c in FEATURES)
    return ("WITH " + READINGS_CTE + ",\ns AS (" + stats + "),\nscaled AS (SELECT reading_id, s.*, "
            + scaled.replace(" AS ", " AS s_") + " FROM readings, s)\nSELECT reading_id,\n  " +
            ",\n  ".join(
                f"CASE WHEN {c}_q3 = {c}_q1 THEN s_{c} "
                f"WHEN s_{c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
                f"WHEN s_{c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) "
                f"ELSE s_{c} END AS {c}" for c in FEATURES) + "\nFROM scaled")


SERVING_ORDER_PREP_SQL = _serving_sql()


def boxcox_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox transform of engine speed with the likelihood-maximizing lambda."""
    cached = load_readings(spark, folder).select(KEY, "Engine_rpm").persist()
    try:
        model = BoxCox(inputCol="Engine_rpm", outputCol="rpm_boxcox").fit(cached)
    finally:
        cached.unpersist()
    fresh = load_readings(spark, folder).select(KEY, "Engine_rpm")
    return model.transform(fresh).select(KEY, F.lit(model.getLambda()).alias("lambda"),
                                         "rpm_boxcox")


def stratified_split_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading assigned to 'train' or 'test' by an exact stratified 80/20 split."""
    cached = load_readings(spark, folder).select(KEY, LABEL).persist()
    try:
        is_test = split_rule(cached, LABEL, KEY, 0.2, 42)
    finally:
        cached.unpersist()
    return load_readings(spark, folder).select(
        KEY, LABEL, F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def stratified_folds_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading assigned to one of five class-balanced folds."""
    cached = load_readings(spark, folder).select(KEY, LABEL).persist()
    try:
        fold = fold_rule(cached, LABEL, KEY, 5, 42)
    finally:
        cached.unpersist()
    return load_readings(spark, folder).select(KEY, LABEL, fold.alias("fold"))


def capping_box_report(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers after imputing and after capping the imputed values."""
    df = _features(spark, folder).persist()
    try:
        imputed = MeanImputer(inputCols=FEATURES).fit(df).transform(df).persist()
        capped = IqrCapper(inputCols=FEATURES).fit(imputed).transform(imputed)
        a = box_stats(imputed, FEATURES).withColumn("stage", F.lit("imputed"))
        b = box_stats(capped, FEATURES).withColumn("stage", F.lit("capped"))
        imputed.unpersist()
        return a.unionByName(b).select("stage", "column", "q1", "median", "q3",
                                       "whisker_low", "whisker_high", "outliers")
    finally:
        df.unpersist()


def _box_sql(source: str, stage: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{stage}' AS stage, '{c}' AS "column", q1, median, q3,
       min(CASE WHEN {c} >= q1 - 1.5 * (q3 - q1) THEN {c} END) AS whisker_low,
       max(CASE WHEN {c} <= q3 + 1.5 * (q3 - q1) THEN {c} END) AS whisker_high,
       count(CASE WHEN {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM {source}, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                       quantile_cont({c}, 0.75) AS q3 FROM {source}) b
GROUP BY q1, median, q3""" for c in FEATURES)


CAPPING_BOX_REPORT_SQL = ("WITH " + READINGS_CTE + ",\nimputed AS (" + _impute_sql("readings") +
                          "),\nq AS (" + _quartiles_sql("imputed") + "),\ncapped AS (" +
                          _clip_sql("imputed", "q") + ")\n" + _box_sql("imputed", "imputed") +
                          "\nUNION ALL\n" + _box_sql("capped", "capped"))


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns to canonical names; names are matched exactly and
    mapping entries naming absent columns are ignored. Values and types are
    unchanged."""
    mapping = mapping or SOURCE_TO_CANONICAL
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """The readings split into a 'features' part (no label) and a 'label'
    part, both keyed by reading, as two row kinds of one table."""
    df = load_readings(spark, folder)
    nulls = [F.lit(None).cast("double").alias(c) for c in FEATURES]
    features = df.select(KEY, F.lit("features").alias("part"), *FEATURES,
                         F.lit(None).cast("int").alias(LABEL))
    labels = df.select(KEY, F.lit("label").alias("part"), *nulls, F.col(LABEL))
    return features.unionByName(labels)


FEATURES_AND_LABEL_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, 'features' AS part, Engine_rpm, Lub_oil_pressure, Fuel_pressure,
       Coolant_pressure, lub_oil_temp, Coolant_temp, CAST(NULL AS INTEGER) AS Engine_Condition
FROM readings
UNION ALL
SELECT reading_id, 'label', NULL, NULL, NULL, NULL, NULL, NULL, Engine_Condition FROM readings
"""


def select_numeric(df: DataFrame, keys: tuple[str, ...] = (KEY, "vehicle_id")) -> DataFrame:
    """Keep the numeric non-key columns as double, plus the row key.

    Keys and timestamps are never features; the first key present is kept.
    """
    from pyspark.sql.types import NumericType
    kept = [k for k in keys if k in df.columns][:1]
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.select(*kept, *[F.col(c).cast("double").alias(c) for c in numeric])


def select_numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric feature columns of the label-free readings, keyed by reading."""
    return select_numeric(load_readings(spark, folder).drop(LABEL))


SELECT_NUMERIC_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, Engine_rpm, Lub_oil_pressure, Fuel_pressure, Coolant_pressure,
       lub_oil_temp, Coolant_temp FROM readings
"""


def attach_label(features: DataFrame, labels: DataFrame, on: str = KEY) -> DataFrame:
    """Bind separately arriving labels to feature rows of the same key, keeping
    rows present on only one side (a full outer join on the key)."""
    return features.join(labels, on, "full")


def attach_inspection_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Field readings with their current inspection verdict, either side optional."""
    features = load_field_readings(spark, folder).select(KEY, *FEATURES)
    verdicts = current_verdicts(read_table(spark, folder, "inspection_labels"))
    return attach_label(features, verdicts).select(KEY, *FEATURES, LABEL)


FIELD_READINGS_CTE = """
field AS (
  SELECT reading_id, CAST(Engine_rpm AS DOUBLE) AS Engine_rpm,
         CASE WHEN isnan(Lub_oil_pressure) THEN NULL ELSE Lub_oil_pressure END AS Lub_oil_pressure,
         CASE WHEN isnan(Fuel_pressure) THEN NULL ELSE Fuel_pressure END AS Fuel_pressure,
         CASE WHEN isnan(Coolant_pressure) THEN NULL ELSE Coolant_pressure END AS Coolant_pressure,
         CASE WHEN isnan(lub_oil_temp) THEN NULL ELSE lub_oil_temp END AS lub_oil_temp,
         CASE WHEN isnan(Coolant_temp) THEN NULL ELSE Coolant_temp END AS Coolant_temp
  FROM field_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
verdicts AS (
  SELECT reading_id, Engine_Condition FROM inspection_labels
  WHERE Engine_Condition IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id
                             ORDER BY labeled_at DESC NULLS LAST, Engine_Condition DESC) = 1
)"""

ATTACH_LABEL_SQL = "WITH " + FIELD_READINGS_CTE + """
SELECT coalesce(f.reading_id, v.reading_id) AS reading_id, Engine_rpm, Lub_oil_pressure,
       Fuel_pressure, Coolant_pressure, lub_oil_temp, Coolant_temp, v.Engine_Condition
FROM field f FULL OUTER JOIN verdicts v ON f.reading_id = v.reading_id
"""


def parse_requests(requests: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Parse the typed fields of each request into doubles with a status.

    status is 'missing' if any field is NULL or empty, else 'invalid' if any
    field is not a finite number, else 'ok'. For rows that are not 'ok' every
    parsed value is NULL. The projection is narrow, so it suits streams too.
    """
    cols = list(cols or FEATURES)
    others = [c for c in requests.columns if c not in cols]
    # One step each, since later steps use every earlier result several times.
    stripped = requests.select(*others, *[
        F.struct(F.col(c).alias("raw"), strip_white_space(c).alias("text")).alias(c) for c in cols])
    parsed = {c: parse_number(F.col(c)["raw"], F.col(c)["text"]) for c in cols}
    numbers = stripped.select(*others, *[
        F.struct(value.alias("value"), state.alias("state")).alias(c) for c, (value, state) in parsed.items()])
    states = F.array(*[F.col(c)["state"] for c in cols])
    status = (F.when(F.array_contains(states, "missing"), "missing")
              .when(F.array_contains(states, "invalid"), "invalid").otherwise("ok"))
    return numbers.select(*others, status.alias("status"), *[
        F.when(status == "ok", F.col(c)["value"]).alias(c) for c in cols])


def parse_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scoring requests parsed into numbers with a status."""
    requests = distinct_requests(read_table(spark, folder, "score_requests"))
    return parse_requests(requests).select(REQUEST_KEY, "status", *FEATURES)


def _parse_sql_field(c: str) -> str:
    t = f"regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'missing' "
            f"WHEN regexp_full_match({t}, '(?i)nan') THEN 'nan' "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN 'ok' ELSE 'invalid' END AS {c}_state, "
            f"TRY_CAST({t} AS DOUBLE) AS {c}_value")


PARSE_REQUESTS_SQL = """
WITH r AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1
),
p AS (SELECT request_id, """ + ",\n  ".join(_parse_sql_field(c) for c in FEATURES) + """ FROM r),
s AS (
  SELECT *, CASE WHEN """ + " OR ".join(f"{c}_state = 'missing'" for c in FEATURES) + """ THEN 'missing'
                 WHEN """ + " OR ".join(f"{c}_state = 'invalid'" for c in FEATURES) + """ THEN 'invalid'
                 ELSE 'ok' END AS status
  FROM p
)
SELECT request_id, status, """ + ",\n  ".join(
    f"CASE WHEN status = 'ok' AND {c}_state = 'ok' THEN {c}_value END AS {c}" for c in FEATURES) + """
FROM s
"""


def decode_label_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's label with its display text."""
    df = load_readings(spark, folder)
    return df.select(KEY, LABEL, decode_label(LABEL).alias("condition_text"))


DECODE_LABEL_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, Engine_Condition,
       CASE WHEN Engine_Condition IS NULL THEN NULL WHEN Engine_Condition = 1 THEN 'Breakdown'
            ELSE 'Not breakdown' END AS condition_text
FROM readings
"""


def ingest_readings_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the raw labelled readings with an explicit schema, validate them,
    drop re-delivered copies and write the canonical readings table."""
    from enginesense.session import work_dir
    from enginesense.sources.readings import ingest_readings, table_path
    target = target or f"{work_dir(spark, 'readings')}/canonical"
    return ingest_readings(spark, table_path(folder, "engine_readings"), target)


CANONICAL_READINGS_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, vehicle_id, recorded_at, Engine_rpm, Lub_oil_pressure, Fuel_pressure,
       Coolant_pressure, lub_oil_temp, Coolant_temp, Engine_Condition FROM readings
"""

RENAME_COLUMNS_SQL = """
SELECT reading_id, vehicle_id, recorded_at, Engine_rpm, Lub_oil_pressure, Fuel_pressure,
       Coolant_pressure, lub_oil_temp, Coolant_temp, Engine_Condition FROM engine_readings
"""
