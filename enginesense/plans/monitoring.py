"""What the served model says about the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.functions.columns import seeded_hash
from enginesense.operators.drift import distribution_drift
from enginesense.operators.rank import with_positions, with_running_totals
from enginesense.operators.split import split_rule
from enginesense.plans.modeling import SPLIT_SEED, TEST_SIZE
from enginesense.plans.serving import ensure_served_model, load_served_model, score_readings
from enginesense.schema import FEATURES, KEY, LABEL, RECORDED_AT
from enginesense.sources.readings import load_field_readings, load_readings, read_table

# A vehicle's readings are spread over so many tasks when they meet its latest state.
SPREAD = 8


def current_conditions(predicted: DataFrame) -> DataFrame:
    """Each vehicle's latest predicted condition, and since when it has held.

    ``predicted`` has one row per reading with ``vehicle_id``, ``recorded_at``,
    the reading's id and its predicted condition. Readings without a vehicle
    are left out; those of the same time are ordered by id. Two aggregates do
    the work, so no vehicle's readings have to be sorted in one task: the first
    finds the last reading of each condition, the second the first reading
    after the last one of the other condition.
    """
    rows = predicted.where("vehicle_id is not null").select(
        "vehicle_id", F.struct("recorded_at", KEY).alias("at"), F.col(LABEL).alias("condition"))
    last = lambda condition: F.max(F.when(F.col("condition") == condition, F.col("at")))
    states = rows.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("condition") == 1).alias("breakdowns"),
        F.max("at").alias("latest"), last(0).alias("last_0"), last(1).alias("last_1"))
    broken = F.coalesce(F.col("last_1") == F.col("latest"), F.lit(False))
    states = states.select("vehicle_id", "readings", "breakdowns", "latest", broken.cast("int").alias(LABEL),
                           F.when(broken, F.col("last_0")).otherwise(F.col("last_1")).alias("other"))
    part = F.pmod(F.xxhash64("at"), F.lit(SPREAD)).cast("int")
    since = (rows.select("vehicle_id", "at", part.alias("part"))
             .join(states.select("vehicle_id", "other", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")),
                   ["vehicle_id", "part"])
             .where("other is null or at > other")
             .groupBy("vehicle_id").agg(F.min("at.recorded_at").alias("condition_since")))
    return states.join(since, "vehicle_id").select(
        "vehicle_id", "readings", "breakdowns", F.col(f"latest.{KEY}").alias("last_reading_id"),
        F.col("latest.recorded_at").alias("last_recorded_at"), LABEL, "condition_since")


def vehicle_status(spark: SparkSession, folder: str) -> DataFrame:
    """The current condition of every vehicle with field readings, by the served model."""
    model = load_served_model(ensure_served_model(spark, folder))
    readings = load_field_readings(spark, folder)
    predicted = score_readings(model, readings).select(KEY, LABEL)
    return current_conditions(readings.select(KEY, "vehicle_id", "recorded_at").join(predicted, KEY))


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's field readings lie from the labelled ones, sensor by sensor."""
    utc = F.to_utc_timestamp(RECORDED_AT, F.current_timezone())
    field = load_field_readings(spark, folder).withColumn("month", F.trunc(utc, "month"))
    return distribution_drift(field, load_readings(spark, folder), FEATURES, "month")


SENSOR_DRIFT_SQL = """
WITH labelled AS (
  SELECT feature, value FROM (SELECT DISTINCT ON (reading_id) {features} FROM engine_readings)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({names}))),
field AS (
  SELECT month, feature, value
  FROM (SELECT DISTINCT ON (reading_id) date_trunc('month', recorded_at)::DATE AS month, {features} FROM field_readings)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({names}))),
past AS (SELECT feature, avg((value IS NULL)::INT) AS labelled_missing_share, avg(value) AS labelled_mean
         FROM labelled GROUP BY feature),
months AS (SELECT month, feature, count(*) AS readings, avg((value IS NULL)::INT) AS missing_share, avg(value) AS mean
           FROM field GROUP BY month, feature),
points AS (SELECT DISTINCT m.month, feature, value FROM months m
           JOIN (SELECT * FROM labelled UNION ALL SELECT feature, value FROM field) USING (feature)
           WHERE value IS NOT NULL),
steps AS (SELECT month, feature, value,
            coalesce(f.n, 0) AS f, coalesce(l.n, 0) AS l FROM points
          LEFT JOIN (SELECT month, feature, value, count(*) AS n FROM field GROUP BY ALL) f USING (month, feature, value)
          LEFT JOIN (SELECT feature, value, count(*) AS n FROM labelled GROUP BY ALL) l USING (feature, value)),
shares AS (SELECT month, feature,
             sum(f) OVER upto / nullif(sum(f) OVER whole, 0) - sum(l) OVER upto / nullif(sum(l) OVER whole, 0) AS gap
           FROM steps WINDOW upto AS (PARTITION BY month, feature ORDER BY value),
                             whole AS (PARTITION BY month, feature))
SELECT month, feature, readings, missing_share, mean, labelled_missing_share, labelled_mean, distance
FROM months JOIN past USING (feature)
LEFT JOIN (SELECT month, feature, max(abs(gap)) AS distance FROM shares GROUP BY month, feature) USING (month, feature)
""".format(names=", ".join(FEATURES), features=", ".join(
    f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in FEATURES))


def held_out_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled readings that the served model was tested on."""
    readings = load_readings(spark, folder).select(KEY, *FEATURES, LABEL)
    return readings.where(split_rule(readings, LABEL, KEY, TEST_SIZE, SPLIT_SEED))


def threshold_costs(scored: DataFrame) -> DataFrame:
    """What an alarm from each score on would catch, miss and raise for nothing.

    ``scored`` has a ``score`` and the true label. One row per distinct score.
    """
    counts = scored.groupBy("score").agg(F.count("*").alias("alarms"), F.count_if(F.col(LABEL) == 1).alias("caught"))
    upto = with_running_totals(counts.withColumn("fall", -F.col("score")), [], "fall", ["alarms", "caught"])
    total = counts.agg(F.sum("alarms").alias("rows"), F.sum("caught").alias("broken")).first()
    rows, broken = total["rows"] or 0, total["broken"] or 0
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    alarms, caught = F.col("upto_alarms"), F.col("upto_caught")
    return upto.select(
        F.col("score").alias("threshold"), alarms.alias("alarms"), caught.alias("caught"),
        (F.lit(broken) - caught).alias("missed"), ratio(caught, alarms).alias("precision"),
        ratio(caught, F.lit(broken)).alias("recall"),
        ratio(alarms - caught, F.lit(rows - broken)).alias("false_alarm_rate"))


def alarm_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The costs of every alarm threshold of the served model, on its test readings."""
    model = load_served_model(ensure_served_model(spark, folder))
    return threshold_costs(model.transform(held_out_readings(spark, folder)).select("score", LABEL))


def shuffled_accuracies(model, readings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """How much accuracy a model loses when one feature's values are shuffled among the readings.

    Readings are put in a random order that depends on their ids and the seed
    alone. Each in turn takes a feature's value from the next one, the last
    from the first. All features are judged in one pass.
    """
    placed = with_positions(readings.select(KEY, *FEATURES, LABEL), [seeded_hash(seed, KEY), F.col(KEY)])
    rows = placed.count()
    others = placed.select(F.pmod(F.col("position") - 1, F.lit(max(rows, 1))).alias("position"),
                           *[F.col(c).alias(f"other_{c}") for c in FEATURES])
    variant = lambda f: F.struct(F.lit(f).alias("feature"), *[
        F.col(f"other_{c}" if c == f else c).alias(c) for c in FEATURES])
    tried = placed.join(others, "position").select(
        KEY, LABEL, F.inline(F.array(*[variant(f) for f in ["", *FEATURES]])))
    right = {r["feature"]: r["right"] for r in model.transform(tried).groupBy("feature").agg(
        F.count_if(F.col("prediction") == F.col(LABEL)).alias("right")).collect()}
    found = sorted((right[f] - right[""], f) for f in FEATURES) if rows else []
    return readings.sparkSession.createDataFrame(
        [(f, right[""] / rows, right[f] / rows, -lost / rows, rank) for rank, (lost, f) in enumerate(found, 1)],
        "feature string, accuracy double, shuffled_accuracy double, importance double, rank int")


def sensor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The sensors in the order in which the served model depends on them."""
    model = load_served_model(ensure_served_model(spark, folder))
    return shuffled_accuracies(model, held_out_readings(spark, folder))


def vehicles_to_inspect(predicted: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Vehicles with predicted breakdowns since their last inspection, most urgent first.

    ``predicted`` is as in ``current_conditions``; ``verdicts`` has the rows of
    the inspections; undetermined ones don't count. A vehicle that was never
    inspected is judged by all its readings. Repeated verdicts change nothing.
    """
    rows = predicted.where("vehicle_id is not null").select("vehicle_id", KEY, RECORDED_AT, LABEL)
    filed = (verdicts.where(F.col(LABEL).isNotNull()).groupBy(KEY).agg(F.max("labeled_at").alias("filed")))
    inspected = (rows.select(KEY, "vehicle_id").join(filed, KEY)
                 .groupBy("vehicle_id").agg(F.max("filed").alias("last_inspected_at"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    part = F.pmod(F.xxhash64(KEY), F.lit(SPREAD)).cast("int")
    broken = F.col(LABEL) == 1
    queue = (rows.withColumn("part", part).join(inspected, ["vehicle_id", "part"], "left")
             .where(f"last_inspected_at is null or {RECORDED_AT} > last_inspected_at")
             .groupBy("vehicle_id").agg(
                 F.max("last_inspected_at").alias("last_inspected_at"), F.count("*").alias("open_readings"),
                 F.count_if(broken).alias("open_breakdowns"),
                 F.min(F.when(broken, F.col(RECORDED_AT))).alias("first_breakdown_at"))
             .where("open_breakdowns > 0"))
    ranked = with_positions(queue, [F.desc("open_breakdowns"), F.col("first_breakdown_at"), F.col("vehicle_id")])
    return ranked.withColumn("position", F.col("position") + 1)


def inspection_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicles to inspect next, by the served model and the inspections so far."""
    model = load_served_model(ensure_served_model(spark, folder))
    readings = load_field_readings(spark, folder)
    predicted = readings.select(KEY, "vehicle_id", RECORDED_AT).join(score_readings(model, readings).select(KEY, LABEL), KEY)
    return vehicles_to_inspect(predicted, read_table(spark, folder, "inspection_labels"))
