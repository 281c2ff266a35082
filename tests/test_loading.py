"""Loading and profiling of readings whose shape differs from the usual one."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from enginesense.operators.stats import associations
from enginesense.plans.profiling import profile_table
from enginesense.schema import COLUMNS
from enginesense.sources.readings import load_readings, read_readings_csv, read_table, write_readings_csv


def test_csv_columns_are_bound_by_name(spark, small, tmp_dir):
    raw = read_table(spark, small, "engine_readings")
    moved = raw.select(F.lit("x").alias("note"), *reversed(raw.columns))
    write_readings_csv(moved, f"{tmp_dir}/moved")
    got, want = read_readings_csv(spark, f"{tmp_dir}/moved"), load_readings(spark, small)
    assert set(got.select(*want.columns).collect()) == set(want.collect())


def test_associations_with_many_categories(spark):
    # Made-up rows: every value of ``key`` occurs twice and fixes ``half``.
    df = spark.range(1000).select((F.col("id") % 500).alias("key"), (F.col("id") % 2).alias("half"),
                                  (F.col("id") % 500).cast("double").alias("x"))
    got = {(r.col_a, r.col_b): r.value for r in associations(df, ["x"], ["key", "half"]).collect()}
    assert math.isclose(got["key", "x"], 1.0)
    assert math.isclose(got["half", "key"], 1.0)
    # H(key) - H(key|half) over H(key)
    assert math.isclose(got["key", "half"], math.log(2) / math.log(500))


def test_profile_of_distinct_values(spark, small):
    df = load_readings(spark, small).withColumn("Coolant_temp", F.col("reading_id").cast("double"))
    modes = profile_table(df, COLUMNS).where("column = 'Coolant_temp' and statistic like 'mode_%'")
    assert modes.count() == df.count()
    first = modes.where("statistic = 'mode_1'").first()
    assert first.value == df.agg(F.min("Coolant_temp")).first()[0]
