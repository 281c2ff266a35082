"""Physical plans: scoring is one narrow projection, scans read only the
columns they need, and filters reach the Parquet reader."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from enginesense.operators.models.boosting import BoostedStumps
from enginesense.operators.prep import feature_preparation
from enginesense.schema import FEATURES, KEY, LABEL
from enginesense.sources.readings import load_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_narrow(spark, small):
    readings = load_readings(spark, small)
    prep = feature_preparation(FEATURES).fit(readings)
    clf = BoostedStumps(featureCols=FEATURES, labelCol=LABEL, numRounds=3).fit(prep.transform(readings))
    model = PipelineModel(stages=[*prep.stages, clf])
    raw = spark.read.parquet(os.path.join(small, "field_readings.parquet"))
    plan = _plan(model.transform(raw).select(KEY, "prediction"))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_and_pushes(spark, small):
    # Key filters pass the de-duplication on the key and reach the reader; a
    # filter on a feature stays above it, since only the key identifies copies.
    df = load_readings(spark, small).where(F.col(KEY) > 1000000000500).select(KEY, "Engine_rpm")
    plan = _plan(df)
    assert "GreaterThan(reading_id,1000000000500)" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert plan.split("ReadSchema: ")[1].split("\n")[0] == "struct<reading_id:bigint,Engine_rpm:bigint>"
