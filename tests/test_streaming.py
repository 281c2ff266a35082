"""The streaming scorer: restart without loss or repeats, late copies add
nothing, and the final table equals the batch result."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from enginesense.operators.models.boosting import BoostedStumps
from enginesense.operators.prep import feature_preparation
from enginesense.plans.serving import score_requests
from enginesense.schema import FEATURES, LABEL
from enginesense.sources.readings import distinct_requests, load_readings, read_table
from enginesense.streaming.score_stream import run_request_scoring


def _model(spark, folder):
    readings = load_readings(spark, folder)
    prep = feature_preparation(FEATURES).fit(readings)
    clf = BoostedStumps(featureCols=FEATURES, labelCol=LABEL, numRounds=3).fit(prep.transform(readings))
    return PipelineModel(stages=[*prep.stages, clf])


def test_stream_equals_batch_after_restart(spark, small, tmp_dir):
    model = _model(spark, small)
    requests = read_table(spark, small, "score_requests")
    schema = requests.schema
    # Three arrival files in request order (a small table, so one window is fine).
    ordered = requests.withColumn("_part", F.ntile(3).over(Window.orderBy("request_id")))
    source = os.path.join(tmp_dir, "incoming")
    output = os.path.join(tmp_dir, "scored")
    checkpoint = os.path.join(tmp_dir, "checkpoint")

    def drop_file(part, name):
        """Write one arrival file and place it in the watched folder."""
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(tmp_dir, name))
        for f in os.listdir(os.path.join(tmp_dir, name)):
            if f.endswith(".parquet"):
                os.makedirs(source, exist_ok=True)
                os.replace(os.path.join(tmp_dir, name, f), os.path.join(source, f"{name}.parquet"))

    drop_file(1, "first")
    run_request_scoring(spark, source, output, checkpoint, model, schema)
    after_first = spark.read.parquet(output).count()
    drop_file(2, "second")
    drop_file(3, "third")
    drop_file(1, "first-copy")  # a resubmitted copy of the first batch
    result = run_request_scoring(spark, source, output, checkpoint, model, schema)
    batch = score_requests(model, distinct_requests(requests))
    got = sorted(tuple(r) for r in result.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert 0 < after_first < len(want)
    assert got == want
    assert result.select("request_id").distinct().count() == result.count()


def test_a_batch_takes_several_files(spark, small, tmp_dir):
    model = _model(spark, small)
    requests = read_table(spark, small, "score_requests")
    source, checkpoint = os.path.join(tmp_dir, "incoming"), os.path.join(tmp_dir, "checkpoint")
    requests.repartition(4).write.parquet(source)
    result = run_request_scoring(spark, source, os.path.join(tmp_dir, "scored"), checkpoint, model, requests.schema)
    assert result.count() == distinct_requests(requests).count()
    assert [f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()] == ["0"]
