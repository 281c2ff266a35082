"""The served breakdown model: training, persistence and scoring.

``train_breakdown_model`` prepares the readings, tunes boosted stumps by
cross-validated F1, refits the winner and saves the preparation stages, the
full scoring pipeline, the search results and the test confusion matrix in a
model folder. The scoring jobs load that folder and apply the pipeline as one
narrow projection, to requests typed into a form (with a parse status), to
field readings, and to field readings that later received inspection
verdicts.

A model folder is identified by a digest of the training table, so scoring
jobs reuse a model trained on the same input instead of training again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.functions.columns import decode_label
from enginesense.operators.metrics import confusion_matrix
from enginesense.operators.models.boosting import BoostedStumpsModel, tune_boosted_stumps
from enginesense.operators.prep import IqrCapperModel, MeanImputerModel, RangeScalerModel
from enginesense.operators.split import fold_rule
from enginesense.plans.modeling import SPLIT_SEED, prepare_holdout, stumps
from enginesense.plans.preparation import parse_requests
from enginesense.plans.tuning import ranked
from enginesense.schema import FEATURES, KEY, LABEL, REQUEST_KEY
from enginesense.session import shared_path, work_dir
from enginesense.sources import storage
from enginesense.sources.readings import (
    current_verdicts,
    distinct_requests,
    load_field_readings,
    load_readings,
    read_table,
    table_path,
)

# Search space of the served model: boosting rounds and learning rates.
SERVED_ROUNDS = [50, 100, 150]
SERVED_RATES = [0.1, 0.5, 1.0]
SERVED_FOLDS = 3

STAGE_NAMES = ["imputer", "capper", "scaler"]


# Session setting that names a lasting folder for served models.
MODELS_KEY = "spark.enginesense.models.dir"


def served_model_dir(spark: SparkSession, folder: str) -> str:
    """The model folder for the readings in ``folder`` (not created).

    It lies in the folder that the setting ``spark.enginesense.models.dir``
    names, where later applications find it again. Without that setting it lies
    below the checkpoint folder and serves this application only.
    """
    digest = storage.fingerprint(spark, table_path(folder, "engine_readings"))
    lasting = spark.conf.get(MODELS_KEY, None)
    return f"{lasting.rstrip('/')}/{digest}" if lasting else shared_path(spark, "served-models", digest)


def _ready(model_dir: str) -> str:
    return f"{model_dir}/_READY"


def save_preparation(preparation: PipelineModel, path: str) -> None:
    """Save the imputer, capper and scaler as three stage folders."""
    for name, stage in zip(STAGE_NAMES, preparation.stages):
        stage.write().overwrite().save(f"{path}/{name}")


def load_preparation(spark: SparkSession, path: str) -> PipelineModel:
    """Load the three preparation stages saved by :func:`save_preparation`."""
    kinds = (MeanImputerModel, IqrCapperModel, RangeScalerModel)
    return PipelineModel(stages=[kind.read().session(spark).load(f"{path}/{name}")
                                 for kind, name in zip(kinds, STAGE_NAMES)])


def load_served_model(model_dir: str) -> PipelineModel:
    """The saved scoring pipeline: preparation stages then the classifier."""
    return PipelineModel.load(f"{model_dir}/model")


def train_breakdown_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train, tune, refit, evaluate and save the served model.

    Returns one row per test reading with the saved model's prediction and
    its text. The model folder also receives the three preparation stages,
    the search results per grid point and the test confusion matrix.
    """
    model_dir = model_dir or served_model_dir(spark, folder)
    h = prepare_holdout(spark, folder)
    try:
        fold = fold_rule(h.train, LABEL, KEY, SERVED_FOLDS, SPLIT_SEED)
        train = h.train.withColumn("_fold", fold)
        results, best, refitted = tune_boosted_stumps(train, FEATURES, LABEL, "_fold",
                                                      SERVED_ROUNDS, SERVED_RATES)
    finally:
        h.release()
    params = stumps(results[best]["rounds"], results[best]["rate"])
    classifier = BoostedStumpsModel.from_stumps(refitted, params)
    pipeline = PipelineModel(stages=[*h.preparation.stages, classifier])
    save_preparation(h.preparation, f"{model_dir}/preparation")
    pipeline.write().overwrite().save(f"{model_dir}/model")
    saved = load_served_model(model_dir)
    test_raw = load_readings(spark, folder).select(KEY, *FEATURES, LABEL).where(h.is_test)
    scored = saved.transform(test_raw)
    counts = f"{model_dir}/test_confusion"
    confusion_matrix(scored, LABEL, "prediction").write.mode("overwrite").parquet(counts)
    rows = {(r["actual"], r["predicted"]): r["rows"] for r in spark.read.parquet(counts).collect()}
    wrong = rows[0, 1] + rows[1, 0]
    test_f1 = 2 * rows[1, 1] / (2 * rows[1, 1] + wrong) if rows[1, 1] else 0.0
    ranks = ranked([r["mean_f1"] for r in results])
    spark.createDataFrame(
        [(r["rounds"], float(r["rate"]), True, r["mean_f1"], rank, test_f1 if rank == 1 else None)
         for r, rank in zip(results, ranks)],
        "n_estimators int, learning_rate double, valid boolean, cv_f1 double, rank int, test_f1 double",
    ).write.mode("overwrite").parquet(f"{model_dir}/search")
    storage.touch(spark, _ready(model_dir))
    return scored.select(KEY, LABEL, F.col("prediction").cast("int").alias("prediction"),
                         decode_label("prediction").alias("condition_text"))


def ensure_served_model(spark: SparkSession, folder: str) -> str:
    """The model folder for ``folder``'s readings, training it if needed."""
    model_dir = served_model_dir(spark, folder)
    if not storage.exists(spark, _ready(model_dir)):
        train_breakdown_model(spark, folder, model_dir)
    return model_dir


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Parse and score requests; rows whose status is not 'ok' get NULLs."""
    scored = model.transform(parse_requests(requests))
    ok = F.col("status") == "ok"
    prediction = F.when(ok, F.col("prediction").cast("int"))
    return scored.select(REQUEST_KEY, "status", prediction.alias(LABEL),
                         decode_label(prediction).alias("condition_text"))


def score_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """reading_id, predicted condition and its text for unlabelled readings."""
    scored = model.transform(readings)
    return scored.select(KEY, F.col("prediction").cast("int").alias(LABEL),
                         decode_label("prediction").alias("condition_text"))


def score_requests_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score the distinct scoring requests with the saved model and write the
    results table; every request is kept with its parse status."""
    model = load_served_model(ensure_served_model(spark, folder))
    requests = distinct_requests(read_table(spark, folder, "score_requests"))
    output = output or work_dir(spark, "scored-requests")
    score_requests(model, requests).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def score_field_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predict the condition of the distinct field readings and write them."""
    model = load_served_model(ensure_served_model(spark, folder))
    output = output or work_dir(spark, "field-predictions")
    score_readings(model, load_field_readings(spark, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def evaluate_on_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of current inspection verdicts against the saved
    model's predictions for the same field readings."""
    model = load_served_model(ensure_served_model(spark, folder))
    predicted = score_readings(model, load_field_readings(spark, folder)) \
        .select(KEY, F.col(LABEL).alias("predicted"))
    verdicts = current_verdicts(read_table(spark, folder, "inspection_labels")) \
        .select(KEY, F.col(LABEL).alias("actual"))
    matched = predicted.join(verdicts, KEY)
    return confusion_matrix(matched, "actual", "predicted")


def save_load_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the chained preparation on all readings, save its three stages,
    reload them in a new session and transform the readings with them."""
    from enginesense.operators.prep import feature_preparation
    readings = load_readings(spark, folder).select(KEY, *FEATURES).persist()
    try:
        preparation = feature_preparation(FEATURES).fit(readings)
    finally:
        readings.unpersist()
    path = work_dir(spark, "preparation")
    save_preparation(preparation, path)
    fresh = spark.newSession()
    reloaded = load_preparation(fresh, path)
    return reloaded.transform(load_readings(fresh, folder).select(KEY, *FEATURES))


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train 50 rounds of boosted stumps on prepared training rows, save the
    model with its preparation, reload it in a new session and score the
    test rows with the reloaded copy."""
    h = prepare_holdout(spark, folder)
    try:
        model = stumps(50).fit(h.train)
    finally:
        h.release()
    path = work_dir(spark, "model")
    PipelineModel(stages=[*h.preparation.stages, model]).write().overwrite().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    test_raw = load_readings(fresh, folder).select(KEY, *FEATURES, LABEL).where(h.is_test)
    return reloaded.transform(test_raw).select(
        KEY, LABEL, F.col("prediction").cast("int").alias("prediction"))


def score_request_stream(spark: SparkSession, folder: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Score the scoring requests of ``folder`` as a stream and return the
    final output table, which equals the batch result."""
    from enginesense.streaming.score_stream import run_request_scoring
    model = load_served_model(ensure_served_model(spark, folder))
    source = table_path(folder, "score_requests")
    schema = spark.read.parquet(source).schema
    base = work_dir(spark, "request-stream")
    return run_request_scoring(spark, source, output or f"{base}/output",
                               checkpoint or f"{base}/checkpoint", model, schema)


def tune_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """The served model's grid search (rounds × learning rate by three-fold
    F1 of the breakdown class), as recorded when the winner was saved."""
    model_dir = ensure_served_model(spark, folder)
    return spark.read.parquet(f"{model_dir}/search")
