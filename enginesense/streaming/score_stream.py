"""Score scoring requests as they arrive, with exactly-once results.

The stream reads request files in arrival order and, per micro-batch, parses
and scores the requests with the saved pipeline (a narrow projection), drops
copies inside the batch, and appends only request ids not yet in the output
table. Progress is checkpointed; if a batch is replayed after a stop, the
anti-join against the output makes the replay add nothing, and a resubmitted
copy that arrives in a later batch adds no row either. No streaming state
grows with the number of requests and no lateness bound is assumed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from enginesense.schema import REQUEST_KEY
from enginesense.sources import storage


def start_request_scoring(spark: SparkSession, source: str, output: str, checkpoint: str,
                          model: PipelineModel, schema: StructType,
                          available_now: bool = True, files_per_trigger: int = 1,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming scorer; returns the running query."""
    from enginesense.plans.serving import score_requests

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if storage.is_file(spark, source):
        # The file source roots a plain path at itself, so a single file is
        # named by a one-alternative glob that keeps its folder as the root.
        name = source.rstrip("/").rsplit("/", 1)[-1]
        source = f"{storage.parent(spark, source)}/{{{name}}}"
    requests = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        scored = score_requests(model, batch.dropDuplicates([REQUEST_KEY]))
        if storage.exists(session, output):
            # A stop during the first batch leaves a folder without data to infer from.
            seen = session.read.schema(scored.schema).parquet(output).select(REQUEST_KEY)
            scored = scored.join(seen, REQUEST_KEY, "left_anti")
        scored.write.mode("append").parquet(output)

    writer = (requests.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"score-requests-{abs(hash(output)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_request_scoring(spark: SparkSession, source: str, output: str, checkpoint: str,
                        model: PipelineModel, schema: StructType) -> DataFrame:
    """Process every request file available now, then return the output table.

    A batch takes as many files as there are cores, so that all of them work.
    """
    query = start_request_scoring(spark, source, output, checkpoint, model, schema,
                                  files_per_trigger=spark.sparkContext.defaultParallelism)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output)
