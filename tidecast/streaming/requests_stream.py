"""Answer forecast requests continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import registry as R
from tidecast.operators import serving as SV
from tidecast.plans.panel_jobs import clean_panel_job
from tidecast.plans.storage import checkpoint_root, state_folder
from tidecast.sources.requests import parse_requests
from tidecast.sources.tables import REQUESTS_SCHEMA, read_table, stream_source, table_path

RESPONSE_COLUMNS = ("request_id", "status", "model_run_id", "step", "date", "returns", "close")


def _answered_before(spark: SparkSession, store: str, epoch: int) -> DataFrame:
    """Ids answered by earlier batches.  Only a missing store means none: any
    other fault has to stop the batch, or its answers would repeat."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "request_id string")
    answers = spark.read.schema("request_id string, epoch long").parquet(store)
    return answers.where(F.col("epoch") < epoch).select("request_id").distinct()


def start_request_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                         clean: DataFrame, events: DataFrame, runs: DataFrame, env: str = "prod",
                         model_name: str | None = None, model=None, available_now: bool = True):
    """Each micro-batch: collapse copies, drop request ids answered by earlier
    batches, answer the rest and write them as the batch's own partition.
    A replayed batch rewrites only its partition with the same answers."""
    model = model or fixed_chain()
    requests = spark.readStream.schema(REQUESTS_SCHEMA).parquet(stream_source(spark, source))

    def answer(batch: DataFrame, epoch: int) -> None:
        parsed = parse_requests(batch)
        fresh = parsed.join(_answered_before(spark, store, epoch), "request_id", "left_anti")
        resolved = R.resolve_models(fresh, events, runs, env, model_name)
        responses, _ = SV.serve(fresh, clean, resolved, model)
        (responses.select(*RESPONSE_COLUMNS).withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(store))

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_forecast_requests_job(spark: SparkSession, root: str, env: str = "prod",
                                 model_name: str | None = None) -> DataFrame:
    """Serve the landed requests read as a stream; every request id answered once."""
    checkpoint_root(spark)
    folder = state_folder(spark, root, "request_stream")
    clean = clean_panel_job(spark, root)
    query = start_request_stream(
        spark, table_path(root, "forecast_requests"), f"{folder}/responses", f"{folder}/progress",
        clean, read_table(spark, root, "alias_events"), read_table(spark, root, "runs"), env, model_name)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/responses").select(*RESPONSE_COLUMNS)
