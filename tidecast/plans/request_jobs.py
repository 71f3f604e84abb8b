"""Jobs that answer forecast requests in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import registry as R
from tidecast.operators import serving as SV
from tidecast.plans.panel_jobs import clean_panel_job
from tidecast.plans.storage import job_folder
from tidecast.sources.requests import explode_request_series, parse_requests
from tidecast.sources.tables import read_table


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_requests(read_table(spark, root, "forecast_requests"))


def parse_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests with defaults filled and resent copies collapsed."""
    return parsed_requests(spark, root)


def explode_request_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows of every well-formed request series."""
    return explode_request_series(parsed_requests(spark, root))


def validate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Route and status of every request."""
    return SV.validate_requests(parsed_requests(spark, root), clean_panel_job(spark, root))


def _serve(spark, root, env="prod", model_name=None, requests: DataFrame | None = None):
    parsed = requests if requests is not None else parsed_requests(spark, root)
    events = read_table(spark, root, "alias_events")
    runs = read_table(spark, root, "runs")
    resolved = R.resolve_models(parsed, events, runs, env, model_name)
    return parsed, SV.serve(parsed, clean_panel_job(spark, root), resolved, fixed_chain())


def serve_forecasts_job(spark: SparkSession, root: str, env: str = "prod",
                        model_name: str | None = None) -> DataFrame:
    """Answer every request; rejected ones keep their status.  Responses are
    written keyed by request id (one folder of files clustered by id)."""
    _, (responses, _) = _serve(spark, root, env, model_name)
    path = f"{job_folder(spark, root, 'responses')}/responses"
    (responses.repartition("request_id").sortWithinPartitions("request_id", "step")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def pack_responses_job(spark: SparkSession, root: str, env: str = "prod",
                       model_name: str | None = None) -> DataFrame:
    """Response documents of answered requests."""
    parsed, (responses, histories) = _serve(spark, root, env, model_name)
    return SV.pack_responses(responses, parsed, histories)
