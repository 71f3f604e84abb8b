"""Requests that are sent again, before and after a restart of the stream."""

from pyspark.sql import functions as F

from tidecast.plans.panel_jobs import clean_panel_job
from tidecast.plans.request_jobs import serve_forecasts_job
from tidecast.sources.tables import read_table
from tidecast.streaming.requests_stream import RESPONSE_COLUMNS, start_request_stream


def test_resent_requests_are_answered_once(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    requests, landing = read_table(spark, root, "forecast_requests"), tmp_path / "landing"
    half = F.crc32("request_id") % 2
    clean, events, runs = clean_panel_job(spark, root), read_table(spark, root, "alias_events"), read_table(spark, root, "runs")

    def run():
        start_request_stream(spark, f"{landing}/*", str(tmp_path / "answers"), str(tmp_path / "progress"), clean, events, runs).awaitTermination()
        return spark.read.parquet(str(tmp_path / "answers")).select(*RESPONSE_COLUMNS)

    requests.where(half == 0).write.parquet(str(landing / "first"))
    first = sorted(map(str, run().collect()))
    requests.write.parquet(str(landing / "all-again"))
    everything = sorted(map(str, run().collect()))
    assert set(first) < set(everything)
    assert everything == sorted(map(str, serve_forecasts_job(spark, root).select(*RESPONSE_COLUMNS).collect()))
