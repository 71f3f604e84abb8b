"""Stream landed quote lines into the keyed panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.plans.storage import checkpoint_root, state_folder
from tidecast.sources.keyed_table import KeyedPanel
from tidecast.sources.tables import QUOTES_SCHEMA, stream_source, table_path


def start_quote_stream(spark: SparkSession, source: str, panel: KeyedPanel, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start a query that merges every micro-batch of quote lines into the
    keyed panel.  No watermark drops late lines: the merge keeps the line
    with the greatest fetched_at per key, whenever it arrives, and replaying
    a batch after a stop leaves the panel unchanged."""
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_source(spark, source))

    def merge(batch: DataFrame, epoch: int) -> None:
        panel.merge(batch)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_quotes_to_panel(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Consume everything available at ``source`` and return the panel."""
    checkpoint_root(spark)
    panel = KeyedPanel(spark, f"{folder}/panel")
    query = start_quote_stream(spark, source, panel, f"{folder}/progress")
    query.awaitTermination()
    return panel.read()


def stream_quotes_to_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """The quote panel kept current from the landed quotes read as a stream."""
    return stream_quotes_to_panel(spark, table_path(root, "quotes"), state_folder(spark, root, "quote_stream"))
