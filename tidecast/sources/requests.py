"""Forecast requests: defaults, collapsing resent copies and series rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidecast.functions.dates import parse_trade_date
from tidecast.sources.tables import REQUESTS_SCHEMA


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with defaults filled: signature and ticker 'NA',
    past_horizon 1, model 'default'.  Resent copies are identical, so any copy
    stands for all; the aggregate combines copies map-side."""
    cols = [c for c in requests.columns if c != "request_id"]
    one = requests.groupBy("request_id").agg(*[F.any_value(c).alias(c) for c in cols])
    return one.select(
        "request_id", "received_at",
        F.coalesce("signature_name", F.lit("NA")).alias("signature_name"),
        F.coalesce("ticker", F.lit("NA")).alias("ticker"),
        F.coalesce("past_horizon", F.lit(1)).alias("past_horizon"),
        F.coalesce("model_id", F.lit("default")).alias("model_id"),
        "series",
        F.size("series.date").alias("n_dates"),
        F.size("series.close").alias("n_closes"),
    ).select(
        "request_id", "received_at", "signature_name", "ticker", "past_horizon", "model_id", "series",
        F.when(F.col("series.date").isNotNull(), F.col("n_dates")).cast("int").alias("n_dates"),
        F.when(F.col("series.close").isNotNull(), F.col("n_closes")).cast("int").alias("n_closes"),
    )


def all_dates_valid(series_dates) -> F.Column:
    """True when every date string parses under the quote-date rule."""
    return F.forall(series_dates, lambda d: parse_trade_date(d).isNotNull())


def well_formed(parsed: DataFrame) -> F.Column:
    """Both arrays present, equal lengths and every date parseable."""
    return (
        F.col("series.date").isNotNull() & F.col("series.close").isNotNull()
        & (F.col("n_dates") == F.col("n_closes"))
        & all_dates_valid(F.col("series.date"))
    )


def explode_request_series(parsed: DataFrame) -> DataFrame:
    """One row per array position of well-formed series: pos from 1, parsed
    trading day and close (nulls kept), in the order sent."""
    rows = parsed.where(well_formed(parsed)).select(
        "request_id", "ticker",
        F.posexplode(F.arrays_zip(F.col("series.date").alias("d"), F.col("series.close").alias("c"))),
    )
    return rows.select(
        "request_id", "ticker", (F.col("pos") + 1).cast("int").alias("pos"),
        parse_trade_date(F.col("col.d")).alias("date"), F.col("col.c").alias("close"),
    )


def load_json_requests(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Requests from JSON files, one object a line, plain or gzip-compressed.

    One row per request_id with the defaults of :func:`parse_requests`; a series
    without both arrays is null.  Lines that aren't objects of the declared form
    with a request_id are written to ``quarantine`` with their text."""
    declared = StructType([*REQUESTS_SCHEMA.fields, StructField("misfit", StringType())])
    read = F.from_json("value", declared, {"columnNameOfCorruptRecord": "misfit"})
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("document"), read.alias("r")).select("document", "r.*")
    fits = F.col("misfit").isNull() & F.col("request_id").isNotNull()
    lines.where(~fits).select("document").write.mode("append").parquet(quarantine)
    whole = F.col("series.date").isNotNull() | F.col("series.close").isNotNull()
    requests = lines.where(fits).drop("document", "misfit")
    return parse_requests(requests.withColumn("series", F.when(whole, F.col("series")))).drop("n_dates", "n_closes")
