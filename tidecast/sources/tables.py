"""Declared schemas of the landed tables and a schema-enforcing reader.

Reading with a declared schema (rather than inferring it) keeps column types
stable across files and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

S, D, L, I, B, T, DT = (StringType(), DoubleType(), LongType(), IntegerType(), BooleanType(),
                        TimestampType(), DateType())


def schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


QUOTES_SCHEMA = schema(
    ("seq", L), ("ticker", S), ("date", S), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", L), ("dividends", D), ("stock_splits", D),
    ("brand_name", S), ("industry_tag", S), ("country", S), ("source", S),
    ("fetched_at", T),
)

UNIVERSE_SCHEMA = schema(
    ("ticker", S), ("brand_name", S), ("country", S), ("industry_tag", S), ("added_at", T)
)

SERIES_TYPE = StructType([StructField("date", ArrayType(S)), StructField("close", ArrayType(D))])

REQUESTS_SCHEMA = schema(
    ("request_id", S), ("received_at", T), ("signature_name", S), ("ticker", S),
    ("past_horizon", I), ("model_id", S), ("series", SERIES_TYPE),
)

RUNS_SCHEMA = schema(
    ("run_id", S), ("experiment", S), ("started_at", T), ("active", B),
    ("params", MapType(S, S)), ("tags", MapType(S, S)), ("metrics", MapType(S, D)),
)

ALIAS_EVENTS_SCHEMA = schema(
    ("event_id", L), ("model_name", S), ("alias", S), ("run_id", S), ("version", I),
    ("bundle_uri", S), ("changed_at", T),
)

GRID_FACTORS_SCHEMA = schema(
    ("grid", S), ("position", I), ("factor", S), ("levels", ArrayType(S))
)

SCHEMAS: dict[str, StructType] = {
    "quotes": QUOTES_SCHEMA,
    "universe": UNIVERSE_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "alias_events": ALIAS_EVENTS_SCHEMA,
    "grid_factors": GRID_FACTORS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table ``name`` under a data root."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed Parquet table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts.  Streams read folders; a
    table landed as a single file is named by a glob that matches exactly that
    file (its last character as a one-letter class), so later files dropped
    beside it are not picked up by mistake."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
