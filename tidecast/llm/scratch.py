"""Tables that an operator writes for its own later steps.

They lie below the shared folder of ``spark.checkpoint.dir``, so a lost
executor costs only the tasks that it ran, and a plan that reads such a table
again starts from files rather than from the first input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.workers import ensure_importable
from tidecast.plans.storage import checkpoint_root


class Scratch:
    """A new folder for the tables of one run of one operator."""

    def __init__(self, spark: SparkSession, operator: str) -> None:
        ensure_importable(spark)
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/{operator}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
        """Write ``df`` and return the written table.

        Spark reads up to 4,096 rows of a Parquet row group at once.  Where a row
        holds megabytes, ``rows_at_once`` bounds the row groups."""
        path = self.path(name)
        writer = df.write.option("compression", "zstd")
        if rows_at_once:
            writer = writer.option("parquet.block.row.count.limit", rows_at_once)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table below ``root``, which may be in any store Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
