"""Quote lines: date normalisation, ingest into a snapshot, feeds and layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidecast.functions.dates import parse_instant, parse_trade_date, utc_day
from tidecast.sources.tables import QUOTES_SCHEMA

PRICE_COLUMNS = ("open", "high", "low", "close")

# Columns only the kaggle feed carries.
KAGGLE_ONLY_COLUMNS = ("dividends", "stock_splits", "brand_name", "industry_tag", "country")


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def normalize_quote_dates(quotes: DataFrame) -> DataFrame:
    """Parse each line's date string into a UTC instant ``ts`` and the written
    trading day ``trade_date``; unusable strings give nulls and the line is kept.
    """
    return quotes.select(
        "seq",
        "ticker",
        parse_instant("date").alias("ts"),
        parse_trade_date("date").alias("trade_date"),
        nan_to_null("close").alias("close"),
        "source",
        "fetched_at",
    )


def landed_lines(quotes: DataFrame) -> DataFrame:
    """One row per distinct landing line: whole-line repeats share a seq, so the
    first row of each seq stands for all copies.  ``any_value`` lets Spark
    combine copies map-side before the shuffle, so a file loaded many times
    costs one row per seq on the wire."""
    cols = [c for c in quotes.columns if c != "seq"]
    return quotes.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in cols]).select(*quotes.columns)


def typed_snapshot(quotes: DataFrame) -> DataFrame:
    """Typed snapshot rows of the distinct lines with a usable date."""
    lines = landed_lines(quotes)
    return typed_lines(lines).where(F.col("trade_date").isNotNull())


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed form of quote lines, including those without a usable date."""
    return lines.select(
        "seq",
        "ticker",
        parse_trade_date("date").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "source",
        utc_day("fetched_at").alias("access_date"),
    )


def quarantined_dates(quotes: DataFrame) -> DataFrame:
    """Distinct lines whose date string cannot be parsed, with the raw string."""
    lines = landed_lines(quotes.select("seq", "ticker", "date"))
    return lines.where(parse_trade_date("date").isNull()).select(
        "seq", "ticker", F.col("date").alias("raw_date")
    )


def quarantine_bad_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct lines that cannot be used, with the first matching reason:
    bad_date, missing_close or nonpositive_close."""
    lines = landed_lines(quotes.select("seq", "ticker", "date", "close"))
    close = nan_to_null("close")
    reason = (
        F.when(parse_trade_date("date").isNull(), F.lit("bad_date"))
        .when(close.isNull(), F.lit("missing_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
    )
    return (
        lines.select("seq", "ticker", F.col("date").alias("raw_date"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_snapshot(snapshot: DataFrame, path: str, files_per_partition: int = 8) -> None:
    """Write snapshot rows partitioned by source and access_date.

    Dynamic partition overwrite replaces only the partitions present in this
    input, so re-running an interrupted load rewrites the same partitions and
    leaves every other access date untouched.  Rows are spread over up to
    ``files_per_partition`` tasks per partition by a hash of seq, so one large
    landing day is not written by a single task.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(files_per_partition))
    (
        snapshot.repartition("source", "access_date", salt)
        .sortWithinPartitions("ticker", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "access_date")
        .parquet(path)
    )


def write_quarantine(bad: DataFrame, path: str) -> None:
    bad.write.mode("overwrite").parquet(path)


def ingest_quotes(spark: SparkSession, quotes_path: str, snapshot_path: str,
                  quarantine_path: str) -> DataFrame:
    """Land raw quote lines: read with the declared schema, collapse repeated
    lines, quarantine unparseable dates and write the typed snapshot
    partitioned by source and access day.  Returns the written snapshot."""
    raw = spark.read.schema(QUOTES_SCHEMA).parquet(quotes_path)
    write_quarantine(quarantined_dates(raw), quarantine_path)
    write_snapshot(typed_snapshot(raw), snapshot_path)
    return spark.read.parquet(snapshot_path).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_COLUMNS = ("seq", "ticker", "trade_date", "open", "high", "low", "close", "volume",
                    "source", "access_date")


def read_quote_snapshot(spark: SparkSession, snapshot_path: str, source: str,
                        access_date: str) -> DataFrame:
    """Read one archived snapshot partition; a missing partition is an error.

    The partition directory is read directly, so only its files are listed,
    and the partition values are restored as typed columns.
    """
    import datetime as _dt

    day = _dt.date.fromisoformat(str(access_date))
    part = f"{snapshot_path.rstrip('/')}/source={source}/access_date={day.isoformat()}"
    df = spark.read.option("basePath", snapshot_path).parquet(part)
    return df.select(
        "seq", "ticker", "trade_date", "open", "high", "low", "close", "volume",
        F.col("source").cast("string").alias("source"),
        F.col("access_date").cast("date").alias("access_date"),
    )


def split_feeds(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kaggle feed with all columns and the yahoofinance feed without the
    kaggle-only columns, as the two vendors deliver them."""
    kaggle = quotes.where(F.col("source") == "kaggle")
    yahoo = quotes.where(F.col("source") == "yahoofinance").drop(*KAGGLE_ONLY_COLUMNS)
    return kaggle, yahoo


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack feeds by column name, keeping every line; missing columns are null."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def widen_closes(panel: DataFrame, tickers: list[str]) -> DataFrame:
    """Wide download layout: one row per trade_date and one ``close|TICKER``
    column per ticker.  The ticker list fixes the output columns, as a vendor
    download does; it is the caller's bounded list of symbols."""
    wide = panel.groupBy("trade_date").pivot("ticker", tickers).agg(F.first("close"))
    return wide.select("trade_date", *[F.col(f"`{t}`").alias(f"close|{t}") for t in tickers])


def flatten_wide_quotes(wide: DataFrame, key: str = "trade_date") -> DataFrame:
    """Long rows (ticker, key, value) from ``field|TICKER`` columns; null cells
    give no row.  One field per call (close for a closes-only download)."""
    value_cols = [c for c in wide.columns if "|" in c]
    field = value_cols[0].split("|", 1)[0] if value_cols else "close"
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c.split("|", 1)[1]).alias("ticker"), F.col(f"`{c}`").alias(field))
        for c in value_cols
    ]))
    return (
        wide.select(key, stacked)
        .where(F.col(field).isNotNull())
        .select("ticker", key, field)
    )


CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
MISFIT = "_misfit"


def read_csv_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Quote lines of one vendor's CSV files, with ``_misfit`` holding the text of
    a line whose fields don't fit their declared types.

    Columns are found by the header's names, in any order; those that the feed
    lacks are null, as is empty text.  Fields may hold line breaks, so a file is
    read by one task: large feeds should land as many files."""
    kinds = {f.name: f.dataType for f in QUOTES_SCHEMA.fields}
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    declared = StructType([StructField(c, StringType()) for c in [*header, MISFIT]])
    lines = spark.read.options(**CSV_OPTIONS, multiLine=True, columnPruning=False, columnNameOfCorruptRecord=MISFIT).schema(declared).csv(path)
    text = {c: F.nullif(F.col(c), F.lit("")) if c in header else F.lit(None).cast("string") for c in kinds}
    typed = {c: text[c] if kind == StringType() else text[c].try_cast(kind) for c, kind in kinds.items()}
    fits = reduce(Column.__and__, [text[c].isNull() | typed[c].isNotNull() for c in kinds])
    line = F.coalesce(MISFIT, F.when(~fits, F.to_csv(F.struct(*header))))
    return lines.select(*[column.alias(c) for c, column in typed.items()], line.alias(MISFIT))


def load_csv_quotes(spark: SparkSession, paths: list[str], quarantine: str) -> DataFrame:
    """Typed rows of several CSV feeds, one per distinct seq with a readable date.

    Lines with another date, and those whose fields don't fit, are written below
    ``quarantine``."""
    lines = reduce(DataFrame.unionByName, [read_csv_quotes(spark, path) for path in paths])
    lines.where(F.col(MISFIT).isNotNull()).select("seq", F.col(MISFIT).alias("line")).write.mode("append").parquet(f"{quarantine}/misfits")
    fitting = landed_lines(lines.where(F.col(MISFIT).isNull()).drop(MISFIT))
    quarantined_dates(fitting).write.mode("append").parquet(f"{quarantine}/bad_dates")
    typed = fitting.withColumns({"date": parse_trade_date("date"), **{c: nan_to_null(c) for c in PRICE_COLUMNS}})
    return typed.where(F.col("date").isNotNull()).withColumnRenamed("date", "trade_date")
