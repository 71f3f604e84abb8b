"""Per-ticker data quality of the landed quotes, for watching vendor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.clean import daily_returns, dedupe_panel
from tidecast.operators.panel import by_ticker
from tidecast.sources.quotes import normalize_quote_dates

SPIKE_RETURN = 0.5


def ticker_quality_report(quotes: DataFrame, spike: float = SPIKE_RETURN) -> DataFrame:
    """One row per ticker: landed lines, bad dates, repeated lines, trading
    days, missing and non-positive closes, date range, the largest calendar
    gap between trading days, clean rows and days whose return exceeds
    ``spike`` in size (a likely bad print).  Every figure is a grouped
    aggregate over the ticker; the gap needs one lag over its trading days."""
    dated = normalize_quote_dates(quotes).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("seq").alias("distinct_lines"),
        F.count_if(F.col("trade_date").isNull()).alias("bad_date_lines"),
        F.count_if(F.col("trade_date").isNotNull()).alias("_dated"),
    )
    days = dedupe_panel(quotes, "first")
    gap = F.datediff("date", F.lag("date").over(by_ticker()))
    day_stats = days.select("ticker", "date", "close", gap.alias("gap")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.count_if(F.col("close").isNull()).alias("missing_closes"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_closes"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max("gap").alias("max_gap_days"),
    )
    rets = daily_returns(days).where(F.col("returns").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.abs("returns") > spike).alias("spike_days"),
    )
    out = dated.join(day_stats, "ticker", "left").join(rets, "ticker", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "ticker", "lines", "distinct_lines", "bad_date_lines",
        (F.col("_dated") - F.coalesce("trading_days", zero)).alias("repeated_lines"),
        F.coalesce("trading_days", zero).alias("trading_days"),
        F.coalesce("missing_closes", zero).alias("missing_closes"),
        F.coalesce("nonpositive_closes", zero).alias("nonpositive_closes"),
        "first_date", "last_date", "max_gap_days",
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("spike_days", zero).alias("spike_days"),
    )
