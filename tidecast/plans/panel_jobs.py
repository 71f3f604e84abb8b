"""Cleaning, indicator and training-set jobs over the landed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import clean as C
from tidecast.operators import indicators as I
from tidecast.operators import supervised as S
from tidecast.plans.storage import files_fingerprint, job_folder, shared_by_ticker, write_by_ticker
from tidecast.sources.quotes import normalize_quote_dates
from tidecast.sources.tables import read_table, table_path


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def normalize_quote_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its parsed UTC instant and trading day."""
    return normalize_quote_dates(quotes(spark, root))


def dedupe_panel_job(spark: SparkSession, root: str, keep: str = "first") -> DataFrame:
    """One quote per ticker and trading day, first or last landed line."""
    return C.dedupe_panel(quotes(spark, root), keep)


def daily_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns over each ticker's usable closes."""
    return C.daily_returns(C.dedupe_panel(quotes(spark, root), "first"))


def clean_panel_job(spark: SparkSession, root: str, winsorize: bool = False) -> DataFrame:
    """The clean panel, persisted bucketed by ticker in the shared checkpoint
    folder so the feature jobs read it without recomputing or reshuffling.

    It is written once per landed quotes version (a fingerprint of the quote
    files) and shared by every later job over the same data."""
    version = files_fingerprint(spark, table_path(root, "quotes"))
    folder = job_folder(spark, root, f"clean_panel/{version}{'-winsorized' if winsorize else ''}")
    return shared_by_ticker(spark, folder, lambda: C.clean_panel(quotes(spark, root), winsorize=winsorize))


def of_ticker(panel: DataFrame, ticker: str | None) -> DataFrame:
    """One ticker's series, or with None the whole panel."""
    return panel if ticker is None else panel.where(F.col("ticker") == ticker)


def clean_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lines, bad dates, duplicates, missing closes and kept rows."""
    return C.clean_stats(quotes(spark, root))


def split_by_date_job(spark: SparkSession, root: str, train_ratio: float = 0.8) -> DataFrame:
    """Train/test label of every clean row by a shared date cutoff."""
    return C.split_by_date(clean_panel_job(spark, root), train_ratio).select("ticker", "date", "split")


def winsor_bounds_job(spark: SparkSession, root: str, q_low: float = 0.01,
                      q_high: float = 0.99) -> DataFrame:
    """Exact clipping bounds of training returns."""
    return C.winsor_bounds(C.split_by_date(clean_panel_job(spark, root)), q_low, q_high)


def winsor_bounds_approx_job(spark: SparkSession, root: str, q_low: float = 0.01,
                             q_high: float = 0.99) -> DataFrame:
    """Sketch-based clipping bounds for very large panels."""
    return C.winsor_bounds_approx(C.split_by_date(clean_panel_job(spark, root)), q_low, q_high)


def winsorize_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with returns clipped to the training bounds."""
    return C.winsorize_returns(clean_panel_job(spark, root))


def latest_indicator_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest return, moving averages, Bollinger width and RSI per ticker."""
    return I.latest_indicator_snapshot(clean_panel_job(spark, root))


def lag_features_job(spark: SparkSession, root: str, lags: int = 3) -> DataFrame:
    return I.lag_features(clean_panel_job(spark, root), lags)


def moving_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return I.moving_averages(clean_panel_job(spark, root))


def exponential_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return I.exponential_averages(clean_panel_job(spark, root))


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    return I.macd(clean_panel_job(spark, root))


def bollinger_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return I.bollinger_bands(clean_panel_job(spark, root))


def rsi_job(spark: SparkSession, root: str) -> DataFrame:
    return I.rsi(clean_panel_job(spark, root))


def rate_of_change_job(spark: SparkSession, root: str) -> DataFrame:
    return I.rate_of_change(clean_panel_job(spark, root))


def calendar_fourier_job(spark: SparkSession, root: str) -> DataFrame:
    return I.calendar_fourier(clean_panel_job(spark, root))


def features(spark: SparkSession, root: str, calendar: bool = True) -> DataFrame:
    """The feature table of the landed quotes (not written)."""
    return I.build_features(clean_panel_job(spark, root), calendar=calendar)


def build_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The full feature table, written clustered by ticker and read back."""
    path = job_folder(spark, root, "features")
    write_by_ticker(features(spark, root, calendar=True), path)
    return spark.read.parquet(path)


def multistep_targets_job(spark: SparkSession, root: str, steps: int = 5,
                          first_lead: int = 0) -> DataFrame:
    return S.multistep_targets(clean_panel_job(spark, root), steps, first_lead)


def supervised(spark: SparkSession, root: str, first_lead: int = 0,
               calendar: bool = False) -> DataFrame:
    return S.make_supervised(clean_panel_job(spark, root), calendar=calendar, first_lead=first_lead)


def make_supervised_job(spark: SparkSession, root: str, first_lead: int = 0,
                        calendar: bool = False) -> DataFrame:
    """Training rows: features and five aligned labels; empty is an error.

    The table is materialised once in the checkpoint folder, so the emptiness
    check reads the written rows instead of recomputing the features."""
    rows = supervised(spark, root, first_lead, calendar).checkpoint(eager=True)
    if rows.isEmpty():
        raise ValueError("make_supervised: no ticker has enough history for a training row")
    return rows


def ticker_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker data quality of the landed quotes."""
    from tidecast.operators.quality import ticker_quality_report

    return ticker_quality_report(quotes(spark, root))
