"""Forecasting and evaluation jobs with the fixed linear chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import clean as C
from tidecast.operators import evaluate as E
from tidecast.operators import forecast as FC
from tidecast.operators import indicators as I
from tidecast.operators import supervised as S
from tidecast.plans.panel_jobs import clean_panel_job, of_ticker, quotes
from tidecast.plans.storage import job_folder

HOT_TICKER = "QZX5"


def predict_chain_job(spark: SparkSession, root: str) -> DataFrame:
    """Five chained predictions on every feature row from the fixed chain."""
    feats = I.build_features(clean_panel_job(spark, root), calendar=False)
    return fixed_chain().transform(feats, keep=["ticker", "date"])


def scored_supervised(spark: SparkSession, root: str, first_lead: int = 1, ticker: str | None = None) -> DataFrame:
    """make_supervised rows with the fixed chain's five predictions, of all tickers or one."""
    clean = of_ticker(clean_panel_job(spark, root), ticker)
    sup = S.make_supervised(clean, calendar=False, first_lead=first_lead)
    return fixed_chain().transform(sup)


def score_panel(scored: DataFrame) -> DataFrame:
    return scored.select(
        "ticker", "date", *I.feature_names(3, False),
        F.col("y_step_1").alias("target"), F.col("pred_step_1").alias("prediction"),
    )


def score_panel_job(spark: SparkSession, root: str, first_lead: int = 1) -> DataFrame:
    """Features with the step-1 target and step-1 prediction on each row."""
    return score_panel(scored_supervised(spark, root, first_lead))


def split_scored(spark: SparkSession, root: str, first_lead: int = 1) -> DataFrame:
    """Scored training rows labelled by the clean panel's date cutoff."""
    clean = clean_panel_job(spark, root)
    cutoff = C.date_cutoff(clean)
    sup = S.make_supervised(clean, calendar=False, first_lead=first_lead)
    return C.with_split(fixed_chain().transform(sup), cutoff)


def multistep_rmse_job(spark: SparkSession, root: str, first_lead: int = 1) -> DataFrame:
    """Train and test RMSE of the five-step forecast."""
    return E.multistep_rmse(split_scored(spark, root, first_lead))


def evaluate_panel_job(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    """RMSE overall and per listed ticker (default every ticker)."""
    return E.evaluate_panel(split_scored(spark, root), tickers)


def run_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """The metric map a run records, for the benchmark ticker and all others."""
    return E.run_metrics(E.evaluate_panel(split_scored(spark, root), None))


def backtest_price_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    """How far past price forecasts were off, from every origin after the date cutoff."""
    clean = clean_panel_job(spark, root)
    feats = C.with_split(I.build_features(clean, calendar=False), C.date_cutoff(clean)).where("split = 'test'")
    return E.backtest_prices(fixed_chain().transform(feats, keep=["ticker", "date"]), clean)


def origin_job(spark: SparkSession, root: str, origin: str = "latest") -> DataFrame:
    clean = clean_panel_job(spark, root)
    return FC.forecast_origin(I.build_features(clean, calendar=False), clean, origin)


def horizon_dates_job(spark: SparkSession, root: str, steps: int = 5, business: bool = True) -> DataFrame:
    """Next business (or calendar) days after each ticker's last clean date."""
    return FC.horizon_dates(FC.last_observation(clean_panel_job(spark, root)), steps, business)


def compound_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted closes compounded from the last close at the latest origin."""
    clean = clean_panel_job(spark, root)
    feats = I.build_features(clean, calendar=False)
    rows = FC.origin_rows(feats, "latest")
    pred = fixed_chain().transform(rows, keep=["ticker"]).join(FC.last_observation(clean), "ticker")
    return FC.compound_prices(pred)


def forecast_table(spark: SparkSession, root: str, origin: str = "latest") -> tuple[DataFrame, DataFrame]:
    clean = clean_panel_job(spark, root)
    feats = I.build_features(clean, calendar=False)
    return FC.forecast_all_tickers(feats, clean, fixed_chain(), origin), FC.unscorable_tickers(clean, feats)


def forecast_all_tickers_job(spark: SparkSession, root: str, origin: str = "latest") -> DataFrame:
    """Forecast every ticker; write the forecast table and, beside it, the
    tickers too short to score."""
    forecast, short = forecast_table(spark, root, origin)
    folder = job_folder(spark, root, f"forecast_{origin}")
    short.write.mode("overwrite").parquet(f"{folder}/unscorable_tickers")
    (forecast.repartition("ticker").sortWithinPartitions("ticker", "step")
        .write.mode("overwrite").parquet(f"{folder}/forecast"))
    return spark.read.parquet(f"{folder}/forecast")


def past_prices_job(spark: SparkSession, root: str, past_horizon: int = 1) -> DataFrame:
    """The last k observed closes per ticker (nulls kept); k = 0 is all."""
    return FC.past_prices(C.dedupe_panel(quotes(spark, root), "first"), past_horizon)


def forecast_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Five past closes, the origin point and the forecast per ticker."""
    past = FC.past_prices(C.dedupe_panel(quotes(spark, root), "first"), 5)
    forecast, _ = forecast_table(spark, root)
    return FC.forecast_timeline(past, forecast)


def format_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    forecast, _ = forecast_table(spark, root)
    return FC.format_forecast(forecast)


def pack_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's history as parallel date and close arrays."""
    return FC.pack_series(C.dedupe_panel(quotes(spark, root), "last"))
