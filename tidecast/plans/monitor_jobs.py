"""Drift monitoring jobs: baseline freezing, per-column tests and the daily
metrics table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_day
from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import clean as C
from tidecast.operators import drift as D
from tidecast.operators import indicators as I
from tidecast.plans.forecast_jobs import HOT_TICKER, score_panel, scored_supervised
from tidecast.plans.panel_jobs import clean_panel_job, of_ticker
from tidecast.plans.storage import files_fingerprint, job_folder, shared_by_ticker, state_folder
from tidecast.sources.tables import D as D8
from tidecast.sources.tables import I as INT
from tidecast.sources.tables import T, schema, table_path
from tidecast.sources.versioned_table import Snapshot, VersionedTable

METRICS_SCHEMA = schema(("timestamp", T), ("num_tickers", INT), ("prediction_drift", D8), ("num_drifted_columns", INT),
                        ("share_missing_values", D8))
MONITORED = I.feature_names(3, False) + ["target", "prediction"]
SMALL_BASELINE_ROWS = 1000


def _halves(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (panel.where(F.col("split") == "train").drop("split"),
            panel.where(F.col("split") == "test").drop("split"))


def _scored(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    cutoff = C.date_cutoff(clean_panel_job(spark, root))
    return C.with_split(score_panel(scored_supervised(spark, root, 1, ticker)), cutoff)


def scored_split(spark: SparkSession, root: str, written: bool = True) -> tuple[DataFrame, DataFrame]:
    """(baseline, current): score_panel rows on or before the date cutoff,
    and after it.  A job that reads them just once needs no ``written`` table."""
    if not written:
        return _halves(_scored(spark, root))
    # Most drift jobs read this table several times: it is written once per landed
    # quotes version.
    version = files_fingerprint(spark, table_path(root, "quotes"))
    folder = job_folder(spark, root, f"scored_panel/{version}")
    return _halves(shared_by_ticker(spark, folder, lambda: _scored(spark, root), 0))


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current rows alone, for jobs that compare them with a frozen baseline.  They
    are a fifth of the dates, written once per landed quotes version."""
    version = files_fingerprint(spark, table_path(root, "quotes"))
    folder = job_folder(spark, root, f"scored_current/{version}")
    return shared_by_ticker(spark, folder, lambda: scored_split(spark, root, written=False)[1], 0)


def choose_drift_test_job(spark: SparkSession, root: str) -> DataFrame:
    base, _ = scored_split(spark, root)
    return D.choose_drift_test(base, MONITORED)


def wasserstein_drift_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = scored_split(spark, root)
    return D.wasserstein_drift(base, cur, MONITORED)


def wasserstein_drift_approx_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = scored_split(spark, root)
    return D.wasserstein_drift_approx(base, cur, MONITORED)


def _feature_split(spark: SparkSession, root: str, ticker: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Feature rows of all tickers or one, split at the whole panel's date cutoff."""
    clean = clean_panel_job(spark, root)
    feats = I.build_features(of_ticker(clean, ticker), calendar=True)
    return _halves(C.with_split(feats, C.date_cutoff(clean)).checkpoint(eager=True))


def jensen_shannon_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """JS distance of the weekday encodings between training and later rows."""
    base, cur = _feature_split(spark, root)
    cols = ["week_sin", "week_cos"]
    return D.jensen_shannon(D.categories(D.long_values(base, cols)),
                            D.categories(D.long_values(cur, cols)))


def _latest_rows(df: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def ks_drift_job(spark: SparkSession, root: str, ticker: str = HOT_TICKER) -> DataFrame:
    """KS test per column on a small baseline slice of one ticker."""
    base, cur = _halves(_scored(spark, root, ticker).checkpoint(eager=True))
    b = D.long_values(_latest_rows(base, SMALL_BASELINE_ROWS), MONITORED)
    c = D.long_values(cur, MONITORED).withColumn("g", F.lit(1))
    return D.ks_scores(D.numeric_tests(b, c, "g")).select(D.COL, "statistic", "p_value", "drifted")


def category_test_drift_job(spark: SparkSession, root: str, ticker: str = HOT_TICKER) -> DataFrame:
    """Chi-square test of one ticker's weekday shares against its baseline."""
    base, cur = _feature_split(spark, root, ticker)
    cols = ["week_sin"]
    return D.category_test(D.categories(D.long_values(_latest_rows(base, SMALL_BASELINE_ROWS), cols)), D.categories(D.long_values(cur, cols)))


def prediction_drift_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = scored_split(spark, root)
    return D.prediction_drift(D.daily_drift(base, cur, ["prediction"]))


def drifted_columns_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = scored_split(spark, root)
    return D.drifted_columns(D.daily_drift(base, cur, MONITORED), cur, len(MONITORED))


def missing_share_job(spark: SparkSession, root: str) -> DataFrame:
    _, cur = scored_split(spark, root, written=False)
    return D.missing_share(cur)


def recent_dates_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    # Read twice, for the dates and for their rows.
    scored = score_panel(scored_supervised(spark, root, 1)).select("ticker", "date", "target", "prediction").checkpoint(eager=True)
    return D.latest_dates(scored, n)


def _written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def establish_drift_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Freeze the scored training-period rows as the drift baseline, with the
    model, its settings and the aggregates that daily comparisons read.

    A frozen baseline stays as it is.  The aggregates' range count is written
    last; a run that was stopped before it is done again from the start."""
    folder = state_folder(spark, root, "drift_baseline")
    if _written(spark, f"{folder}/reduction/ranges"):
        return spark.read.parquet(f"{folder}/baseline")
    # The rows come in order of ticker and date, and only this copy of them is written.
    base, _ = scored_split(spark, root, written=False)
    base.write.mode("overwrite").parquet(f"{folder}/baseline")
    chain = fixed_chain()
    meta = {
        "model": "linear_chain",
        "steps": [{"intercept": s.intercept, "weights": s.weights} for s in chain.steps],
        "settings": {"first_lead": 1, "train_ratio": 0.8, "lags": 3, "calendar": False,
                     "monitored_columns": MONITORED},
    }
    spark.createDataFrame([(json.dumps(meta),)], "model string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/model")
    frozen = spark.read.parquet(f"{folder}/baseline")
    D.BaselineReduction.of(frozen, MONITORED).save(f"{folder}/reduction")
    return frozen


def refresh_drift_report_job(spark: SparkSession, root: str, backfill: int = 20) -> DataFrame:
    """Replace the metrics table with one row per latest current date,
    compared against the frozen baseline and its frozen aggregates."""
    base = establish_drift_baseline_job(spark, root)
    reduced = D.BaselineReduction.load(spark, f"{state_folder(spark, root, 'drift_baseline')}/reduction")
    cur = current_rows(spark, root)
    report = D.drift_report(base, cur, MONITORED, backfill, reduced=reduced)
    path = f"{state_folder(spark, root, 'drift_metrics')}/daily_metrics"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kept_metrics(spark: SparkSession, root: str, store: str = "kept") -> VersionedTable:
    """Daily metrics that only grow: one part of the table for each appended run."""
    return VersionedTable(spark, f"{state_folder(spark, root, 'drift_metrics')}/{store}", METRICS_SCHEMA)


def append_missing_days_job(spark: SparkSession, root: str, backfill: int = 20, store: str = "kept") -> DataFrame:
    """Compute and append the metrics of those of the latest ``backfill`` days that
    the kept table lacks; rows that it has stay as they are.

    Returns the whole table; ``added`` marks the rows of this run.  A run that is
    stopped appends nothing, and the next one does its work."""
    base = establish_drift_baseline_job(spark, root)
    reduced = D.BaselineReduction.load(spark, f"{state_folder(spark, root, 'drift_baseline')}/reduction")
    current = current_rows(spark, root)
    latest = [r[0] for r in current.select("date").distinct().orderBy(F.desc("date")).limit(backfill).collect()]
    table = kept_metrics(spark, root, store)
    added = []

    def write(seen: Snapshot) -> dict[str, str]:
        known = {r[0] for r in table.read(seen).select(utc_day("timestamp")).collect()}
        added[:] = [day for day in latest if day not in known]
        if not added:
            return {}
        report = D.drift_report(base, current.where(F.col("date").isin(added)), MONITORED, len(added), reduced=reduced)
        return table.write(report.coalesce(1))

    rows = table.read(table.change(write))
    return rows.withColumn("added", utc_day("timestamp").isin(added) if added else F.lit(False))


def metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics table as dashboards read it; refreshed first when it
    has not been written yet."""
    path = f"{state_folder(spark, root, 'drift_metrics')}/daily_metrics"
    if _written(spark, path):
        return spark.read.parquet(path)
    return refresh_drift_report_job(spark, root)


def metric_series_job(spark: SparkSession, root: str, column: str = "prediction_drift",
                      limit: int = 50) -> DataFrame:
    """A dashboard series of one daily metric, newest first."""
    return D.metric_series(metrics_table(spark, root), column, limit)


def ticker_count_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest daily row count in the metrics table."""
    return D.ticker_count_range(metrics_table(spark, root))
