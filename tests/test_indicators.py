import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import daily
from tidecast.operators import clean as C
from tidecast.operators import indicators as I
from tidecast.operators import supervised as S


def clean_of(spark, rows):
    panel = spark.createDataFrame(rows, "ticker string, date date, close double")
    return C.daily_returns(panel).where(F.col("returns").isNotNull())


def test_ema_seeded_with_first_close(spark):
    panel = spark.createDataFrame(daily("2024-01-01", [10, 12, 14]), "ticker string, date date, close double")
    panel = panel.withColumn("returns", F.lit(0.0))
    out = I.with_exponential_averages(panel, fast=3, slow=3, signal=3).orderBy("date").collect()
    assert [r["ema_12"] for r in out] == pytest.approx([10, 11, 12.5])


def test_rsi_rising_falling_flat(spark):
    def last_rsi(closes):
        clean = clean_of(spark, daily("2024-01-01", closes))
        return I.rsi(clean).orderBy(F.col("date").desc()).first()["rsi_14"]

    assert last_rsi(range(100, 117)) == pytest.approx(100.0)
    assert last_rsi(range(117, 100, -1)) == pytest.approx(0.0)
    assert last_rsi([50] * 17) is None


def _random_panel(seed=3, tickers=("A", "B", "C"), n=140):
    rng = np.random.default_rng(seed)
    rows = []
    for t in tickers:
        closes = 100 * np.cumprod(1 + rng.normal(0, 0.02, n))
        closes[::17] = closes[::17].round(0)
        rows += daily("2023-01-02", closes.tolist(), ticker=t)
    return rows


def test_indicators_match_pandas(spark):
    rows = _random_panel()
    clean = clean_of(spark, rows)
    got = I.indicator_table(clean).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["ticker", "date", "close"]).sort_values(["ticker", "date"])
    exp = []
    for t, g in pdf.groupby("ticker"):
        g = g.copy()
        g["returns"] = g["close"].pct_change()
        g = g.dropna(subset=["returns"]).copy()
        c = g["close"]
        g["sma_10"] = c.rolling(10).mean()
        g["sma_50"] = c.rolling(50).mean()
        g["ema_12"] = c.ewm(span=12, adjust=False).mean()
        g["ema_26"] = c.ewm(span=26, adjust=False).mean()
        g["macd"] = g["ema_12"] - g["ema_26"]
        g["macd_signal"] = g["macd"].ewm(span=9, adjust=False).mean()
        g["bb_std"] = c.rolling(20).std()
        g["bb_width"] = 4 * g["bb_std"] / c.rolling(20).mean()
        d = c.diff()
        gain = d.clip(lower=0).rolling(14).mean()
        loss = (-d).clip(lower=0).rolling(14).mean()
        g["rsi_14"] = 100 - 100 / (1 + gain / loss)
        g["roc_10"] = c / c.shift(10) - 1
        for k in (1, 2, 3):
            g[f"returns_lag{k}"] = g["returns"].shift(k)
        exp.append(g)
    exp = pd.concat(exp).reset_index(drop=True)
    for col in ["sma_10", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "bb_std", "bb_width",
                "rsi_14", "roc_10", "returns_lag1", "returns_lag3"]:
        a, b = got[col].to_numpy(dtype=float), exp[col].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-12), col


def test_calendar_terms(spark):
    import datetime as dt

    df = spark.createDataFrame([("A", dt.date(2025, 8, 4))], "ticker string, date date")
    r = I.calendar_fourier(df).first()
    phase_m = 3 / 31
    assert r["month_sin"] == pytest.approx(math.sin(2 * math.pi * phase_m))
    assert r["week_sin"] == pytest.approx(0.0)
    assert r["week_cos"] == pytest.approx(1.0)


def test_warm_up_row_counts(spark):
    rng = np.random.default_rng(5)
    for n in (54, 55, 60):
        closes = (100 + np.cumsum(rng.normal(0, 1, n))).tolist()
        clean = clean_of(spark, daily("2024-01-01", closes))
        feats = I.build_features(clean)
        assert feats.count() == max(0, (n - 1) - 49)
        assert S.make_supervised(clean, first_lead=0).count() == max(0, n - 54)
        assert S.make_supervised(clean, first_lead=1).count() == max(0, n - 55)


def test_targets_first_lead(spark):
    import datetime as dt

    df = spark.createDataFrame([("A", dt.date(2024, 1, i + 1), 1.0, r) for i, r in enumerate([0.1, 0.2, 0.3])],
                               "ticker string, date date, close double, returns double")
    t0 = S.multistep_targets(df, steps=2, first_lead=0).orderBy("date").collect()
    assert [(r["y_step_1"], r["y_step_2"]) for r in t0][:2] == [(0.1, 0.2), (0.2, 0.3)]
    t1 = S.multistep_targets(df, steps=2, first_lead=1).orderBy("date").collect()
    assert (t1[0]["y_step_1"], t1[0]["y_step_2"]) == (0.2, 0.3)


def test_past_features_ignore_future_rows(spark):
    rows = _random_panel(tickers=("A",), n=120)
    full = I.build_features(clean_of(spark, rows)).orderBy("date").toPandas()
    cut = I.build_features(clean_of(spark, rows[:90])).orderBy("date").toPandas()
    merged = cut.merge(full, on=["ticker", "date"], suffixes=("", "_f"))
    assert len(merged) == len(cut)
    for c in ["sma_50", "ema_26", "macd_signal", "rsi_14"]:
        assert np.allclose(merged[c], merged[c + "_f"])


def test_tickers_are_independent(spark):
    rows = _random_panel(tickers=("A", "B", "C"), n=90)
    clean = clean_of(spark, rows)
    together = I.build_features(clean).where(F.col("ticker") == "B").orderBy("date").collect()
    alone = I.build_features(clean_of(spark, [r for r in rows if r[0] == "B"])).orderBy("date").collect()
    assert together == alone


def test_rsi_bounded_on_landed_quotes(spark, data_root):
    import os

    from tidecast.plans import panel_jobs as PJ

    r = PJ.rsi_job(spark, os.path.join(data_root, "sf0.001")).agg(F.min("rsi_14"), F.max("rsi_14")).first()
    assert 0.0 <= r[0] <= r[1] <= 100.0


def test_only_narrow_rows_move_after_the_exponential_averages(spark):
    clean = spark.createDataFrame([], "ticker string, date date, close double, returns double")
    for table in (I.build_features(clean), S.make_supervised(clean)):
        plan = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
        (line,) = [k for k, text in enumerate(plan) if "MapInArrow" in text]
        assert not any("Window" in text for text in plan[:line])
        # The only window numbers the rows of a series; none adds up trailing rows.
        (window,) = [text for text in plan[line:] if "Window" in text]
        assert "row_number()" in window


def test_feature_pass_equals_single_indicators(spark, monkeypatch):
    rows = _random_panel(tickers=[f"T{k}" for k in range(9)], n=75) + daily("2023-01-02", [5.0] * 70, ticker="FLAT")
    clean = clean_of(spark, rows + daily("2023-01-02", [7.0, 8.0], ticker="SHORT"))
    single = clean.select("ticker", "date", *I.lag_columns(), I.sma_column(10), I.sma_column(50), *I.bollinger_columns(),
                          I.rsi_column(), I.roc_column())
    monkeypatch.setattr(I, "ROWS_AT_ONCE", 100)  # several cuts between series
    table = I.indicator_table(clean, calendar=False).select(*single.columns)
    a, b = (df.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True) for df in (table, single))
    pd.testing.assert_frame_equal(a, b, rtol=1e-12)
