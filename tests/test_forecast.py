import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import daily
from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import clean as C
from tidecast.operators import indicators as I


def _clean(spark, n=61):
    rng = np.random.default_rng(9)
    closes = (100 + np.cumsum(rng.normal(0, 1, n))).tolist()
    panel = spark.createDataFrame(daily("2024-01-01", closes), "ticker string, date date, close double")
    return C.daily_returns(panel).where(F.col("returns").isNotNull())


def test_chain_never_reads_labels(spark):
    clean = _clean(spark, 80)
    feats = I.build_features(clean, calendar=False)
    a = fixed_chain().transform(feats, keep=["ticker", "date"]).orderBy("date").collect()
    b = fixed_chain().transform(feats.withColumn("returns", F.lit(99.0)), keep=["ticker", "date"]) \
        .orderBy("date").collect()
    assert a == b
    r = feats.orderBy("date").first()
    p1 = 0.0001 + 0.1 * r["returns_lag1"] - 0.05 * r["returns_lag2"] + 0.02 * r["returns_lag3"] + 0.01 * r["roc_10"]
    assert a[0]["pred_step_1"] == pytest.approx(p1)
    assert a[0]["pred_step_2"] == pytest.approx(0.0001 + 0.3 * p1 + 0.05 * r["returns_lag1"])
