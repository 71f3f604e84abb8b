import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidecast.functions.workers import ensure_importable


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tidecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidecast-test-ckpt-"))
    ensure_importable(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def quote_rows(spark, rows):
    """Quote lines from (seq, ticker, date, close[, fetched_at]) tuples."""
    from tidecast.sources.tables import QUOTES_SCHEMA

    full = []
    for r in rows:
        seq, ticker, date, close = r[:4]
        fetched = r[4] if len(r) > 4 else dt.datetime(2024, 1, 1)
        full.append((seq, ticker, date, None, None, None, close, None, None, None, None, None, None,
                     "yahoofinance", fetched))
    return spark.createDataFrame(full, QUOTES_SCHEMA)


def daily(start: str, closes, ticker="AAA", weekdays_only=True):
    """(ticker, date, close) rows on consecutive weekdays from start."""
    d = dt.date.fromisoformat(start)
    out = []
    for c in closes:
        while weekdays_only and d.weekday() >= 5:
            d += dt.timedelta(days=1)
        out.append((ticker, d, float(c) if c is not None else None))
        d += dt.timedelta(days=1)
    return out
