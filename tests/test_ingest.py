import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import quote_rows
from tidecast.sources import quotes as Q


def test_ingest_round_trip_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    lines = quote_rows(spark, [
        (1, "A", "2024-01-02", 10.0, dt.datetime(2024, 1, 3, 23, 30)),
        (1, "A", "2024-01-02", 10.0, dt.datetime(2024, 1, 3, 23, 30)),
        (2, "A", "2024-01-03 00:00:00+09:00", float("nan"), dt.datetime(2024, 1, 4, 1)),
        (3, "B", "N/A", 5.0, dt.datetime(2024, 1, 4, 1)),
    ])
    src = os.path.join(folder, "quotes.parquet")
    lines.write.parquet(src)
    snap, quar = os.path.join(folder, "snapshot"), os.path.join(folder, "quarantine")
    out = Q.ingest_quotes(spark, src, snap, quar)
    assert sorted(r["seq"] for r in out.collect()) == [1, 2]
    again = Q.ingest_quotes(spark, src, snap, quar)
    assert again.count() == 2
    part = Q.read_quote_snapshot(spark, snap, "yahoofinance", "2024-01-04").collect()
    assert [(r["seq"], r["close"], r["access_date"]) for r in part] == [(2, None, dt.date(2024, 1, 4))]
    assert part[0]["trade_date"] == dt.date(2024, 1, 3)
    with pytest.raises(Exception):
        Q.read_quote_snapshot(spark, snap, "yahoofinance", "2030-01-01").collect()
    bad = spark.read.parquet(quar).collect()
    assert [(r["seq"], r["raw_date"]) for r in bad] == [(3, "N/A")]


def test_feeds_stack_to_the_same_lines(spark):
    lines = quote_rows(spark, [(1, "A", "2024-01-02", 10.0), (1, "A", "2024-01-02", 10.0)])
    kaggle = lines.limit(0)
    _, yahoo = Q.split_feeds(lines)
    merged = Q.merge_feeds(kaggle, yahoo).select(*lines.columns)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, lines.collect()))


def test_wide_layout_round_trip(spark):
    panel = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0), ("B", dt.date(2024, 1, 2), None),
                                   ("B", dt.date(2024, 1, 3), 2.0)], "ticker string, trade_date date, close double")
    wide = Q.widen_closes(panel, ["A", "B"])
    assert set(wide.columns) == {"trade_date", "close|A", "close|B"}
    back = sorted(map(tuple, Q.flatten_wide_quotes(wide).collect()))
    assert back == [("A", dt.date(2024, 1, 2), 1.0), ("B", dt.date(2024, 1, 3), 2.0)]
