import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import quote_rows
from tidecast.operators import clean as C


def test_null_close_spans_gap(spark):
    q = quote_rows(spark, [(1, "A", "2024-01-01", 10.0), (2, "A", "2024-01-02", None),
                           (3, "A", "2024-01-03", 12.0), (4, "A", "2024-01-04", 9.0)])
    rows = C.clean_panel(q).orderBy("date").collect()
    assert [r["returns"] for r in rows] == pytest.approx([0.2, -0.25])


def test_nan_close_is_missing(spark):
    q = quote_rows(spark, [(1, "A", "2024-01-01", 10.0), (2, "A", "2024-01-02", float("nan")),
                           (3, "A", "2024-01-03", 11.0)])
    rows = C.dedupe_panel(q).orderBy("date").collect()
    assert rows[1]["close"] is None


def test_dedupe_first_and_last(spark):
    q = quote_rows(spark, [(2, "A", "2024-01-01", 11.0), (1, "A", "2024-01-01 00:00:00+02:00", 10.0),
                           (1, "A", "2024-01-01 00:00:00+02:00", 10.0)])
    assert C.dedupe_panel(q, "first").first()["close"] == 10.0
    assert C.dedupe_panel(q, "last").first()["close"] == 11.0


def test_dedupe_keeps_null_of_chosen_line(spark):
    q = quote_rows(spark, [(1, "A", "2024-01-01", None), (2, "A", "2024-01-01", 11.0)])
    assert C.dedupe_panel(q, "first").first()["close"] is None


def test_zero_close_gives_null_return(spark):
    q = quote_rows(spark, [(1, "A", "2024-01-01", 10.0), (2, "A", "2024-01-02", 0.0),
                           (3, "A", "2024-01-03", 12.0)])
    rows = C.daily_returns(C.dedupe_panel(q)).orderBy("date").collect()
    assert [r["returns"] for r in rows] == [None, -1.0, None]


def test_clean_stats(spark):
    q = quote_rows(spark, [
        (1, "A", "2024-01-01", 10.0), (1, "A", "2024-01-01", 10.0), (2, "A", "2024-01-01", 10.5),
        (3, "A", "bad", 1.0), (4, "A", "2024-01-02", None), (5, "A", "2024-01-03", 11.0),
        (6, "B", "2024-01-01", 5.0),
    ])
    r = C.clean_stats(q).first().asDict()
    assert r == {"lines": 7, "bad_dates": 1, "duplicates_removed": 2, "missing_removed": 1,
                 "first_rows_removed": 2, "rows_kept": 1}


def _panel(spark, n_dates):
    base = dt.date(2024, 1, 1)
    return spark.createDataFrame([("A", base + dt.timedelta(days=i), 1.0, 0.0) for i in range(n_dates)],
                                 "ticker string, date date, close double, returns double")


def test_split_by_date(spark):
    s = C.split_by_date(_panel(spark, 10), 0.8)
    assert s.where(F.col("split") == "train").count() == 8
    for ratio in (0.05, 1.0):
        with pytest.raises(Exception):
            C.split_by_date(_panel(spark, 10), ratio).collect()


def test_winsor_bounds_and_clip(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1 + i), 1.0, float(i), "train") for i in range(11)],
                               "ticker string, date date, close double, returns double, split string")
    b = C.winsor_bounds(df).first()
    assert (b["lo"], b["hi"]) == pytest.approx((0.1, 9.9))
    clean = df.drop("split").unionByName(spark.createDataFrame(
        [("A", dt.date(2024, 2, 1), 1.0, None)], "ticker string, date date, close double, returns double"))
    clipped = {r["date"]: r["returns"] for r in C.clip_returns(clean, C.winsor_bounds(df)).collect()}
    assert clipped[dt.date(2024, 1, 1)] == pytest.approx(0.1)
    assert clipped[dt.date(2024, 1, 11)] == pytest.approx(9.9)
    assert clipped[dt.date(2024, 2, 1)] is None


def test_winsor_bounds_approx_within_rank_error(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vals = rng.standard_t(3, 20000)
    df = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0, float(v), "train") for v in vals],
                               "ticker string, date date, close double, returns double, split string")
    b = C.winsor_bounds_approx(df).first()
    assert np.quantile(vals, 0.009) <= b["lo"] <= np.quantile(vals, 0.011)
    assert np.quantile(vals, 0.989) <= b["hi"] <= np.quantile(vals, 0.991)


def test_clean_ignores_line_order_and_partitions(spark):
    rows = [(i, "A" if i % 2 else "B", f"2024-01-{1 + i // 2:02d}", 10.0 + i) for i in range(40)]
    a = C.clean_panel(quote_rows(spark, rows)).orderBy("ticker", "date").collect()
    b = C.clean_panel(quote_rows(spark, list(reversed(rows))).repartition(7)).orderBy("ticker", "date").collect()
    assert a == b


def test_exact_quantiles_of_many_values_and_ties(spark):
    import numpy as np

    draw = np.random.default_rng(8)
    spread = np.concatenate([draw.standard_t(2, 60_000), np.full(20_000, 0.25), [-1e300, 1e300, 5e-324, 0.0, -0.0]])
    for values in (spread, draw.permutation(spread)[:7], np.arange(11.0), np.full(9, 2.0), np.array([3.0])):
        frame = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(5)
        shares = {"a": 0.0, "b": 0.01, "c": 0.5, "d": 0.99, "e": 1.0}
        row = C.exact_quantiles(frame, "x", shares, accuracy=1_000).first()
        assert np.allclose(list(row), np.quantile(values, list(shares.values())), rtol=1e-12, atol=0)
    assert C.exact_quantiles(frame.limit(0), "x", {"a": 0.5}).first().a is None
