import datetime as dt


from tidecast.functions.dates import add_business_days, http_date, parse_instant, parse_trade_date, utc_day


def test_parse_quote_dates(spark):
    cases = [
        ("2023-02-28", dt.datetime(2023, 2, 28), dt.date(2023, 2, 28)),
        ("2023-02-28 00:00:00+09:00", dt.datetime(2023, 2, 27, 15), dt.date(2023, 2, 28)),
        ("2023-02-28T12:30:00Z", dt.datetime(2023, 2, 28, 12, 30), dt.date(2023, 2, 28)),
        ("2023-02-28 10:00:00-05:00", dt.datetime(2023, 2, 28, 15), dt.date(2023, 2, 28)),
        ("2023-02-28 10:00:00", dt.datetime(2023, 2, 28, 10), dt.date(2023, 2, 28)),
        ("2023-02-30", None, None),
        ("2023-02-28 25:00:00", None, None),
        (" 2023-02-28", None, None),
        ("2023-02-28 ", None, None),
        ("31/12/2022", None, None),
        ("N/A", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", parse_instant("s").alias("ts"), parse_trade_date("s").alias("d")).collect()
    by = {r["s"]: (r["ts"], r["d"]) for r in got}
    for s, ts, d in cases:
        assert by[s] == (ts, d), s


def test_trailing_newline_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02",)], "date string")
    assert [r[0] for r in df.select(parse_trade_date("date")).collect()] == [None, dt.date(2024, 1, 2)]


def test_business_days(spark):
    # Friday 2025-08-01, Saturday, Sunday: one step lands on Monday 2025-08-04.
    rows = [(dt.date(2025, 8, 1),), (dt.date(2025, 8, 2),), (dt.date(2025, 8, 3),)]
    df = spark.createDataFrame(rows, "d date")
    out = [r[0] for r in df.select(add_business_days("d", 1)).collect()]
    assert out == [dt.date(2025, 8, 4)] * 3


def test_business_days_against_calendar(spark):
    starts = [dt.date(2025, 7, 28) + dt.timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(d,) for d in starts], "d date")
    for h in range(1, 13):
        got = [r[0] for r in df.select(add_business_days("d", h)).collect()]
        for d, g in zip(starts, got):
            x, k = d, 0
            while k < h:
                x += dt.timedelta(days=1)
                if x.weekday() < 5:
                    k += 1
            assert g == x, (d, h)


def test_http_date_and_utc_day(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 4), dt.datetime(2024, 3, 1, 23, 59))], "d date, t timestamp")
    r = df.select(http_date("d"), utc_day("t")).first()
    assert r[0] == "Mon, 04 Aug 2025 00:00:00 GMT"
    assert r[1] == dt.date(2024, 3, 1)
