import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import daily
from tidecast.ml.linear_chain import fixed_chain
from tidecast.operators import clean as C
from tidecast.operators import registry as R
from tidecast.operators import serving as SV
from tidecast.sources.requests import explode_request_series, parse_requests
from tidecast.sources.tables import ALIAS_EVENTS_SCHEMA, REQUESTS_SCHEMA, RUNS_SCHEMA

RECEIVED = dt.datetime(2024, 6, 3, 12)


def series(n, start="2024-01-01", bad_at=None):
    rows = daily(start, (100 + np.cumsum(np.random.default_rng(n).normal(0, 1, n))).tolist())
    dates = [d.isoformat() for _, d, _ in rows]
    if bad_at is not None:
        dates[bad_at] = "2024-02-30"
    return {"date": dates, "close": [c for _, _, c in rows]}


def requests_df(spark):
    # Requests invented for the test: ids, tickers and series are made up.
    rows = [
        ("ok-data", RECEIVED, "from_data", "AAA", 1, "default", series(80)),
        ("short", RECEIVED, "from_data", "AAA", 1, "default", series(50)),
        ("unequal", RECEIVED, "from_data", "AAA", 1, "default", {"date": ["2024-01-01"], "close": [1.0, 2.0]}),
        ("baddate", RECEIVED, "from_data", "AAA", 1, "default", series(80, bad_at=3)),
        ("nullarr", RECEIVED, "from_data", "AAA", 1, "default", {"date": None, "close": [1.0]}),
        ("upper", RECEIVED, "FROM_DATA", "AAA", 1, "default", series(80)),
        ("neg", RECEIVED, "from_symbol", "SYM", -1, "default", None),
        ("sym-ok", RECEIVED, "from_symbol", "SYM", 3, None, None),
        ("sym-unknown", RECEIVED, "from_symbol", "ZZZ", 1, "default", None),
        ("data-no-series", RECEIVED, "from_data", None, None, "default", None),
        ("badmodel", RECEIVED, "from_symbol", "SYM", 1, "nope", None),
        ("sym-ok", RECEIVED, "from_symbol", "SYM", 3, None, None),
    ]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def clean_panel(spark):
    rows = daily("2024-01-01", (50 + np.cumsum(np.random.default_rng(1).normal(0, 0.5, 110))).tolist(), ticker="SYM")
    panel = spark.createDataFrame(rows, "ticker string, date date, close double")
    return C.daily_returns(panel).where(F.col("returns").isNotNull())


def test_parse_defaults_and_copies(spark):
    p = {r["request_id"]: r for r in parse_requests(requests_df(spark)).collect()}
    assert len(p) == 11
    assert (p["sym-ok"]["model_id"], p["data-no-series"]["ticker"], p["data-no-series"]["past_horizon"]) == ("default", "NA", 1)
    assert p["nullarr"]["n_dates"] is None and p["nullarr"]["n_closes"] == 1


def test_validation_statuses(spark):
    got = {r["request_id"]: (r["route"], r["status"]) for r in
           SV.validate_requests(parse_requests(requests_df(spark)), clean_panel(spark)).collect()}
    assert got == {
        "ok-data": ("data", "ok"),
        "short": ("data", "too_short"),
        "unequal": ("data", "length_mismatch"),
        "baddate": ("data", "bad_date"),
        "nullarr": ("data", "missing_array"),
        "upper": (None, "unsupported_signature"),
        "neg": (None, "bad_horizon"),
        "sym-ok": ("symbol", "ok"),
        "sym-unknown": ("symbol", "unknown_ticker"),
        "data-no-series": ("symbol", "unknown_ticker"),
        "badmodel": ("symbol", "ok"),
    }


def test_largest_horizon_is_too_short(spark):
    row = ("big", dt.datetime(2024, 6, 3), "from_data", "AAA", 2_147_483_647, None, series(60))
    checked = SV.request_checks(parse_requests(spark.createDataFrame([row], REQUESTS_SCHEMA)))
    assert checked.first()["status"] == "too_short"


def test_explode_keeps_order_and_nulls(spark):
    reqs = spark.createDataFrame([("r", RECEIVED, "from_data", "A", 1, "default",
                                   {"date": ["2024-01-03", "2024-01-02 00:00:00+05:00"], "close": [None, 2.0]})],
                                 REQUESTS_SCHEMA)
    rows = explode_request_series(parse_requests(reqs)).orderBy("pos").collect()
    assert [(r["pos"], r["date"], r["close"]) for r in rows] == [
        (1, dt.date(2024, 1, 3), None), (2, dt.date(2024, 1, 2), 2.0)]


def test_serve_one_answer_per_request(spark):
    parsed = parse_requests(requests_df(spark))
    events = spark.createDataFrame([(1, "m", "champion", "run1", 1, None, RECEIVED)], ALIAS_EVENTS_SCHEMA)
    runs = spark.createDataFrame([("run1", "m.g", RECEIVED, True, {}, {}, {})], RUNS_SCHEMA)
    resolved = R.resolve_models(parsed, events, runs, "prod", "m")
    responses, histories = SV.serve(parsed, clean_panel(spark), resolved, fixed_chain())
    out = responses.collect()
    per = {}
    for r in out:
        per.setdefault(r["request_id"], []).append(r)
    assert len(per) == 11
    assert [r["step"] for r in sorted(per["sym-ok"], key=lambda r: r["step"])] == [1, 2, 3, 4, 5]
    assert per["badmodel"][0]["status"] == "unknown_model" and per["badmodel"][0]["step"] is None
    assert per["short"][0]["status"] == "too_short"
    hist = histories.where(F.col("request_id") == "sym-ok").agg(F.min("date"), F.max("date")).first()
    assert hist[0] >= (RECEIVED.date() - dt.timedelta(days=98)) and hist[1] < RECEIVED.date()
    bodies = {r["request_id"]: json.loads(r["body"]) for r in SV.pack_responses(responses, parsed, histories).collect()}
    assert set(bodies) == {"ok-data", "sym-ok"}
    b = bodies["sym-ok"]
    assert b["meta"] == {"request_id": "sym-ok", "ticker": "SYM", "model_run_id": "run1"}
    assert len(b["data"]["past"]) == 3 and len(b["data"]["forecast"]) == 5
    assert b["data"]["past"] == sorted(b["data"]["past"], key=lambda x: x["date"])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_histories_are_deduplicated_without_sorting(spark):
    checked = SV.request_checks(parse_requests(requests_df(spark))).localCheckpoint()
    assert "SortAggregate" not in physical_plan(SV.data_histories(checked))


def test_packing_reads_the_answers_once(spark):
    day = dt.date(2024, 1, 2)
    responses = spark.createDataFrame([("r1", "ok", "m", k, day, 0.1, 2.0) for k in range(1, 6)],
                                      "request_id string, status string, model_run_id string, step int, date date, returns double, close double").localCheckpoint()
    parsed = spark.createDataFrame([("r1", "AAA", 1)], "request_id string, ticker string, past_horizon int")
    histories = spark.createDataFrame([("r1", day, 1.0), ("r1", day - dt.timedelta(days=1), 3.0)], "request_id string, date date, close double")
    packed = SV.pack_responses(responses, parsed, histories)
    reads = [line for line in packed._jdf.queryExecution().optimizedPlan().toString().split("\n") if "LogicalRDD" in line and "model_run_id" in line]
    assert len(reads) == 1
    body = json.loads(packed.head()["body"])
    assert body["meta"] == {"request_id": "r1", "ticker": "AAA", "model_run_id": "m"}
    assert body["data"]["past"] == [{"date": "2024-01-02", "close": 1.0}] and len(body["data"]["forecast"]) == 5
