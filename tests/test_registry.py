import datetime as dt

import pytest

from tidecast.operators import registry as R
from tidecast.sources.tables import ALIAS_EVENTS_SCHEMA, RUNS_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def events(spark, rows):
    return spark.createDataFrame(
        [(i + 1, m, a, r, v, f"uri/{r}/{v}", T0 + dt.timedelta(hours=h)) for i, (m, a, r, v, h) in enumerate(rows)],
        ALIAS_EVENTS_SCHEMA)


def runs(spark, scores):
    return spark.createDataFrame(
        [(r, "fam.grid", T0, True, {"lags": "3"}, {"run_date": "2025-01-01"},
          {} if s is None else {"overall_test_rmse": s}) for r, s in scores.items()], RUNS_SCHEMA)


def test_current_aliases_by_time_not_log_order(spark):
    ev = spark.createDataFrame([
        (10, "m", "champion", "r2", 2, None, T0 + dt.timedelta(days=2)),
        (11, "m", "champion", "r1", 1, None, T0 + dt.timedelta(days=1)),  # logged late
    ], ALIAS_EVENTS_SCHEMA)
    assert R.current_aliases(ev).first()["run_id"] == "r2"


def test_alias_archive_drops_repeats(spark):
    ev = events(spark, [("m", "champion", "r1", 1, 0), ("m", "champion", "r1", 1, 1),
                        ("m", "champion", "r2", 2, 2)])
    rows = R.alias_archive(ev).orderBy("valid_from").collect()
    assert [(r["run_id"], r["valid_to"]) for r in rows] == [("r1", T0 + dt.timedelta(hours=2)), ("r2", None)]


@pytest.mark.parametrize("case,expected", [
    ("same", "noop"), ("no_incumbent", "promote"), ("better", "promote"),
    ("equal", "keep"), ("worse", "keep"), ("missing", "error"),
])
def test_promotion_truth_table(spark, case, expected):
    cand = ("m", "candidate", "rc", 5, 1)
    inc = {"same": ("m", "challenger", "rc", 5, 0), "no_incumbent": None,
           "better": ("m", "challenger", "ri", 4, 0), "equal": ("m", "challenger", "ri", 4, 0),
           "worse": ("m", "challenger", "ri", 4, 0), "missing": ("m", "challenger", "ri", 4, 0)}[case]
    scores = {"better": {"rc": 0.1, "ri": 0.2}, "equal": {"rc": 0.2, "ri": 0.2}, "worse": {"rc": 0.3, "ri": 0.2},
              "missing": {"rc": 0.1, "ri": None}}.get(case, {"rc": 0.1})
    ev = events(spark, [cand] + ([inc] if inc else []))
    d = R.promotion_decisions(ev, runs(spark, scores)).first()
    assert d["decision"] == expected


def test_promotion_events_and_numbering(spark):
    ev = events(spark, [("m", "candidate", "rc", 5, 1), ("m", "challenger", "ri", 4, 0)])
    d = R.promotion_decisions(ev, runs(spark, {"rc": 0.1, "ri": 0.2}))
    new = R.promotion_events(d, "challenger", T0 + dt.timedelta(days=1))
    numbered = R.number_events(R.unseen_events(new, ev), ev).first()
    assert (numbered["alias"], numbered["run_id"], numbered["version"], numbered["event_id"]) == ("challenger", "rc", 5, 3)
    assert numbered["bundle_uri"] == "uri/rc/5"
    both = ev.unionByName(R.number_events(new, ev))
    assert R.unseen_events(new, both).count() == 0


def test_best_run_ties_and_missing(spark):
    rows = [
        ("a", "e.g", T0, True, {}, {"run_date": "2025-01-01"}, {"overall_test_rmse": 0.2}),
        ("b", "e.g", T0 + dt.timedelta(hours=1), True, {}, {"run_date": "2025-01-01"}, {"overall_test_rmse": 0.2}),
        ("c", "e.g", T0, True, {}, {"run_date": "2025-01-01"}, {"overall_test_rmse": float("nan")}),
        ("d", "e.g", T0, False, {}, {"run_date": "2025-01-01"}, {"overall_test_rmse": 0.01}),
        ("e", "f.g", T0, True, {}, {}, {}),
    ]
    df = spark.createDataFrame(rows, RUNS_SCHEMA)
    best = {r["experiment"]: (r["run_id"], r["overall_test_rmse"]) for r in R.best_run(df).collect()}
    assert best == {"e.g": ("b", 0.2), "f.g": ("e", None)}
    assert R.best_run(df, "2025-01-01").count() == 1


def test_register_candidates_next_version(spark):
    ev = events(spark, [("fam-forecaster", "candidate", "r1", 7, 0)])
    best = spark.createDataFrame([("fam.grid", "r9")], "experiment string, run_id string")
    r = R.register_candidates(best, ev).first()
    assert (r["model_name"], r["version"], r["alias"], r["status_tag"]) == ("fam-forecaster", 8, "candidate", "approved")


def test_resolve_models(spark):
    ev = events(spark, [("m", "champion", "r1", 1, 0), ("m", "challenger", "r2", 2, 0)])
    reqs = spark.createDataFrame([("q1", "default"), ("q2", "r1"), ("q3", "nope")], "request_id string, model_id string")
    rs = runs(spark, {"r1": 0.1})
    got = {r["request_id"]: (r["run_id"], r["resolved"]) for r in R.resolve_models(reqs, ev, rs, " PROD ", "m").collect()}
    assert got == {"q1": ("r1", True), "q2": ("r1", True), "q3": ("nope", False)}
    dev = {r["request_id"]: r["run_id"] for r in R.resolve_models(reqs, ev, rs, "development", "m").collect()}
    assert dev["q1"] == "r2"
    with pytest.raises(ValueError):
        R.resolve_models(reqs, ev, rs, "staging", "m")


def test_model_summary(spark):
    ev = events(spark, [("m", "champion", "r1", 1, 0), ("m", "candidate", "zz", 2, 0)])
    rs = spark.createDataFrame([("r1", "e.g", T0, True, {"b": "2", "a": "1"}, {}, {})], RUNS_SCHEMA)
    got = {r["alias"]: (r["run_date"], r["params_text"]) for r in R.model_summary(ev, rs).collect()}
    assert got == {"champion": ("NA", "a=1;b=2"), "candidate": ("NA", "NA")}
