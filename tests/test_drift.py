import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.functions.stats import chi2_sf_scalar, kolmogorov_pvalue
from tidecast.operators import drift as D
from tidecast.operators import value_ranges


def long_df(spark, values, group=None):
    if group is None:
        return spark.createDataFrame([("x", float(v)) for v in values], "column_name string, value double")
    return spark.createDataFrame([(g, "x", float(v)) for g, v in values], "g int, column_name string, value double")


def brute(base, cur):
    base, cur = np.sort(base), np.sort(cur)
    grid = np.union1d(base, cur)
    fb = np.searchsorted(base, grid, side="right") / len(base)
    fc = np.searchsorted(cur, grid, side="right") / len(cur)
    area = float(np.sum(np.abs(fb - fc)[:-1] * np.diff(grid)))
    return area, float(np.max(np.abs(fb - fc)))


def test_two_point_example(spark):
    b = long_df(spark, [0, 2])
    c = long_df(spark, [(1, 1), (1, 3)], group=True)
    t = D.numeric_tests(b, c, "g").first()
    assert t["distance"] == pytest.approx(1.0)
    assert t["statistic"] == pytest.approx(0.5)
    w = D.wasserstein_drift(spark.createDataFrame([(0.0,), (2.0,)], "x double"),
                            spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"]).first()
    assert w["score"] == pytest.approx(1.0)


def test_daily_engine_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    base = np.round(rng.normal(0, 1, 400), 1)  # rounded: many ties
    days = {g: np.round(rng.normal(0.3 * (g % 3), 1 + 0.2 * g, 5 + 7 * g), 1) for g in range(6)}
    days[6] = np.array([base[0]])  # a single value equal to a baseline value
    cur = [(g, float(v)) for g, vals in days.items() for v in vals]
    for buckets in (1, 7, 32):
        got = {r["g"]: (r["distance"], r["statistic"]) for r in
               D.numeric_tests(long_df(spark, base), long_df(spark, cur, group=True), "g", buckets).collect()}
        for g, vals in days.items():
            area, ks = brute(base, vals)
            assert got[g][0] == pytest.approx(area, abs=1e-9), (g, buckets)
            assert got[g][1] == pytest.approx(ks, abs=1e-12), (g, buckets)


def test_whole_sample_wasserstein_and_self(spark):
    rng = np.random.default_rng(2)
    b, c = rng.normal(0, 1, 300), rng.normal(0.5, 2, 200)
    bdf = spark.createDataFrame([(float(v),) for v in b], "x double")
    cdf = spark.createDataFrame([(float(v),) for v in c], "x double")
    w = D.wasserstein_drift(bdf, cdf, ["x"]).first()
    assert w["score"] == pytest.approx(brute(b, c)[0] / np.std(b), rel=1e-9)
    assert D.wasserstein_drift(bdf, bdf, ["x"]).first()["score"] == pytest.approx(0.0, abs=1e-12)
    for buckets in (1, 5, 16):
        d = D.wasserstein_distance(D.long_values(bdf, ["x"]), D.long_values(cdf, ["x"]), buckets).first()
        assert d["distance"] == pytest.approx(brute(b, c)[0], rel=1e-9)
    assert D.ranges_for(10) == 1 and D.ranges_for(2_500_000) == 3 and D.ranges_for(10**12) == 10**6
    approx = D.wasserstein_drift_approx(bdf, cdf, ["x"]).first()["score"]
    assert abs(approx - w["score"]) <= 0.01 + 0.01 * w["score"]


def test_binned_wasserstein_counts_the_tails(spark):
    rng = np.random.default_rng(5)
    b, c = rng.normal(0, 0.02, 3000), rng.normal(0.001, 0.02, 2000)
    b[:9], c[:3] = 99.0, -0.99  # rare spikes far outside the rest
    frames = [spark.createDataFrame([(float(v), float(v) * 1e3 + 1e6, 7.0) for v in x], "x double, far double, same double") for x in (b, c)]
    exact = {r["column_name"]: r["score"] for r in D.wasserstein_drift(*frames, ["x", "far", "same"]).collect()}
    binned = {r["column_name"]: r["score"] for r in D.wasserstein_drift_approx(*frames, ["x", "far", "same"]).collect()}
    assert binned.keys() == exact.keys()
    assert binned["x"] > 0.05 and binned["same"] == 0
    for column, score in exact.items():
        assert abs(binned[column] - score) <= 0.001 + 0.001 * score
    assert D.wasserstein_drift_approx(frames[0], frames[1].limit(0), ["x"]).count() == 0


def test_choose_drift_test(spark):
    small = spark.createDataFrame([(float(i % 2), float(i), float(i % 4)) for i in range(100)], "a double, b double, c double")
    got = {r["column_name"]: r["test"] for r in D.choose_drift_test(small, ["a", "b", "c"]).collect()}
    assert got == {"a": "z_test", "b": "ks", "c": "chi_square"}
    big = spark.createDataFrame([(float(i % 3), float(i)) for i in range(1001)], "a double, b double")
    got = {r["column_name"]: r["test"] for r in D.choose_drift_test(big, ["a", "b"]).collect()}
    assert got == {"a": "jensen_shannon", "b": "wasserstein"}


def test_jensen_shannon(spark):
    b = long_df(spark, [0, 0, 1, 1])
    assert D.jensen_shannon(b, long_df(spark, [0, 1])).first()["score"] == pytest.approx(0.0, abs=1e-12)
    s = D.jensen_shannon(b, long_df(spark, [2, 2])).first()["score"]
    assert s == pytest.approx(math.sqrt(math.log(2)))


def test_category_test(spark):
    base = long_df(spark, [0] * 50 + [1] * 30 + [2] * 20)
    cur = long_df(spark, [0] * 20 + [1] * 20 + [2] * 10 + [7] * 3)
    r = D.category_test(base, cur).first()
    n = 53
    expected = [0.5 * n, 0.3 * n, 0.2 * n]
    stat = sum((o - e) ** 2 / e for o, e in zip([20, 20, 10], expected))
    assert r["statistic"] == pytest.approx(stat)
    assert r["p_value"] == pytest.approx(chi2_sf_scalar(stat, 2))


def test_category_test_with_two_values_or_one(spark):
    two = D.category_test(long_df(spark, [0] * 50 + [1] * 50), long_df(spark, [0] * 30 + [1] * 10)).first()
    assert two["statistic"] == pytest.approx(10.0)
    assert two["p_value"] == pytest.approx(0.0069, abs=3e-4)
    one = D.category_test(long_df(spark, [3] * 20), long_df(spark, [3] * 5)).first()
    assert (one["statistic"], one["p_value"], one["drifted"]) == (0.0, 1.0, False)


def test_tail_probabilities(spark):
    assert chi2_sf_scalar(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi2_sf_scalar(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-6)
    assert chi2_sf_scalar(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-6)
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (1.36,), (2.0,)], "lam double")
    p = [r[0] for r in df.select(kolmogorov_pvalue(F.col("lam"))).collect()]
    assert p == pytest.approx([1.0, 0.963945, 0.269999, 0.049486, 0.000671], abs=1e-5)


def test_missing_share(spark):
    import datetime as dt

    d = dt.date(2025, 1, 1)
    df = spark.createDataFrame([(d, 1.0), (d, None), (d, float("nan")), (d, 2.0)], "date date, prediction double")
    assert D.missing_share(df).first()["share_missing"] == pytest.approx(0.5)


def test_daily_drift_routes_columns_to_their_tests(spark):
    import datetime as dt

    rng = np.random.default_rng(4)
    base_rows = [(float(x), float(i % 3)) for i, x in enumerate(rng.normal(0, 1, 1200))]
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    cur_rows = [(d1, float(x), 0.0) for x in rng.normal(0, 1, 30)] + \
               [(d2, float(x), float(i % 2)) for i, x in enumerate(rng.normal(2, 1, 30))]
    base = spark.createDataFrame(base_rows, "x double, c double")
    cur = spark.createDataFrame(cur_rows, "date date, x double, c double")
    daily = {(r["date"], r["column_name"]): r for r in D.daily_drift(base, cur, ["x", "c"]).collect()}
    bx = np.array([r[0] for r in base_rows])
    for d in (d1, d2):
        cx = np.array([r[1] for r in cur_rows if r[0] == d])
        assert daily[(d, "x")]["score"] == pytest.approx(brute(bx, cx)[0] / np.std(bx), rel=1e-9)
        assert daily[(d, "x")]["drifted"] == (daily[(d, "x")]["score"] >= 0.1)
    assert daily[(d2, "x")]["drifted"]
    # Baseline shares 1/3 each; day 1 is all 0: JS distance of (1/3,1/3,1/3) vs (1,0,0).
    p, q = np.array([1 / 3] * 3), np.array([1.0, 0, 0])
    m = (p + q) / 2
    js = 0.5 * np.sum(p * np.log(p / m)) + 0.5 * np.sum(q[q > 0] * np.log(q[q > 0] / m[q > 0]))
    assert daily[(d1, "c")]["score"] == pytest.approx(math.sqrt(js))
    counts = {r["date"]: r["num_drifted_columns"] for r in D.drifted_columns(
        D.daily_drift(base, cur, ["x", "c"]), cur, 2).collect()}
    assert counts == {d: sum(daily[(d, c)]["drifted"] for c in ("x", "c")) for d in (d1, d2)}


@pytest.mark.parametrize("per_range", [1_000_000, 200])
def test_frozen_reduction_gives_the_same_daily_drift(spark, monkeypatch, per_range):
    import datetime as dt
    import os
    import tempfile

    rng = np.random.default_rng(8)
    base = spark.createDataFrame([(float(x), float(y)) for x, y in zip(rng.normal(0, 1, 1500), rng.gamma(2, 1, 1500))],
                                 "x double, y double")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    cur = spark.createDataFrame([(d, float(x), float(y)) for d in (d1, d2)
                                 for x, y in zip(rng.normal(0.2, 1, 40), rng.gamma(2, 1.2, 40))],
                                "date date, x double, y double")
    direct = sorted(map(tuple, D.daily_drift(base, cur, ["x", "y"]).collect()))
    path = os.path.join(tempfile.mkdtemp(prefix="reduction-"), "r")
    monkeypatch.setattr(D, "VALUES_PER_RANGE", per_range)
    D.BaselineReduction.of(base, ["x", "y"]).save(path)
    frozen = sorted(map(tuple, D.daily_drift(base, cur, ["x", "y"], reduced=D.BaselineReduction.load(spark, path)).collect()))
    assert [(a[0], a[1], a[3]) for a in direct] == [(b[0], b[1], b[3]) for b in frozen]
    assert [a[2] for a in direct] == pytest.approx([b[2] for b in frozen], rel=1e-12)


def test_frozen_reduction_holds_no_row_for_each_value(spark, tmp_path):
    base = spark.range(3000).select(F.rand(3).alias("x"), F.rand(4).alias("y"))
    D.BaselineReduction.of(base, ["x", "y"]).save(str(tmp_path / "r"))
    tables = [p for p in (tmp_path / "r").iterdir()]
    assert len(tables) >= 3
    assert sum(spark.read.parquet(str(p)).count() for p in tables) < 10


def test_ranges_agree_with_brute_force_on_repeated_and_missing_values(spark):
    rng = np.random.default_rng(21)
    base = np.r_[np.zeros(500), np.round(rng.normal(0, 2, 300), 1), np.full(40, -7.5)]
    current = np.r_[np.zeros(30), rng.normal(5, 3, 50), [np.nan, -20.0, 90.0]]
    frames = [spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double") for x in (base, current)]
    area, gap = brute(base, current[~np.isnan(current)])
    for ends in ([], [0.0], [-7.5, 0.0, 0.0, 3.0], [-50.0, 100.0]):
        got = D.compare_by_range(*frames, None, {"x": np.array(ends, float)}, ["x"]).first()
        assert (got["n"], got["m"]) == (840, 82)
        assert (got["distance"], got["statistic"]) == pytest.approx((area, gap), rel=1e-12), ends
    assert D.choose_drift_test(frames[0], ["x"]).first()["distinct_values"] == len(set(base))


def test_baseline_is_summarised_in_one_pass_and_counted_once(spark):
    from tidecast.operators.value_ranges import compare_by_range, summaries

    rng = np.random.default_rng(4)
    x = np.r_[rng.normal(5, 2, 3000), np.full(500, 9.0)]
    base = spark.createDataFrame([(float(v), None if k % 3 else float(k)) for k, v in enumerate(x)], "x double, y double").repartition(5)
    stats = {r["column_name"]: r for r in summaries(base, 7, ["x", "y"]).collect()}
    assert stats["x"]["n"] == 3500 and stats["y"]["n"] == 1167
    assert stats["x"]["std"] == pytest.approx(x.std()) and stats["x"]["total"] == pytest.approx(x.sum())
    assert np.allclose(stats["x"]["bounds"], np.quantile(x, np.arange(1, 7) / 7), atol=0.1)
    ends = {c: np.array(r["bounds"]) for c, r in stats.items()}
    plan = compare_by_range(base, base, None, ends, ["x", "y"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 4  # counts and values, each of two tables


def test_counting_a_few_distinct_values_chooses_the_same_tests(spark):
    rows = [(float(i % 2), float(i % 5), float(i % 6), float(i), None) for i in range(1_500)]
    table = spark.createDataFrame(rows, "two double, five double, six double, many double, none double").repartition(3)
    for part in (table, table.limit(900)):
        every, few = ({r["column_name"]: r for r in D.choose_drift_test(part, table.columns, up_to).collect()} for up_to in (None, 6))
        assert {c: r["test"] for c, r in every.items()} == {c: r["test"] for c, r in few.items()}
        assert {c: r["distinct_values"] for c, r in few.items()} == {"two": 2, "five": 5, "six": 6, "many": 6, "none": 0}


def test_keys_that_lie_close_together_are_counted_without_sorting(monkeypatch):
    rng = np.random.default_rng(6)
    close, far = rng.integers(19_000, 19_500, 5000), rng.integers(-10**12, 10**12, 50).repeat(2)
    wanted = [np.unique(keys, return_counts=True) for keys in (close, far)]
    assert all(np.array_equal(a, b) for a, b in zip(value_ranges._key_counts(far), wanted[1]))
    monkeypatch.setattr(value_ranges.np, "unique", lambda *a, **k: pytest.fail("keys were sorted"))
    assert all(np.array_equal(a, b) for a, b in zip(value_ranges._key_counts(close), wanted[0]))
