"""Drift between a frozen baseline and current data, per column and per day.

Categorical tests compare category shares.  Numeric tests compare empirical
distribution functions, one task per column and value range: a range's task holds
the baseline's and all days' values there and knows the counts below it, so each
value travels once and the ranges' areas add up to the exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.workers import ensure_importable
from tidecast.functions.stats import chi2_sf, kolmogorov_pvalue, normal_two_sided
from tidecast.operators.value_ranges import binned_counts, compare_by_range, distinct_values, summaries

COL = "column_name"
STD_FLOOR = 0.001
LARGE_BASELINE = 1000
MAX_CATEGORIES = 5


# ---------------------------------------------------------------- long form

def long_values(df: DataFrame, columns: list[str], ids: list[str] = ()) -> DataFrame:
    """(ids..., column_name, value) for non-null, non-NaN values."""
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), COL, "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def column_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """A one-column table of monitored column names (planned from literals)."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias(COL))


# ---------------------------------------------------------------- test choice

def choose_drift_test(baseline: DataFrame, columns: list[str], up_to: int | None = None) -> DataFrame:
    """Per column: baseline rows, distinct non-null values and the test.  Jobs that
    only need the test count distinct values ``up_to`` one more than MAX_CATEGORIES."""
    n_rows = baseline.count()
    rows = F.lit(n_rows)
    distinct = distinct_values(baseline, columns, ranges_for(n_rows) if up_to is None else 1, up_to)
    names = column_names(baseline, columns)
    d = F.coalesce(F.col("distinct_values"), F.lit(0))
    test = F.when(rows > LARGE_BASELINE,
                  F.when(d > MAX_CATEGORIES, F.lit("wasserstein")).otherwise(F.lit("jensen_shannon"))
                  ).otherwise(
        F.when(d > MAX_CATEGORIES, F.lit("ks")).when(d == 2, F.lit("z_test")).otherwise(F.lit("chi_square")))
    return names.join(distinct, COL, "left").select(
        COL, rows.cast("long").alias("baseline_rows"), d.cast("long").alias("distinct_values"),
        test.alias("test"))


# ---------------------------------------------------------------- baseline reduction

VALUES_PER_RANGE = 1_000_000


def ranges_for(baseline_rows: int) -> int:
    """Value ranges per column so that each range's running sums and lookups
    cover about a million baseline values, however many there are."""
    return max(1, -(-int(baseline_rows) // VALUES_PER_RANGE))


def baseline_stats(baseline: DataFrame, buckets: int = 1, columns: list[str] | None = None) -> DataFrame:
    """Per column: n, total and population std of the baseline values, and the
    boundaries that split the column's work into ``buckets`` tasks.

    Only the boundaries' order matters for exactness.  They are computed once and
    kept, a row per column, so every later step sees the same ranges."""
    return summaries(baseline, buckets, columns).checkpoint(eager=True)


def range_ends(stats: DataFrame) -> dict[str, np.ndarray]:
    """The boundaries by column; there is one per million baseline values."""
    return {r[COL]: np.array(r["bounds"], float) for r in stats.select(COL, "bounds").collect()}


# ---------------------------------------------------------------- numeric tests per group

def numeric_tests(base_long: DataFrame, cur_long: DataFrame, group: str, buckets: int = 1) -> DataFrame:
    """Per (group, column): n, m, exact Wasserstein distance and KS gap of the
    group's current values against the whole baseline."""
    return compare_by_range(base_long, cur_long, group, range_ends(baseline_stats(base_long, buckets)))


def wasserstein_scores(tests: DataFrame, base_long: DataFrame | None, threshold: float = 0.1,
                       stats: DataFrame | None = None) -> DataFrame:
    std = (stats if stats is not None else baseline_stats(base_long)).select(COL, "std")
    score = F.col("distance") / F.greatest(F.col("std"), F.lit(STD_FLOOR))
    return tests.join(std, COL).withColumn("score", score).withColumn("drifted", F.col("score") >= threshold)


def ks_scores(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    lam = F.col("statistic") * F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    p = kolmogorov_pvalue(lam)
    return tests.withColumn("p_value", p).withColumn("score", F.col("p_value")).withColumn(
        "drifted", F.col("p_value") < alpha)


# ---------------------------------------------------------------- whole-sample Wasserstein

def wasserstein_distance(base_long: DataFrame, cur_long: DataFrame, buckets: int = 1) -> DataFrame:
    """Per column: area between the two empirical CDFs."""
    return compare_by_range(base_long, cur_long, None, range_ends(baseline_stats(base_long, buckets))).select(COL, "distance")


def wasserstein_drift(baseline: DataFrame, current: DataFrame, columns: list[str],
                      threshold: float = 0.1) -> DataFrame:
    stats = baseline_stats(baseline, ranges_for(baseline.count()), columns)
    d = compare_by_range(baseline, current, None, range_ends(stats), columns)
    std = stats.select(COL, "std")
    score = F.col("distance") / F.greatest(F.col("std"), F.lit(STD_FLOOR))
    return d.join(std, COL).select(COL, score.alias("score"), (score >= threshold).alias("drifted"))


def wasserstein_drift_approx(baseline: DataFrame, current: DataFrame, columns: list[str],
                             threshold: float = 0.1) -> DataFrame:
    """Wasserstein scores from counts and sums per value bin.

    Values are centred and scaled by the baseline's mean and spread and fall in
    bins that are narrow near the mean and widen away from it, some ten thousand
    per column whatever the row count.  The signed area between the two
    distribution functions is exact in every bin, tails included, so a score is
    off only by the bins in which the functions cross."""
    scale = {r[COL]: (r["total"] / r["n"], max(r["std"], STD_FLOOR)) for r in baseline_stats(baseline, columns=columns).collect()}
    bins = binned_counts(baseline, current, columns, scale).groupBy(COL, "bin").agg(
        *[F.sum(c).alias(c) for c in ("b", "c", "zb", "zc")], F.min("low").alias("low"), F.max("high").alias("high"))
    column = Window.partitionBy(COL)
    ordered = column.orderBy("bin")
    shares = bins.withColumn("nb", F.sum("b").over(column)).withColumn("nc", F.sum("c").over(column)).where(
        "nb > 0 and nc > 0").withColumn("gap", F.try_divide("b", "nb") - F.try_divide("c", "nc"))
    gaps = shares.select(
        "*", F.sum("gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.coalesce(F.lead("low").over(ordered), "high").alias("next"))
    high = F.col("high")
    inside = ((F.col("after") - F.col("gap")) * (high - F.col("low"))
              + F.try_divide(F.col("b") * high - F.col("zb"), F.col("nb"))
              - F.try_divide(F.col("c") * high - F.col("zc"), F.col("nc")))
    scores = gaps.groupBy(COL).agg(F.sum(F.abs(inside) + F.abs("after") * (F.col("next") - high)).alias("score"))
    return scores.select(COL, "score", (F.col("score") >= threshold).alias("drifted"))


# ---------------------------------------------------------------- categorical tests

def categories(long: DataFrame, digits: int = 6) -> DataFrame:
    return long.withColumn("value", F.round("value", digits) + F.lit(0.0))


def jensen_shannon(base_long: DataFrame, cur_long: DataFrame, group: str | None = None,
                   threshold: float = 0.1) -> DataFrame:
    """JS distance (natural log) of category shares per column (and group)."""
    g = [group] if group else []
    bc = base_long.groupBy(COL, "value").agg(F.count(F.lit(1)).alias("cb"))
    bn = base_long.groupBy(COL).agg(F.count(F.lit(1)).alias("nb"))
    cc = cur_long.groupBy(*g, COL, "value").agg(F.count(F.lit(1)).alias("cc"))
    cn = cur_long.groupBy(*g, COL).agg(F.count(F.lit(1)).alias("nc"))
    keys = cn.select(*g, COL)
    # Baseline categories for every (group, column) present: a handful each.
    bexp = keys.join(bc, COL)
    j = bexp.join(cc, [*g, COL, "value"], "full").join(bn, COL).join(cn, [*g, COL])
    p = F.coalesce(F.col("cb"), F.lit(0)) / F.col("nb")
    q = F.coalesce(F.col("cc"), F.lit(0)) / F.col("nc")
    mid = (p + q) / 2

    def xlogy(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x / mid)).otherwise(F.lit(0.0))

    div = F.sum(F.lit(0.5) * xlogy(p) + F.lit(0.5) * xlogy(q))
    out = j.groupBy(*g, COL).agg(div.alias("div"))
    score = F.sqrt(F.greatest(F.col("div"), F.lit(0.0)))
    return out.select(*g, COL, score.alias("score"), (score >= threshold).alias("drifted"))


def category_test(base_long: DataFrame, cur_long: DataFrame, group: str | None = None,
                  alpha: float = 0.05) -> DataFrame:
    """Chi-square goodness of fit of current counts against baseline shares.
    With exactly two baseline categories the p-value is that of a two-proportion
    z-test; a constant column has p-value 1."""
    ensure_importable(base_long.sparkSession)
    g = [group] if group else []
    bc = base_long.groupBy(COL, "value").agg(F.count(F.lit(1)).alias("cb"))
    bn = base_long.groupBy(COL).agg(F.count(F.lit(1)).alias("nb"), F.count_distinct("value").alias("k"))
    cc = cur_long.groupBy(*g, COL, "value").agg(F.count(F.lit(1)).alias("cc"))
    cn = cur_long.groupBy(*g, COL).agg(F.count(F.lit(1)).alias("nc"))
    j = cn.join(bc, COL).join(bn, COL).join(cc, [*g, COL, "value"], "left")
    obs = F.coalesce(F.col("cc"), F.lit(0)).cast("double")
    exp = F.col("cb") / F.col("nb") * F.col("nc")
    first_cat = F.min(F.struct("value", "cb", F.coalesce("cc", F.lit(0)).alias("cc")))
    agg = j.groupBy(*g, COL).agg(
        F.sum(F.pow(obs - exp, 2) / exp).alias("chi2"), F.first("k").alias("k"),
        F.first("nb").alias("nb"), F.first("nc").alias("nc"), first_cat.alias("c1"))
    p1 = F.col("c1.cb") / F.col("nb")
    p2 = F.col("c1.cc") / F.col("nc")
    pooled = (F.col("c1.cb") + F.col("c1.cc")) / (F.col("nb") + F.col("nc"))
    # A constant column has no spread; the tail functions see every row, so z is null there.
    z = F.try_divide(p1 - p2, F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("nb") + F.lit(1.0) / F.col("nc"))))
    pval = F.when(F.col("k") == 2, normal_two_sided(z)).otherwise(chi2_sf(F.col("chi2"), (F.col("k") - 1).cast("double")))
    pval = F.when(F.col("k") < 2, F.lit(1.0)).otherwise(pval)
    return agg.select(*g, COL, F.col("chi2").alias("statistic"), pval.alias("p_value"),
                      (pval < alpha).alias("drifted"))


# ---------------------------------------------------------------- frozen baseline aggregates

@dataclass
class BaselineReduction:
    """The baseline aggregates every daily comparison needs, computed once
    when the baseline is frozen: the test chosen per column, and for numeric
    columns the per-column stats and value-range bounds."""
    choice: DataFrame
    stats: DataFrame

    @staticmethod
    def of(baseline: DataFrame, columns: list[str]) -> "BaselineReduction":
        choice = choose_drift_test(baseline, columns, MAX_CATEGORIES + 1).drop("distinct_values").checkpoint(eager=True)
        rows = choice.agg(F.max("baseline_rows")).head()[0] or 0
        numeric = [r[COL] for r in choice.where(F.col("test").isin("wasserstein", "ks")).collect()]
        return BaselineReduction(choice, baseline_stats(baseline, ranges_for(rows), numeric or columns[:1]))

    def save(self, path: str) -> None:
        self.choice.write.mode("overwrite").parquet(f"{path}/choice")
        self.stats.drop("bounds").write.mode("overwrite").parquet(f"{path}/stats")
        buckets = 1 + max(map(len, range_ends(self.stats).values()), default=0)
        if buckets > 1:
            self.stats.select(COL, "bounds").write.mode("overwrite").parquet(f"{path}/bounds")
        spark = self.choice.sparkSession
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{path}/ranges")

    @staticmethod
    def load(spark, path: str) -> "BaselineReduction":
        choice, stats = (spark.read.parquet(f"{path}/{part}") for part in ("choice", "stats"))
        if spark.read.parquet(f"{path}/ranges").head()[0] > 1:
            return BaselineReduction(choice, stats.join(spark.read.parquet(f"{path}/bounds"), COL))
        return BaselineReduction(choice, stats.withColumn("bounds", F.array().cast("array<double>")))


# ---------------------------------------------------------------- daily monitoring

def daily_drift(baseline: DataFrame, current: DataFrame, columns: list[str],
                date_col: str = "date", reduced: "BaselineReduction | None" = None) -> DataFrame:
    """Per (date, column): score and drifted flag by the test chosen for the
    column.  The choice table has one row per monitored column, so it is read
    at planning time and only the tests some column needs are planned.  With
    a frozen ``reduced`` baseline, the choice and the numeric baseline
    aggregates are read instead of recomputed."""
    chosen: dict[str, list[str]] = {}
    rows = 0
    choice = reduced.choice if reduced is not None else choose_drift_test(baseline, columns, MAX_CATEGORIES + 1)
    for r in choice.where(F.col(COL).isin(*columns)).collect():
        chosen.setdefault(r["test"], []).append(r[COL])
        rows = r["baseline_rows"]
    parts = []
    numeric = chosen.get("wasserstein", []) + chosen.get("ks", [])
    if numeric:
        stats = reduced.stats if reduced is not None else baseline_stats(baseline, ranges_for(rows), numeric)
        tests = compare_by_range(baseline, current, date_col, range_ends(stats), numeric)
        if chosen.get("wasserstein"):
            w = tests.where(F.col(COL).isin(*chosen["wasserstein"]))
            parts.append(wasserstein_scores(w, None, stats=stats).select(date_col, COL, "score", "drifted"))
        if chosen.get("ks"):
            k = tests.where(F.col(COL).isin(*chosen["ks"]))
            parts.append(ks_scores(k).select(date_col, COL, "score", "drifted"))
    if chosen.get("jensen_shannon"):
        cols = chosen["jensen_shannon"]
        js = jensen_shannon(categories(long_values(baseline, cols)),
                            categories(long_values(current, cols, [date_col])), date_col)
        parts.append(js.select(date_col, COL, "score", "drifted"))
    cat_cols = chosen.get("chi_square", []) + chosen.get("z_test", [])
    if cat_cols:
        ct = category_test(categories(long_values(baseline, cat_cols)),
                           categories(long_values(current, cat_cols, [date_col])), date_col)
        parts.append(ct.select(date_col, COL, F.col("p_value").alias("score"), "drifted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prediction_drift(daily: DataFrame, date_col: str = "date") -> DataFrame:
    return daily.where(F.col(COL) == "prediction").select(date_col, "score", "drifted")


def drifted_columns(daily: DataFrame, current: DataFrame, n_columns: int,
                    date_col: str = "date") -> DataFrame:
    """Per current date: monitored columns that drift and their share.  A
    column without values that day has no test row and does not drift."""
    dates = current.select(date_col).distinct()
    counts = daily.groupBy(date_col).agg(F.count_if("drifted").alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    return dates.join(counts, date_col, "left").select(
        date_col, n.alias("num_drifted_columns"), (n / F.lit(float(n_columns))).alias("share_drifted"))


def missing_share(current: DataFrame, column: str = "prediction", date_col: str = "date") -> DataFrame:
    v = F.col(column)
    return current.groupBy(date_col).agg(
        F.avg((v.isNull() | F.isnan(v)).cast("double")).alias("share_missing"))


def latest_dates(df: DataFrame, n: int, date_col: str = "date") -> DataFrame:
    """Rows whose date is among the n latest distinct dates.  The distinct
    dates are few (one per day), so their top n is a small sort."""
    top = df.select(date_col).distinct().orderBy(F.col(date_col).desc()).limit(n)
    return df.join(F.broadcast(top), date_col, "left_semi")


def drift_report(baseline: DataFrame, current: DataFrame, columns: list[str], backfill: int = 20,
                 date_col: str = "date", reduced: "BaselineReduction | None" = None) -> DataFrame:
    """Per latest current date: row count, prediction drift score, drifted
    columns and share of missing predictions."""
    recent = latest_dates(current, backfill, date_col)
    daily = daily_drift(baseline, recent, columns, date_col, reduced)
    rows = recent.groupBy(date_col).agg(F.count(F.lit(1)).cast("int").alias("num_tickers"))
    pred = prediction_drift(daily, date_col).select(date_col, F.col("score").alias("prediction_drift"))
    cols = drifted_columns(daily, recent, len(columns), date_col).select(date_col, "num_drifted_columns")
    miss = missing_share(recent, "prediction", date_col).select(
        date_col, F.col("share_missing").alias("share_missing_values"))
    from tidecast.functions.dates import utc_midnight

    return (rows.join(pred, date_col, "left").join(cols, date_col, "left").join(miss, date_col, "left")
            .select(utc_midnight(date_col).alias("timestamp"), "num_tickers", "prediction_drift",
                    "num_drifted_columns", "share_missing_values"))


def metric_series(metrics: DataFrame, column: str, limit: int = 50) -> DataFrame:
    return metrics.select("timestamp", F.col(column).cast("double").alias("value")).orderBy(
        F.col("timestamp").desc()).limit(limit)


def ticker_count_range(metrics: DataFrame) -> DataFrame:
    return metrics.agg(F.min("num_tickers").cast("int").alias("min_tickers"),
                       F.max("num_tickers").cast("int").alias("max_tickers"))
