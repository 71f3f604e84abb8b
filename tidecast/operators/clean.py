"""Cleaning: one quote per ticker and day, daily returns, the clean panel,
its statistics, the chronological split and winsorizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.panel import by_ticker
from tidecast.sources.quotes import normalize_quote_dates


def dedupe_panel(quotes: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (ticker, trading day): the line with the smallest seq
    (``keep="first"``) or the largest (``"last"``).

    The choice is ``min_by``/``max_by`` on seq in a hash aggregate (the
    chosen line's close is kept even when null), so Spark combines repeated
    lines map-side before shuffling; a ticker that is re-fetched thousands of
    times costs one partial row per task and key.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    dated = normalize_quote_dates(quotes).where(F.col("trade_date").isNotNull())
    pick_by, pick = (F.min_by, F.min) if keep == "first" else (F.max_by, F.max)
    return (
        dated.groupBy("ticker", F.col("trade_date").alias("date"))
        .agg(pick_by("close", "seq").alias("close"), pick("seq").alias("seq"))
    )


def daily_returns(panel: DataFrame) -> DataFrame:
    """close ÷ previous usable close − 1 over each ticker's rows with a close.

    Rows with a null close are dropped first, so a return spans the gap; a
    previous close of 0 gives a null return.
    """
    w = by_ticker()
    usable = panel.where(F.col("close").isNotNull())
    prev = F.lag("close").over(w)
    return usable.select(
        "ticker", "date", "close", (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("returns")
    )


def clip_returns(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip returns to the one-row (lo, hi) bounds; nulls and other columns stay.

    The bounds enter as a scalar subquery, evaluated once and shipped to
    every task like a broadcast value."""
    b = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    r = F.col("returns")
    clipped = F.when(r < lo, lo).when(r > hi, hi).otherwise(r)
    return clean.withColumn("returns", clipped)


def clean_panel(quotes: DataFrame, winsorize: bool = False, train_ratio: float = 0.8,
                q_low: float = 0.01, q_high: float = 0.99) -> DataFrame:
    """The clean panel: first line per key, usable closes, non-null returns.

    With ``winsorize`` the returns are clipped to bounds fitted on the
    training split (see :func:`winsor_bounds`).
    """
    clean = daily_returns(dedupe_panel(quotes, "first")).where(F.col("returns").isNotNull())
    if winsorize:
        bounds = winsor_bounds(split_by_date(clean, train_ratio), q_low, q_high)
        clean = clip_returns(clean, bounds)
    return clean


def clean_stats(quotes: DataFrame) -> DataFrame:
    """Counts of what cleaning removes, in one row."""
    dated = normalize_quote_dates(quotes).select("ticker", "trade_date")
    line_counts = dated.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("trade_date").isNull()).alias("bad_dates"),
    )
    deduped = dedupe_panel(quotes, "first")
    returns = daily_returns(deduped)
    key_counts = deduped.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("close").isNull()).alias("missing_removed"),
    )
    return_counts = returns.agg(
        F.count_if(F.col("returns").isNull()).alias("first_rows_removed"),
        F.count_if(F.col("returns").isNotNull()).alias("rows_kept"),
    )
    keys = key_counts.select(F.struct("*")).scalar()
    rets = return_counts.select(F.struct("*")).scalar()
    return line_counts.select(
        "lines",
        "bad_dates",
        (F.col("lines") - F.col("bad_dates") - keys.getField("distinct_keys")).alias("duplicates_removed"),
        keys.getField("missing_removed").alias("missing_removed"),
        rets.getField("first_rows_removed").alias("first_rows_removed"),
        rets.getField("rows_kept").alias("rows_kept"),
    )


def date_cutoff(panel: DataFrame, train_ratio: float = 0.8) -> DataFrame:
    """One row (cutoff, n_dates, k): the k-th smallest of the n distinct dates,
    k = floor(n · train_ratio).  Fails unless 1 ≤ k < n.

    Distinct dates are bounded by the calendar span (one per day), so they are
    gathered by a partial-then-merged ``collect_set`` into one sorted array;
    the failure is raised inside the job by ``raise_error``.
    """
    dates = panel.agg(F.sort_array(F.collect_set("date")).alias("dates"))
    n = F.size("dates")
    k = F.floor(n * F.lit(float(train_ratio))).cast("int")
    checked_k = F.when((k >= 1) & (k < n), k).otherwise(
        F.raise_error(F.concat(
            F.lit("split_by_date: need 1 <= k < n, got k="), k.cast("string"),
            F.lit(" n="), n.cast("string"),
        )).cast("int")
    )
    return dates.select(
        F.element_at("dates", checked_k).alias("cutoff"), n.cast("long").alias("n_dates"),
        k.cast("long").alias("k"),
    )


def with_split(panel: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Add ``split`` = train for date ≤ cutoff, else test.  The one-row cutoff
    is a scalar subquery, so the panel is neither shuffled nor joined."""
    c = cutoff.select("cutoff").scalar()
    return panel.withColumn(
        "split", F.when(F.col("date") <= c, F.lit("train")).otherwise(F.lit("test"))
    )


def split_by_date(panel: DataFrame, train_ratio: float = 0.8) -> DataFrame:
    """Label each panel row ``train`` (date ≤ cutoff) or ``test``."""
    return with_split(panel, date_cutoff(panel, train_ratio))


def exact_quantiles(df: DataFrame, column: str, shares: dict[str, float], accuracy: int = 100_000) -> DataFrame:
    """Exact linearly interpolated quantiles of a column in one row, named by ``shares``.

    Sketches give a narrow range around each quantile.  Only values in these
    ranges are then told apart, about 6 / ``accuracy`` of the rows each; all
    others are just counted, so no task holds or sorts the column.  Nulls don't
    count; without any value the result is null."""
    x = F.col(column)
    margin = 3.0 / accuracy
    around = [min(1.0, max(0.0, q + side * margin)) for q in shares.values() for side in (-1, 1)]
    sketch = df.agg(F.count(x).alias("n"), F.percentile_approx(x, around, accuracy).alias("edges")).select(F.struct("*")).scalar()
    edge = [F.get(sketch.getField("edges"), F.lit(k)) for k in range(len(around))]
    in_range = F.lit(False)
    for low, high in zip(edge[::2], edge[1::2]):
        in_range = in_range | x.between(low, high)
    gap = sum((x > e).cast("int") for e in edge)
    groups = df.where(x.isNotNull()).groupBy(F.when(in_range, x), F.when(~in_range, gap)).agg(
        F.min(x).alias("low"), F.max(x).alias("high"), F.count(F.lit(1)).alias("n"))
    ranked = groups.withColumn("end", F.sum("n").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, 0)))
    start, last = F.col("end") - F.col("n"), F.col("end") - 1
    missed = F.raise_error(F.lit(f"exact_quantiles: the sketch of {column} missed a quantile")).cast("double")
    at = lambda rank: F.max(F.when((start <= rank) & (rank <= last), F.when(
        (F.col("low") == F.col("high")) | (rank == start), F.col("low")).when(rank == last, F.col("high")).otherwise(missed)))
    picked = []
    for name, q in shares.items():
        place = (sketch.getField("n") - 1) * F.lit(float(q))
        below, above = at(F.floor(place)), at(F.ceil(place))
        picked.append((below + F.max(place - F.floor(place)) * (above - below)).alias(name))
    return ranked.agg(*picked)


def winsor_bounds(split_panel: DataFrame, q_low: float = 0.01, q_high: float = 0.99) -> DataFrame:
    """Exact linearly interpolated quantiles of training returns, pooled over
    tickers: one row (lo, hi)."""
    return exact_quantiles(split_panel.where(F.col("split") == "train"), "returns", {"lo": q_low, "hi": q_high})


def winsor_bounds_approx(split_panel: DataFrame, q_low: float = 0.01, q_high: float = 0.99,
                         accuracy: int = 100_000) -> DataFrame:
    """Approximate bounds for very large panels, by Spark's mergeable quantile
    sketch: each task summarises its rows and only the sketches are merged,
    so memory stays bounded at any scale.  The rank error is at most
    1/accuracy (1e-5 by default)."""
    train = split_panel.where(F.col("split") == "train")
    return train.agg(
        F.percentile_approx(F.col("returns"), F.lit(q_low), F.lit(accuracy)).alias("lo"),
        F.percentile_approx(F.col("returns"), F.lit(q_high), F.lit(accuracy)).alias("hi"),
    )


def winsorize_returns(clean: DataFrame, train_ratio: float = 0.8, q_low: float = 0.01,
                      q_high: float = 0.99) -> DataFrame:
    """Clip every clean row's return to bounds fitted on its training rows."""
    bounds = winsor_bounds(split_by_date(clean, train_ratio), q_low, q_high)
    return clip_returns(clean, bounds)
