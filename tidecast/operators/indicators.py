"""Technical indicators and calendar terms over each ticker's clean series.

Single indicators are built-in window aggregates over one
``partitionBy(ticker).orderBy(date)`` spec, so they share an exchange and a sort.
The feature table needs all of them, and exponential averages, which are recursive
and which no window frame expresses.  There, a window only puts each series in
order; one pass over many series at a time then works out every column with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidecast.functions.calendar import calendar_columns
from tidecast.functions.workers import ensure_importable
from tidecast.operators.panel import by_ticker, full_window

KEYS = ("ticker", "date")

FEATURE_COLUMNS = (
    "returns_lag1", "returns_lag2", "returns_lag3",
    "sma_10", "sma_50", "ema_12", "ema_26",
    "macd", "macd_signal", "macd_hist",
    "bb_middle", "bb_std", "bb_upper", "bb_lower", "bb_width",
    "rsi_14", "roc_10",
)
CALENDAR_COLUMNS = ("month_sin", "month_cos", "week_sin", "week_cos")


def lag_names(lags: int) -> list[str]:
    return [f"returns_lag{k}" for k in range(1, lags + 1)]


def feature_names(lags: int = 3, calendar: bool = False) -> list[str]:
    """Model input columns in their fixed order."""
    names = lag_names(lags) + [c for c in FEATURE_COLUMNS if not c.startswith("returns_lag")]
    return names + (list(CALENDAR_COLUMNS) if calendar else [])


# ---------------------------------------------------------------- windows

def lag_columns(lags: int = 3):
    w = by_ticker()
    return [F.lag("returns", k).over(w).alias(f"returns_lag{k}") for k in range(1, lags + 1)]


def sma_column(n: int):
    return full_window(n, F.avg("close"), "close").alias(f"sma_{n}")


def bollinger_columns(window: int = 20, k: float = 2.0):
    mid = full_window(window, F.avg("close"), "close")
    std = full_window(window, F.stddev_samp("close"), "close")
    upper = mid + F.lit(k) * std
    lower = mid - F.lit(k) * std
    return [
        mid.alias("bb_middle"), std.alias("bb_std"), upper.alias("bb_upper"),
        lower.alias("bb_lower"), F.try_divide(upper - lower, mid).alias("bb_width"),
    ]


def rsi_column(window: int = 14):
    """Simple-mean RSI: 100 when only gains, null for a flat window or when
    any of the window's close differences is missing."""
    w = by_ticker()
    d = F.col("close") - F.lag("close").over(w)
    gain_x = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss_x = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    gain = full_window(window, F.avg(gain_x), gain_x)
    loss = full_window(window, F.avg(loss_x), loss_x)
    rsi = (
        F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
        .when((loss == 0) & (gain > 0), F.lit(100.0))
    )
    return rsi.alias(f"rsi_{window}")


def roc_column(periods: int = 10):
    back = F.lag("close", periods).over(by_ticker())
    return (F.try_divide(F.col("close"), back) - F.lit(1.0)).alias(f"roc_{periods}")


def lag_features(clean: DataFrame, lags: int = 3) -> DataFrame:
    return clean.select(*KEYS, "returns", *lag_columns(lags))


def moving_averages(clean: DataFrame, windows=(10, 50)) -> DataFrame:
    return clean.select(*KEYS, "close", *[sma_column(n) for n in windows])


def bollinger_bands(clean: DataFrame, window: int = 20, k: float = 2.0) -> DataFrame:
    return clean.select(*KEYS, *bollinger_columns(window, k))


def rsi(clean: DataFrame, window: int = 14) -> DataFrame:
    return clean.select(*KEYS, rsi_column(window))


def rate_of_change(clean: DataFrame, periods: int = 10) -> DataFrame:
    return clean.select(*KEYS, roc_column(periods))


def calendar_fourier(clean: DataFrame) -> DataFrame:
    return clean.select(*KEYS, *calendar_columns("date"))


# ---------------------------------------------------------------- whole series at once

EMA_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "macd_hist")
#: Rows that a task works on at once; series stay whole.
ROWS_AT_ONCE = 100_000

Columns = dict[str, np.ndarray]


def _whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Many rows at a time, cut only where a series begins (``place`` is 1)."""
    held, n_rows = [], 0
    for batch in batches:
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1)
        if n_rows + batch.num_rows > ROWS_AT_ONCE and len(starts):
            cut = int(starts[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, n_rows = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        n_rows += batch.num_rows
    if n_rows:
        yield pa.Table.from_batches(held)


def _map_series(df: DataFrame, names: list[str], compute: Callable[[Columns], Columns], some_rows: bool = False) -> DataFrame:
    """Append the columns ``names``, which ``compute`` gives for whole series in order
    of date.  It gets the numbers of the table and ``place``, a row's number in its
    series; NaN stands for null.  With ``some_rows``, it also gives the numbers of the
    rows to keep, as ``_rows``."""
    ensure_importable(df.sparkSession)
    kept = df.columns
    numbers = [f.name for f in df.schema.fields if f.dataType == DoubleType()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_series(batches):
            if not table.num_rows:
                continue
            place = table["place"].to_numpy()
            if place[0] != 1 or np.any((place[1:] != 1) & (place[1:] != place[:-1] + 1)):
                raise RuntimeError("the rows of a series are not in order")
            with np.errstate(all="ignore"):
                new = compute({"place": place, **{c: table[c].to_numpy() for c in numbers}})
            out = table.select(kept)
            if some_rows:
                out = out.take(pa.array(new["_rows"]))
            for name in names:
                out = out.append_column(name, pa.array(new[name], pa.float64(), from_pandas=True))
            yield from out.combine_chunks().to_batches()

    ordered = df.withColumn("place", F.row_number().over(by_ticker()))
    return ordered.mapInArrow(run, StructType(list(df.schema.fields) + [StructField(c, DoubleType()) for c in names]))


def _back(x: np.ndarray, k: int, place: np.ndarray) -> np.ndarray:
    """The value k rows before, in the same series."""
    out = np.full(len(x), np.nan)
    out[k:] = x[:max(0, len(x) - k)]
    out[place <= k] = np.nan
    return out


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def _trailing(x: np.ndarray, n: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and squared deviations of the last n values, added up from the oldest on."""
    mean, squares, total = (np.full(len(x), np.nan) for _ in range(3))
    size = len(x) - n + 1
    if size > 0:
        so_far, moment, added = np.zeros(size), np.zeros(size), np.zeros(size)
        for k in range(n):
            value = x[k:k + size]
            delta = value - so_far
            step = delta / (k + 1)
            so_far += step
            moment += delta * (delta - step)
            added += value
        total[n - 1:], squares[n - 1:] = added, moment
        mean = total / n
    mean[place < n] = squares[place < n] = np.nan
    return mean, squares


def _exponential(close: np.ndarray, place: np.ndarray, fast: int, slow: int, signal: int) -> Columns:
    """e_0 = x_0, e_t = (1 − α)·e_{t−1} + α·x_t with α = 2 ÷ (span + 1)."""
    series = np.cumsum(place == 1)

    def ema(x: np.ndarray, span: int) -> np.ndarray:
        return pd.Series(x).groupby(series).ewm(span=span, adjust=False).mean().to_numpy()

    e_fast, e_slow = ema(close, fast), ema(close, slow)
    line = e_fast - e_slow
    smooth = ema(line, signal)
    return dict(zip(EMA_COLUMNS, (e_fast, e_slow, line, smooth, line - smooth)))


def with_exponential_averages(clean: DataFrame, fast: int = 12, slow: int = 26,
                              signal: int = 9) -> DataFrame:
    """Append ema_12, ema_26, macd, macd_signal and macd_hist to every row."""
    return _map_series(clean, list(EMA_COLUMNS), lambda c: _exponential(c["close"], c["place"], fast, slow, signal))


def exponential_averages(clean: DataFrame) -> DataFrame:
    ema = with_exponential_averages(clean.select(*KEYS, "close"))
    return ema.select(*KEYS, "close", "ema_12", "ema_26")


def macd(clean: DataFrame) -> DataFrame:
    ema = with_exponential_averages(clean.select(*KEYS, "close"))
    return ema.select(*KEYS, "macd", "macd_signal", "macd_hist")


# ---------------------------------------------------------------- full table

def _indicators(c: Columns, lags: int) -> Columns:
    """Every indicator of whole series, by the rules of the single ones above."""
    close, place = c["close"], c["place"]
    out = {name: _back(c["returns"], k, place) for k, name in enumerate(lag_names(lags), 1)}
    for n in (10, 50):
        out[f"sma_{n}"] = _trailing(close, n, place)[0]
    middle, squares = _trailing(close, 20, place)
    std = np.sqrt(squares / 19)
    upper, lower = middle + 2.0 * std, middle - 2.0 * std
    change = close - _back(close, 1, place)
    gain, loss = (_trailing(np.maximum(x, 0.0), 14, place)[0] for x in (change, -change))
    rsi_14 = np.where(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss), np.where((loss == 0) & (gain > 0), 100.0, np.nan))
    return out | _exponential(close, place, 12, 26, 9) | {
        "bb_middle": middle, "bb_std": std, "bb_upper": upper, "bb_lower": lower, "bb_width": _ratio(upper - lower, middle),
        "rsi_14": rsi_14, "roc_10": _ratio(close, _back(close, 10, place)) - 1.0,
    }


def indicator_table(clean: DataFrame, lags: int = 3, calendar: bool = True) -> DataFrame:
    """Every indicator on every clean row, nulls kept (warm-up rows included)."""
    table = _map_series(clean.select(*KEYS, "close", "returns"), feature_names(lags), lambda c: _indicators(c, lags))
    return table.select("*", *calendar_columns("date")) if calendar else table


def build_features(clean: DataFrame, lags: int = 3, calendar: bool = True, steps: int = 0, first_lead: int = 0,
                   labelled: str = "returns") -> DataFrame:
    """The feature table: keys, returns and all indicator columns, rows with
    any null dropped; close is not output.

    With ``steps``, also that many labels: y_step_i is the return (or another column
    ``labelled``) of the feature row (i − 1 + first_lead) rows later in the ticker, null
    where there is none."""
    names = feature_names(lags)
    labels = [f"y_step_{i}" for i in range(1, steps + 1)]

    def compute(c: Columns) -> Columns:
        found = _indicators(c, lags)
        rows = np.flatnonzero(~np.isnan(np.stack([c["returns"], *(found[n] for n in names)])).any(axis=0))
        out = {n: found[n][rows] for n in names}
        actual, series = c[labelled][rows], np.cumsum(c["place"] == 1)[rows]
        for i, label in enumerate(labels):
            ahead = i + first_lead
            out[label] = np.full(len(rows), np.nan)
            same = np.flatnonzero(series[ahead:] == series[:max(0, len(rows) - ahead)])
            out[label][same] = actual[same + ahead]
        return out | {"_rows": rows}

    table = _map_series(clean.select(*dict.fromkeys([*KEYS, "close", "returns", labelled])), names + labels, compute, some_rows=True)
    return table.select(*KEYS, "returns", *names, *(calendar_columns("date") if calendar else []), *labels)


def latest_indicator_snapshot(clean: DataFrame) -> DataFrame:
    """Each ticker's latest clean row with its return, moving averages,
    Bollinger width and RSI over its whole series (nulls where undefined).

    The latest row per ticker is picked by ``max_by`` in a hash aggregate
    after the windows, which needs no second sort.
    """
    table = clean.select(
        *KEYS, "close", "returns", sma_column(10), sma_column(50),
        bollinger_columns()[-1], rsi_column(),
    )
    cols = ["date", "close", "returns", "sma_10", "sma_50", "bb_width", "rsi_14"]
    latest = table.groupBy("ticker").agg(F.max_by(F.struct(*cols), "date").alias("row"))
    return latest.select("ticker", *[F.col(f"row.{c}").alias(c) for c in cols])
