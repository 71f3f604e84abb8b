"""DuckDB statements that state what the panel jobs return, over the landed
tables registered as views under their names (quotes, universe, ...).

They are an independent statement of the same rules, used to check the Spark
jobs.  Windows here count rows exactly as the jobs do.
"""

# Trading day of a quote line: accepted layouts only, impossible days null.
_DATED = r"""
dated AS (
  SELECT seq, ticker, source, fetched_at,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)?')
               AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL
               AND (length(date) = 10 OR try_cast(substr(date, 12, 8) AS TIME) IS NOT NULL)
              THEN CAST(substr(date, 1, 10) AS DATE) END AS trade_date
  FROM quotes
)"""

_DEDUPED = _DATED + r""",
deduped AS (
  SELECT ticker, date, close, seq FROM (
    SELECT ticker, trade_date AS date, close, seq,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq) AS k
    FROM dated WHERE trade_date IS NOT NULL)
  WHERE k = 1
)"""

_RETURNS = _DEDUPED + r""",
rets AS (
  SELECT ticker, date, close,
         close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS returns
  FROM deduped WHERE close IS NOT NULL
)"""

_CLEAN = _RETURNS + r""",
clean AS (SELECT * FROM rets WHERE returns IS NOT NULL)"""

DEDUPE_PANEL_SQL = "WITH" + _DEDUPED + "\nSELECT ticker, date, close, seq FROM deduped"

DAILY_RETURNS_SQL = "WITH" + _RETURNS + "\nSELECT ticker, date, close, returns FROM rets"

CLEAN_PANEL_SQL = "WITH" + _CLEAN + "\nSELECT ticker, date, close, returns FROM clean"

CLEAN_STATS_SQL = "WITH" + _RETURNS + r"""
SELECT (SELECT count(*) FROM quotes) AS lines,
       (SELECT count(*) FROM dated WHERE trade_date IS NULL) AS bad_dates,
       (SELECT count(*) FROM dated WHERE trade_date IS NOT NULL) - (SELECT count(*) FROM deduped) AS duplicates_removed,
       (SELECT count(*) FROM deduped WHERE close IS NULL) AS missing_removed,
       (SELECT count(*) FROM rets WHERE returns IS NULL) AS first_rows_removed,
       (SELECT count(*) FROM rets WHERE returns IS NOT NULL) AS rows_kept"""

_SPLIT = _CLEAN + r""",
dates AS (SELECT DISTINCT date FROM clean),
cut AS (SELECT date AS cutoff FROM (SELECT date, row_number() OVER (ORDER BY date) AS k FROM dates)
        WHERE k = (SELECT floor(count(*) * 0.8) FROM dates))"""

SPLIT_BY_DATE_SQL = "WITH" + _SPLIT + r"""
SELECT ticker, date, CASE WHEN date <= (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split
FROM clean"""

WINSOR_BOUNDS_SQL = "WITH" + _SPLIT + r"""
SELECT quantile_cont(returns, 0.01) AS lo, quantile_cont(returns, 0.99) AS hi
FROM clean WHERE date <= (SELECT cutoff FROM cut)"""

_W = "OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"


def _full(n: int, agg: str) -> str:
    return f"CASE WHEN count(close) {_W.format(n=n - 1)} = {n} THEN {agg} {_W.format(n=n - 1)} END"


MOVING_AVERAGES_SQL = "WITH" + _CLEAN + f"""
SELECT ticker, date, close, {_full(10, 'avg(close)')} AS sma_10, {_full(50, 'avg(close)')} AS sma_50
FROM clean"""

BOLLINGER_BANDS_SQL = "WITH" + _CLEAN + f""",
b AS (SELECT ticker, date, {_full(20, 'avg(close)')} AS m, {_full(20, 'stddev_samp(close)')} AS s FROM clean)
SELECT ticker, date, m AS bb_middle, s AS bb_std, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
       ((m + 2 * s) - (m - 2 * s)) / m AS bb_width
FROM b"""

RSI_SQL = "WITH" + _CLEAN + """,
d AS (SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d FROM clean),
g AS (SELECT ticker, date,
             CASE WHEN count(d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                  THEN avg(greatest(d, 0)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gain,
             CASE WHEN count(d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                  THEN avg(greatest(-d, 0)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS loss
      FROM d)
SELECT ticker, date,
       CASE WHEN loss > 0 THEN 100 - 100 / (1 + gain / loss) WHEN loss = 0 AND gain > 0 THEN 100 END AS rsi_14
FROM g"""

RATE_OF_CHANGE_SQL = "WITH" + _CLEAN + """
SELECT ticker, date, close / nullif(lag(close, 10) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS roc_10
FROM clean"""

LAG_FEATURES_SQL = "WITH" + _CLEAN + """
SELECT ticker, date, returns,
       lag(returns, 1) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag1,
       lag(returns, 2) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag2,
       lag(returns, 3) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag3
FROM clean"""

MULTISTEP_TARGETS_SQL = "WITH" + _CLEAN + """
SELECT ticker, date,
       lead(returns, 0) OVER (PARTITION BY ticker ORDER BY date) AS y_step_1,
       lead(returns, 1) OVER (PARTITION BY ticker ORDER BY date) AS y_step_2,
       lead(returns, 2) OVER (PARTITION BY ticker ORDER BY date) AS y_step_3,
       lead(returns, 3) OVER (PARTITION BY ticker ORDER BY date) AS y_step_4,
       lead(returns, 4) OVER (PARTITION BY ticker ORDER BY date) AS y_step_5
FROM clean"""

CALENDAR_FOURIER_SQL = "WITH" + _CLEAN + """
SELECT ticker, date,
       sin(2 * pi() * (day(date) - 1) / day(last_day(date))) AS month_sin,
       cos(2 * pi() * (day(date) - 1) / day(last_day(date))) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS week_sin,
       cos(2 * pi() * (isodow(date) - 1) / 7) AS week_cos
FROM clean"""

PAST_PRICES_SQL = "WITH" + _DEDUPED + """
SELECT ticker, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM deduped) WHERE k <= 1"""

HORIZON_DATES_SQL = "WITH" + _CLEAN + """,
last AS (SELECT ticker, max(date) AS d FROM clean GROUP BY 1),
steps AS (SELECT ticker, d, unnest(range(1, 6)) AS step FROM last),
k AS (SELECT ticker, d, step, isodow(d) - 1 AS wd FROM steps)
SELECT ticker, CAST(step AS INTEGER) AS step,
       CAST(d + (least(wd, 4) - wd + step + 2 * ((least(wd, 4) + step) // 5)) * INTERVAL 1 DAY AS DATE) AS date
FROM k"""

QUARANTINE_BAD_QUOTES_SQL = "WITH" + _DATED + r""",
lines AS (SELECT seq, any_value(ticker) AS ticker, any_value(date) AS raw_date FROM quotes GROUP BY seq),
typed AS (SELECT seq, any_value(trade_date) AS trade_date, any_value(close) AS close FROM dated GROUP BY seq)
SELECT l.seq, l.ticker, l.raw_date,
       CASE WHEN t.trade_date IS NULL THEN 'bad_date' WHEN t.close IS NULL THEN 'missing_close'
            WHEN t.close <= 0 THEN 'nonpositive_close' END AS reason
FROM lines l JOIN typed t USING (seq)
WHERE t.trade_date IS NULL OR t.close IS NULL OR t.close <= 0"""

UNIVERSE_COVERAGE_SQL = """
WITH w AS (SELECT DISTINCT ticker FROM universe),
m AS (SELECT count(*) AS missing FROM w WHERE ticker NOT IN (SELECT DISTINCT ticker FROM quotes))
SELECT (SELECT count(*) FROM w) AS wanted, missing,
       100.0 * missing / (SELECT count(*) FROM w) AS missing_pct,
       100.0 * missing / (SELECT count(*) FROM w) <= 10 AS passed
FROM m"""

SELECT_UNIVERSE_SQL = "WITH" + _CLEAN + """
SELECT ticker, date, close, returns FROM clean
WHERE ticker IN (SELECT ticker FROM universe)
  AND date BETWEEN DATE '2025-12-31' - INTERVAL 1463 DAY AND DATE '2025-12-31'"""

SAMPLE_PANEL_SQL = "WITH" + _CLEAN + """
SELECT ticker, date, close, returns FROM clean WHERE date >= DATE '2025-12-31' - INTERVAL 1826 DAY"""

TICKER_QUALITY_REPORT_SQL = "WITH" + _RETURNS + """,
l AS (SELECT ticker, count(*) AS lines, count(DISTINCT seq) AS distinct_lines,
             count(*) FILTER (WHERE trade_date IS NULL) AS bad_date_lines,
             count(*) FILTER (WHERE trade_date IS NOT NULL) AS dated
      FROM dated GROUP BY 1),
g AS (SELECT ticker, date, close, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM deduped),
d AS (SELECT ticker, count(*) AS trading_days, count(*) FILTER (WHERE close IS NULL) AS missing_closes,
             count(*) FILTER (WHERE close <= 0) AS nonpositive_closes, min(date) AS first_date,
             max(date) AS last_date, max(gap) AS max_gap_days
      FROM g GROUP BY 1),
r AS (SELECT ticker, count(*) AS clean_rows, count(*) FILTER (WHERE abs(returns) > 0.5) AS spike_days
      FROM rets WHERE returns IS NOT NULL GROUP BY 1)
SELECT l.ticker, lines, distinct_lines, bad_date_lines, dated - coalesce(trading_days, 0) AS repeated_lines,
       coalesce(trading_days, 0) AS trading_days, coalesce(missing_closes, 0) AS missing_closes,
       coalesce(nonpositive_closes, 0) AS nonpositive_closes, first_date, last_date, max_gap_days,
       coalesce(clean_rows, 0) AS clean_rows, coalesce(spike_days, 0) AS spike_days
FROM l LEFT JOIN d USING (ticker) LEFT JOIN r USING (ticker)"""

# Window indicators over the clean panel; the recursive averages are never
# null, so which feature rows survive depends on these columns only.
_WINDOWED = _SPLIT + f""",
wf AS (
  SELECT ticker, date, close, returns,
         lag(returns, 1) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag1,
         lag(returns, 2) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag2,
         lag(returns, 3) OVER (PARTITION BY ticker ORDER BY date) AS returns_lag3,
         {_full(10, 'avg(close)')} AS sma_10, {_full(50, 'avg(close)')} AS sma_50,
         {_full(20, 'avg(close)')} AS bb_middle, {_full(20, 'stddev_samp(close)')} AS bb_std,
         close / nullif(lag(close, 10) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS roc_10,
         close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d
  FROM clean),
gl AS (
  SELECT *,
         CASE WHEN count(d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
              THEN avg(greatest(d, 0)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gain,
         CASE WHEN count(d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
              THEN avg(greatest(-d, 0)) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS loss
  FROM wf),
ind AS (
  SELECT *, CASE WHEN loss > 0 THEN 100 - 100 / (1 + gain / loss) WHEN loss = 0 AND gain > 0 THEN 100 END AS rsi_14,
         ((bb_middle + 2 * bb_std) - (bb_middle - 2 * bb_std)) / bb_middle AS bb_width
  FROM gl),
feat AS (
  SELECT * FROM ind
  WHERE returns_lag1 IS NOT NULL AND returns_lag2 IS NOT NULL AND returns_lag3 IS NOT NULL
    AND sma_10 IS NOT NULL AND sma_50 IS NOT NULL AND bb_std IS NOT NULL AND bb_width IS NOT NULL
    AND rsi_14 IS NOT NULL AND roc_10 IS NOT NULL),
chain AS (
  SELECT *, 0.0001 + 0.1 * returns_lag1 - 0.05 * returns_lag2 + 0.02 * returns_lag3 + 0.01 * roc_10 AS p1
  FROM feat),
chain2 AS (SELECT *, 0.0001 + 0.3 * p1 + 0.05 * returns_lag1 AS p2 FROM chain),
chain3 AS (SELECT *, 0.0001 + 0.3 * p2 + 0.05 * returns_lag1 AS p3 FROM chain2),
chain4 AS (SELECT *, 0.0001 + 0.3 * p3 + 0.05 * returns_lag1 AS p4 FROM chain3),
pred AS (SELECT *, 0.0001 + 0.3 * p4 + 0.05 * returns_lag1 AS p5 FROM chain4),
sup AS (
  SELECT * FROM (
    SELECT *,
           lead(returns, 1) OVER (PARTITION BY ticker ORDER BY date) AS y1,
           lead(returns, 2) OVER (PARTITION BY ticker ORDER BY date) AS y2,
           lead(returns, 3) OVER (PARTITION BY ticker ORDER BY date) AS y3,
           lead(returns, 4) OVER (PARTITION BY ticker ORDER BY date) AS y4,
           lead(returns, 5) OVER (PARTITION BY ticker ORDER BY date) AS y5
    FROM pred)
  WHERE y1 IS NOT NULL AND y2 IS NOT NULL AND y3 IS NOT NULL AND y4 IS NOT NULL AND y5 IS NOT NULL),
scored AS (
  SELECT *, CASE WHEN date <= (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split FROM sup)"""

PREDICT_CHAIN_SQL = "WITH" + _WINDOWED + """
SELECT ticker, date, p1 AS pred_step_1, p2 AS pred_step_2, p3 AS pred_step_3, p4 AS pred_step_4,
       p5 AS pred_step_5
FROM pred"""

_STEP_RMSE = ", ".join(f"sqrt(avg((y{k} - p{k}) * (y{k} - p{k}))) AS rmse_step_{k}" for k in range(1, 6))
_MEAN_RMSE = "(" + " + ".join(f"sqrt(avg((y{k} - p{k}) * (y{k} - p{k})))" for k in range(1, 6)) + ") / 5"

MULTISTEP_RMSE_SQL = "WITH" + _WINDOWED + f"""
SELECT split, {_MEAN_RMSE} AS rmse, {_STEP_RMSE} FROM scored GROUP BY split"""

EVALUATE_PANEL_SQL = "WITH" + _WINDOWED + f"""
SELECT split, 'overall' AS scope, {_MEAN_RMSE} AS rmse FROM scored GROUP BY split
UNION ALL
SELECT split, ticker AS scope, {_MEAN_RMSE} AS rmse FROM scored GROUP BY split, ticker"""

LATEST_INDICATOR_SNAPSHOT_SQL = "WITH" + _WINDOWED + """
SELECT ticker, date, close, returns, sma_10, sma_50, bb_width, rsi_14 FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM ind) WHERE k = 1"""

UPSERT_QUOTE_SNAPSHOT_SQL = "WITH" + _DATED + """
SELECT ticker, trade_date, close, source, fetched_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, seq DESC) AS k
  FROM dated WHERE trade_date IS NOT NULL) WHERE k = 1"""

_ORIGIN = _WINDOWED + """,
last_obs AS (SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM clean GROUP BY 1),
origin AS (
  SELECT p.*, l.last_date, l.last_close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM pred) p
  JOIN last_obs l USING (ticker) WHERE k = 1),
steps AS (
  SELECT ticker, last_date, s.step,
         [p1, p2, p3, p4, p5][s.step] AS returns,
         last_close * list_reduce(list_transform([p1, p2, p3, p4, p5][1:s.step], lambda r: 1 + r), lambda a, b: a * b) AS close,
         isodow(last_date) - 1 AS wd
  FROM origin, (SELECT unnest(range(1, 6)) AS step) s)"""

FORECAST_ORIGIN_SQL = "WITH" + _ORIGIN + """
SELECT ticker, date AS origin_date, last_date, last_close FROM origin"""

COMPOUND_PRICES_SQL = "WITH" + _ORIGIN + """
SELECT ticker, CAST(step AS INTEGER) AS step, returns, close FROM steps"""

FORECAST_ALL_TICKERS_SQL = "WITH" + _ORIGIN + """
SELECT ticker, CAST(step AS INTEGER) AS step,
       CAST(last_date + (least(wd, 4) - wd + step + 2 * ((least(wd, 4) + step) // 5)) * INTERVAL 1 DAY AS DATE) AS date,
       returns, close
FROM steps"""

FORMAT_FORECAST_SQL = "WITH" + _ORIGIN + """,
fc AS (
  SELECT ticker, CAST(step AS INTEGER) AS step,
         CAST(last_date + (least(wd, 4) - wd + step + 2 * ((least(wd, 4) + step) // 5)) * INTERVAL 1 DAY AS DATE) AS date,
         returns, close
  FROM steps)
SELECT ticker, step, strftime(date, '%a, %d %b %Y') || ' 00:00:00 GMT' AS date_text,
       printf('%.2f', round_even(returns * 100, 2) + 0.0) || '%' AS returns_pct, round_even(close, 2) AS close_2
FROM fc"""

WINSORIZE_RETURNS_SQL = "WITH" + _SPLIT + """,
b AS (SELECT quantile_cont(returns, 0.01) AS lo, quantile_cont(returns, 0.99) AS hi
      FROM clean WHERE date <= (SELECT cutoff FROM cut))
SELECT ticker, date, close,
       CASE WHEN returns < (SELECT lo FROM b) THEN (SELECT lo FROM b)
            WHEN returns > (SELECT hi FROM b) THEN (SELECT hi FROM b) ELSE returns END AS returns
FROM clean"""

RECENT_DATES_SQL = "WITH" + _WINDOWED + """
SELECT ticker, date, y1 AS target, p1 AS prediction FROM sup
WHERE date IN (SELECT DISTINCT date FROM sup ORDER BY date DESC LIMIT 20)"""

MISSING_SHARE_SQL = "WITH" + _WINDOWED + """
SELECT date, avg(CASE WHEN p1 IS NULL OR isnan(p1) THEN 1.0 ELSE 0.0 END) AS share_missing
FROM scored WHERE split = 'test' GROUP BY date"""

MERGE_FEEDS_SQL = """
SELECT seq, ticker, date, open, high, low, close, volume, dividends, stock_splits, brand_name,
       industry_tag, country, source, fetched_at
FROM quotes"""

PACK_SERIES_SQL = "WITH" + _DATED + """,
last_line AS (
  SELECT ticker, date, close FROM (
    SELECT ticker, trade_date AS date, close,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY seq DESC) AS k
    FROM dated WHERE trade_date IS NOT NULL)
  WHERE k = 1 AND close IS NOT NULL)
SELECT ticker, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS dates, list(close ORDER BY date) AS closes
FROM last_line GROUP BY ticker"""

FORECAST_TIMELINE_SQL = "WITH" + _ORIGIN + """,
fc AS (
  SELECT ticker,
         CAST(last_date + (least(wd, 4) - wd + step + 2 * ((least(wd, 4) + step) // 5)) * INTERVAL 1 DAY AS DATE) AS date,
         close
  FROM steps),
past AS (
  SELECT ticker, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM deduped)
  WHERE k <= 5 AND ticker IN (SELECT ticker FROM fc))
SELECT ticker, 'past' AS kind, date, close FROM past
UNION ALL
SELECT ticker, 'forecast' AS kind, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM past) WHERE k = 1
UNION ALL
SELECT ticker, 'forecast' AS kind, date, close FROM fc"""
