"""DuckDB statements stating what the registry and request jobs return, over
the landed tables registered as views under their names."""

CURRENT_ALIASES_SQL = """
SELECT model_name, alias, run_id, version, bundle_uri, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY changed_at DESC, event_id DESC) AS k
  FROM alias_events) WHERE k = 1"""

ALIAS_ARCHIVE_SQL = """
WITH e AS (
  SELECT *, lag(run_id) OVER w AS prev_run, lag(version) OVER w AS prev_version
  FROM alias_events WINDOW w AS (PARTITION BY model_name, alias ORDER BY changed_at, event_id)),
k AS (SELECT * FROM e WHERE prev_run IS NULL OR NOT (prev_run = run_id AND prev_version = version))
SELECT model_name, alias, run_id, version, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY model_name, alias ORDER BY changed_at, event_id) AS valid_to
FROM k"""

BEST_RUN_SQL = """
WITH c AS (
  SELECT experiment, run_id, started_at,
         CASE WHEN isnan(metrics['overall_test_rmse']) THEN NULL ELSE metrics['overall_test_rmse'] END AS m
  FROM runs WHERE active)
SELECT experiment, run_id, m AS overall_test_rmse, started_at FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY m ASC NULLS LAST, started_at DESC, run_id) AS k
  FROM c) WHERE k = 1"""

PARSE_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at,
       coalesce(any_value(signature_name), 'NA') AS signature_name,
       coalesce(any_value(ticker), 'NA') AS ticker,
       coalesce(any_value(past_horizon), 1) AS past_horizon,
       coalesce(any_value(model_id), 'default') AS model_id,
       CAST(len(any_value(series).date) AS INTEGER) AS n_dates,
       CAST(len(any_value(series).close) AS INTEGER) AS n_closes
FROM forecast_requests GROUP BY request_id"""
