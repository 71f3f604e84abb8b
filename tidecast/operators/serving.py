"""Answering forecast requests in bulk: validation, history, forecast, bodies.

Each request is its own series.  Histories are built keyed by request id, and
the panel operators run on them unchanged by putting the request id in the
series-key column; two requests for the same ticker stay independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_day
from tidecast.operators import clean as C
from tidecast.operators import forecast as FC
from tidecast.operators import indicators as I
from tidecast.sources.requests import all_dates_valid, explode_request_series

SYMBOL_WINDOW_DAYS = 98
MIN_ROWS = 50
SIGNATURES = ("from_data", "from_symbol")


def request_checks(parsed: DataFrame) -> DataFrame:
    """Route and the first failing structural check of each request (before
    any history is looked at); status null means "so far ok"."""
    sig_ok = F.col("signature_name").isin(*SIGNATURES)
    route = F.when(~sig_ok | (F.col("past_horizon") < 0), F.lit(None).cast("string")).when(
        (F.col("signature_name") == "from_data") & F.col("series").isNotNull(), F.lit("data")
    ).otherwise(F.lit("symbol"))
    data = F.col("route") == "data"
    status = (
        F.when(~sig_ok, F.lit("unsupported_signature"))
        .when(F.col("past_horizon") < 0, F.lit("bad_horizon"))
        .when(data & (F.col("series.date").isNull() | F.col("series.close").isNull()), F.lit("missing_array"))
        .when(data & (F.col("n_dates") != F.col("n_closes")), F.lit("length_mismatch"))
        .when(data & ~all_dates_valid(F.col("series.date")), F.lit("bad_date"))
        .when(data & (F.col("n_dates") < F.lit(MIN_ROWS) + F.col("past_horizon").cast("long")), F.lit("too_short"))
    )
    return parsed.withColumn("route", route).withColumn("status", status)


def _as_series(df: DataFrame) -> DataFrame:
    """Rename request_id to the series key the panel operators use."""
    return df.withColumnRenamed("ticker", "request_ticker").withColumnRenamed("request_id", "ticker")


def data_histories(checked: DataFrame) -> DataFrame:
    """Clean histories of data-route requests, keyed by request id (in the
    ``ticker`` column): first position per day, null closes dropped, returns
    over the remaining rows."""
    ok = checked.where((F.col("route") == "data") & F.col("status").isNull())
    rows = explode_request_series(ok.select("request_id", "ticker", "series", "n_dates", "n_closes"))
    # A request's series is its own panel: the position is the landing order.
    panel = rows.select(F.col("request_id").alias("ticker"), "date", "close", F.col("pos").alias("seq"))
    # min_by on plain columns is a hash aggregate; a minimum of structs would sort all rows.
    first = panel.groupBy("ticker", "date").agg(F.min_by("close", "seq").alias("close"))
    return C.daily_returns(first).where(F.col("returns").isNotNull())


def _week_buckets(first_day, last_day):
    """Week numbers (days since epoch ÷ 7) spanning [first_day, last_day]."""
    lo = F.floor(F.unix_date(first_day) / 7).cast("int")
    hi = F.floor(F.unix_date(last_day) / 7).cast("int")
    return F.explode(F.sequence(lo, hi))


def symbol_histories(checked: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean panel rows of each symbol request's ticker in the 98 days before
    the request arrived, keyed by request id.

    The range join is an equi-join on (ticker, week): each request is
    expanded to the 15 weeks its window touches and each panel row carries its
    week, so a busy ticker's rows are split by week across tasks and the
    date-range filter only compares rows of the same week."""
    req = checked.where((F.col("route") == "symbol") & F.col("status").isNull()).select(
        "request_id", "ticker", utc_day("received_at").alias("day"))
    req = req.select(
        "request_id", "ticker",
        F.date_sub("day", SYMBOL_WINDOW_DAYS).alias("start"), F.date_sub("day", 1).alias("end"),
    )
    req = req.select("*", _week_buckets(F.col("start"), F.col("end")).alias("week"))
    panel = clean.select("ticker", "date", "close", "returns",
                         F.floor(F.unix_date("date") / 7).cast("int").alias("week"))
    j = req.join(panel, ["ticker", "week"]).where(
        (F.col("date") >= F.col("start")) & (F.col("date") <= F.col("end")))
    return j.select(F.col("request_id").alias("ticker"), "date", "close", "returns")


def known_tickers(checked: DataFrame, clean: DataFrame) -> DataFrame:
    """Symbol requests whose ticker has clean rows (exact match)."""
    tickers = clean.select("ticker").distinct()
    return checked.where(F.col("route") == "symbol").select("request_id", "ticker").join(
        tickers, "ticker", "left_semi").select("request_id")


def request_features(histories: DataFrame) -> DataFrame:
    return I.build_features(histories, calendar=False)


def validate_requests(parsed: DataFrame, clean: DataFrame, histories: DataFrame | None = None,
                      features: DataFrame | None = None) -> DataFrame:
    """(request_id, route, status) for every request; bad ones keep a reason."""
    checked = request_checks(parsed)
    if histories is None:
        histories = data_histories(checked).unionByName(symbol_histories(checked, clean))
    if features is None:
        features = request_features(histories)
    scorable = features.select(F.col("ticker").alias("request_id")).distinct().withColumn("_scorable", F.lit(True))
    known = known_tickers(checked, clean).withColumn("_known", F.lit(True))
    out = checked.join(scorable, "request_id", "left").join(known, "request_id", "left")
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when((F.col("route") == "symbol") & F.col("_known").isNull(), F.lit("unknown_ticker"))
        .when(F.col("_scorable").isNull(), F.lit("unscorable"))
        .otherwise(F.lit("ok"))
    )
    return out.select("request_id", "route", status.alias("status"))


def serve(parsed: DataFrame, clean: DataFrame, resolved: DataFrame, model) -> tuple[DataFrame, DataFrame]:
    """Answer every request: (responses, histories).

    responses has one row per rejected request (status, null step) and five
    rows per answered one.  ``resolved`` maps request_id to run_id/resolved;
    ``model`` scores origin rows (every run is bound to it here)."""
    checked = request_checks(parsed)
    histories = data_histories(checked).unionByName(symbol_histories(checked, clean))
    histories = histories.checkpoint(eager=True)
    # Validation and forecasting both read the features: materialise once.
    feats = request_features(histories).checkpoint(eager=True)
    status = validate_requests(parsed, clean, histories, feats)
    res = resolved.select("request_id", F.col("run_id").alias("model_run_id"), "resolved")
    st = status.join(res, "request_id", "left").select(
        "request_id", "model_run_id",
        F.when((F.col("status") == "ok") & ~F.coalesce(F.col("resolved"), F.lit(False)),
               F.lit("unknown_model")).otherwise(F.col("status")).alias("status"),
    )
    ok = st.where(F.col("status") == "ok").select("request_id", "model_run_id")
    origin = FC.origin_rows(feats, "latest")
    scored = model.transform(origin, keep=["ticker"] + list(model.inputs()))
    with_last = scored.join(FC.last_observation(histories), "ticker")
    rows = FC.forecast_rows(with_last, ["ticker"]).withColumnRenamed("ticker", "request_id")
    answered = rows.join(ok, "request_id").select(
        "request_id", F.lit("ok").alias("status"), "model_run_id", "step", "date", "returns", "close")
    rejected = st.where(F.col("status") != "ok").select(
        "request_id", "status",
        F.when(F.col("status") == "unknown_model", F.col("model_run_id")).alias("model_run_id"),
        F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("returns"), F.lit(None).cast("double").alias("close"),
    )
    return answered.unionByName(rejected), histories.withColumnRenamed("ticker", "request_id")


def pack_responses(responses: DataFrame, parsed: DataFrame, histories: DataFrame) -> DataFrame:
    """JSON body per answered request: meta, the last past_horizon history
    rows (all for 0) in date order, and the five forecast steps in order.

    Past rows are cut with a per-request group limit before packing, so no
    request's whole history is gathered unless it asked for it."""
    ok = responses.where(F.col("status") == "ok")
    from pyspark.sql import Window

    w = Window.partitionBy("request_id").orderBy(F.col("date").desc())
    past = (histories.join(parsed.select("request_id", "past_horizon"), "request_id")
            .withColumn("_rank", F.row_number().over(w))
            .where((F.col("past_horizon") == 0) | (F.col("_rank") <= F.col("past_horizon"))))
    past_arr = past.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"),
                                             F.col("close").alias("close")))).alias("past"))
    # The forecasts are worked out where they are read, so one aggregate reads them.
    fc_arr = ok.groupBy("request_id").agg(
        F.first("model_run_id").alias("model_run_id"),
        F.sort_array(F.collect_list(F.struct("step", F.date_format("date", "yyyy-MM-dd").alias("date"),
                                             "returns", "close"))).alias("fc"))
    j = fc_arr.join(parsed.select("request_id", "ticker"), "request_id").join(past_arr, "request_id", "left")
    body = F.to_json(F.struct(
        F.struct("request_id", "ticker", "model_run_id").alias("meta"),
        F.struct(
            F.coalesce(F.col("past"), F.array()).alias("past"),
            F.transform("fc", lambda x: F.struct(x["date"].alias("date"), x["returns"].alias("returns"),
                                                 x["close"].alias("close"))).alias("forecast"),
        ).alias("data"),
    ))
    return j.select("request_id", body.alias("body"))
