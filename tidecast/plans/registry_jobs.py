"""Registry jobs: best runs, registration, aliases and promotion.

Jobs that change the registry append to an :class:`EventLog`.  The weekly
release and whoever names the log ``SHARED`` work on one and the same; the single
steps keep a log each by default, so that they can be tried without moving any
alias in service.  Every append is stamped with a time (``changed_at``) and
decided from the events strictly before that time, so a rerun with the same time
computes the same events and appends nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import registry as R
from tidecast.plans.storage import state_folder
from tidecast.sources.event_log import EventLog
from tidecast.sources.tables import read_table


SHARED = "registry"


def _runs(spark, root):
    return read_table(spark, root, "runs")


def _events(spark, root):
    return read_table(spark, root, "alias_events")


def event_log(spark: SparkSession, root: str, store: str) -> EventLog:
    return EventLog(spark, _events(spark, root), state_folder(spark, root, store))


def current_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each alias of each model points now."""
    return R.current_aliases(_events(spark, root))


def alias_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Every alias assignment with its validity interval."""
    return R.alias_archive(_events(spark, root))


def best_run_job(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Best active run per experiment by test RMSE."""
    return R.best_run(_runs(spark, root), run_date)


def experiment_factor_effects_job(spark: SparkSession, root: str) -> DataFrame:
    """Which settings help and which overfit: mean errors per factor level."""
    return R.factor_effects(_runs(spark, root), read_table(spark, root, "grid_factors"))


def model_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive row per current alias: version, run, bundle, date, params."""
    return R.model_summary(_events(spark, root), _runs(spark, root))


def _after_log(events: DataFrame) -> dt.datetime:
    """One second after the latest event: the default stamp of a new change.

    This reads one aggregated value of the landed log to stamp the batch."""
    latest = events.agg(F.max("changed_at")).head()[0]
    return (latest or dt.datetime(1970, 1, 1)) + dt.timedelta(seconds=1)


def register_best_candidate_job(spark: SparkSession, root: str,
                                registered_at: dt.datetime | None = None,
                                store: str = "registry_register") -> DataFrame:
    """Register each experiment's best run as the next candidate version and
    append one alias event per registration."""
    log = event_log(spark, root, store)
    stamp = registered_at or _after_log(log.base)
    ts = F.lit(stamp).cast("timestamp")
    registrations = lambda events: R.register_candidates(R.best_run(_runs(spark, root)), events.where(F.col("changed_at") < ts))

    def decide(events: DataFrame) -> DataFrame:
        moves = registrations(events).select(
            "model_name", "alias", "run_id", "version", F.lit(None).cast("string").alias("bundle_uri"), ts.alias("changed_at"))
        return R.number_events(R.unseen_events(moves, events), events)

    log.append(decide)
    return registrations(log.read())


def promotion_decisions_job(spark: SparkSession, root: str, source: str = "candidate",
                            target: str = "challenger") -> DataFrame:
    """Per model: does the source alias's run replace the target's?"""
    d = R.promotion_decisions(_events(spark, root), _runs(spark, root), source, target)
    return d.drop("source_bundle_uri")


def _promote(spark, root, store, source, target, changed_at):
    log = event_log(spark, root, store)
    stamp = changed_at or _after_log(log.base)
    decisions = lambda events: R.promotion_decisions(
        events.where(F.col("changed_at") < F.lit(stamp).cast("timestamp")), _runs(spark, root), source, target)

    def decide(events: DataFrame) -> DataFrame:
        moves = R.promotion_events(decisions(events), target, stamp)
        return R.number_events(R.unseen_events(moves, events), events)

    log.append(decide)
    made = decisions(log.read())
    return log, made, R.promotion_events(made, target, stamp)


def apply_promotions_job(spark: SparkSession, root: str, source: str = "candidate", target: str = "challenger",
                         changed_at: dt.datetime | None = None, store: str = "registry_apply") -> DataFrame:
    """Append the alias moves the decisions call for; returns those events."""
    _, _, new = _promote(spark, root, store, source, target, changed_at)
    return new


def promote_aliases_job(spark: SparkSession, root: str, source: str = "candidate", target: str = "challenger",
                        changed_at: dt.datetime | None = None, store: str = "registry_promote") -> DataFrame:
    """Decide and apply one promotion step, report error decisions beside the
    store, and return the aliases as they stand afterwards."""
    log, decisions, _ = _promote(spark, root, store, source, target, changed_at)
    (decisions.where(F.col("decision") == "error").drop("source_bundle_uri")
     .write.mode("overwrite").parquet(f"{state_folder(spark, root, store)}/error_decisions"))
    return R.current_aliases(log.read())


def weekly_model_release_job(spark: SparkSession, root: str, run_date: str | None = None,
                             trained: DataFrame | None = None) -> DataFrame:
    """One registry cycle: each model's best run of ``run_date`` becomes candidate,
    then challenger and champion where it is better.

    All moves of a cycle enter the shared log together.  A cycle that is run
    again, after a stop or by mistake, finds its first moves and adds nothing.
    ``trained`` holds runs that the training job recorded and that the landed
    table doesn't have yet."""
    runs = _runs(spark, root)
    if trained is not None:
        runs = runs.unionByName(trained.select(*runs.columns).join(runs.select("run_id"), "run_id", "left_anti"))
    log = event_log(spark, root, SHARED)
    date = run_date or runs.agg(F.max(F.try_element_at("tags", F.lit("run_date")))).first()[0]
    best = R.best_run_of_models(runs, date)

    def cycle(events: DataFrame) -> tuple[DataFrame, DataFrame]:
        added = log.added.read().join(best, ["model_name", "run_id"], "left_semi").where(F.col("alias") == "candidate")
        stamp = added.agg(F.min("changed_at")).first()[0] or _after_log(events)
        return R.release(events.where(F.col("changed_at") < F.lit(stamp).cast("timestamp")), runs, best, stamp)

    def decide(events: DataFrame) -> DataFrame:
        return R.number_events(R.unseen_events(cycle(events)[0], events), events)

    log.append(decide)
    return cycle(log.read())[1]


def _default_model(events: DataFrame):
    return events.select(F.min("model_name")).scalar()


def resolve_models_job(spark: SparkSession, root: str, env: str = "prod",
                       model_name: str | None = None, store: str | None = None) -> DataFrame:
    """Resolve each request's model id to a run for the environment, by the
    landed alias events or by the log named ``store``."""
    from tidecast.sources.requests import parse_requests

    reqs = parse_requests(read_table(spark, root, "forecast_requests"))
    events = event_log(spark, root, store).read() if store else _events(spark, root)
    return R.resolve_models(reqs, events, _runs(spark, root), env, model_name)
