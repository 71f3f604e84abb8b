"""The model registry as tables: runs and an append-only alias event log.

Current state is derived, never stored: the alias a model points to now is the
latest event per (model_name, alias).  Every operator is keyed by experiment or
model name, so one job serves any number of models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ("model_name", "alias", "run_id", "version", "bundle_uri", "changed_at")


def current_aliases(events: DataFrame) -> DataFrame:
    """Latest event per (model_name, alias) by changed_at, then event_id.

    A max over a struct ordered (changed_at, event_id) is a hash aggregate with
    map-side combining, so the log is never sorted per key."""
    latest = events.groupBy("model_name", "alias").agg(
        F.max(F.struct("changed_at", "event_id", "run_id", "version", "bundle_uri")).alias("e")
    )
    return latest.select(
        "model_name", "alias", "e.run_id", "e.version", "e.bundle_uri", "e.changed_at"
    )


def alias_archive(events: DataFrame) -> DataFrame:
    """Every alias assignment with the time it was displaced; an event that
    repeats the previous assignment (same run and version) is dropped."""
    w = Window.partitionBy("model_name", "alias").orderBy("changed_at", "event_id")
    same = (F.lag("run_id").over(w) == F.col("run_id")) & (F.lag("version").over(w) == F.col("version"))
    kept = events.withColumn("_repeat", F.coalesce(same, F.lit(False))).where(~F.col("_repeat"))
    return kept.select(
        "model_name", "alias", "run_id", "version",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
    )


def _metric(metrics: Column, name: str) -> Column:
    v = F.try_element_at(metrics, F.lit(name))
    return F.when(~F.isnan(v), v)


def best_run(runs: DataFrame, run_date: str | None = None,
             metric: str = "overall_test_rmse") -> DataFrame:
    """Best active run of each experiment: lowest metric (missing or NaN last),
    then latest start, then smallest run id."""
    cand = runs.where(F.col("active"))
    if run_date is not None:
        cand = cand.where(F.try_element_at("tags", F.lit("run_date")) == F.lit(str(run_date)))
    m = _metric(F.col("metrics"), metric)
    order = F.struct(
        m.isNull().alias("missing"),
        F.coalesce(m, F.lit(0.0)).alias("m"),
        (-F.unix_micros("started_at")).alias("newest"),
        F.col("run_id").alias("run_id"),
        m.alias("metric"),
        F.col("started_at").alias("started_at"),
    )
    best = cand.groupBy("experiment").agg(F.min(order).alias("b"))
    return best.select("experiment", "b.run_id", F.col("b.metric").alias(metric), "b.started_at")


def model_name_of(experiment: Column) -> Column:
    """'<family>.<grid>' → '<family>-forecaster'."""
    return F.concat(F.substring_index(experiment, ".", 1), F.lit("-forecaster"))


def best_run_of_models(runs: DataFrame, run_date: str) -> DataFrame:
    """(model_name, run_id): each model's best run of a day over all its experiments."""
    by_model = runs.withColumn("experiment", model_name_of(F.col("experiment")))
    return best_run(by_model, run_date).select(F.col("experiment").alias("model_name"), "run_id")


def register_candidates(best: DataFrame, events: DataFrame) -> DataFrame:
    """Next version under the candidate alias for each experiment's best run."""
    latest = events.groupBy("model_name").agg(F.max("version").alias("_v"))
    regs = best.select(model_name_of(F.col("experiment")).alias("model_name"), "run_id")
    return regs.join(latest, "model_name", "left").select(
        "model_name", "run_id",
        (F.coalesce(F.col("_v"), F.lit(0)) + F.lit(1)).cast("int").alias("version"),
        F.lit("candidate").alias("alias"),
        F.lit("approved").alias("status_tag"),
    )


def promotion_decisions(events: DataFrame, runs: DataFrame, source: str = "candidate",
                        target: str = "challenger", metric: str = "overall_test_rmse",
                        higher_is_better: bool = False, on_equal: bool = False,
                        require_better: bool = True) -> DataFrame:
    """Per model with a current ``source`` alias: noop, promote, keep or error.

    First match: same run and version → noop; no incumbent or gate off →
    promote; metric missing for either run → error; equal → on_equal; better
    → promote; else keep."""
    cur = current_aliases(events)
    src = cur.where(F.col("alias") == source).select(
        "model_name", F.col("run_id").alias("source_run_id"),
        F.col("version").alias("source_version"), F.col("bundle_uri").alias("source_bundle_uri"),
    )
    inc = cur.where(F.col("alias") == target).select(
        "model_name", F.col("run_id").alias("incumbent_run_id"),
        F.col("version").alias("incumbent_version"),
    )
    scores = runs.select("run_id", _metric(F.col("metrics"), metric).alias("score"))
    s_src = scores.select(F.col("run_id").alias("source_run_id"), F.col("score").alias("s_src"))
    s_inc = scores.select(F.col("run_id").alias("incumbent_run_id"), F.col("score").alias("s_inc"))
    joined = (src.join(inc, "model_name", "left")
              .join(s_src, "source_run_id", "left")
              .join(s_inc, "incumbent_run_id", "left"))
    better = F.col("s_src") > F.col("s_inc") if higher_is_better else F.col("s_src") < F.col("s_inc")
    decision = (
        F.when((F.col("source_run_id") == F.col("incumbent_run_id"))
               & (F.col("source_version") == F.col("incumbent_version")), F.lit("noop"))
        .when(F.col("incumbent_run_id").isNull() | F.lit(not require_better), F.lit("promote"))
        .when(F.col("s_src").isNull() | F.col("s_inc").isNull(), F.lit("error"))
        .when(F.col("s_src") == F.col("s_inc"), F.lit("promote" if on_equal else "keep"))
        .when(better, F.lit("promote"))
        .otherwise(F.lit("keep"))
    )
    return joined.select(
        "model_name", "source_run_id", "source_version", "incumbent_run_id", "incumbent_version",
        decision.alias("decision"), "source_bundle_uri",
    )


def promotion_events(decisions: DataFrame, target: str, changed_at) -> DataFrame:
    """New alias events for promote decisions: the target alias takes the
    source's run, version and bundle.  The source alias is left alone."""
    ts = F.lit(changed_at).cast("timestamp")
    return decisions.where(F.col("decision") == "promote").select(
        "model_name", F.lit(target).alias("alias"),
        F.col("source_run_id").alias("run_id"), F.col("source_version").alias("version"),
        F.col("source_bundle_uri").alias("bundle_uri"), ts.alias("changed_at"),
    )


def release(events: DataFrame, runs: DataFrame, best: DataFrame, changed_at) -> tuple[DataFrame, DataFrame]:
    """The alias moves of one registry cycle, and a row per model about it.

    The runs in ``best`` become candidates, then challengers, then champions where
    they are better; each stage sees the moves before it.  Other models keep
    their aliases.  What a stage decides, a row per model, is checkpointed, so
    that the next one doesn't decide it again."""
    ts = F.lit(changed_at).cast("timestamp")
    versions = events.groupBy("model_name").agg(F.max("version").alias("v"))
    candidates = best.join(versions, "model_name", "left").select(
        "model_name", F.lit("candidate").alias("alias"), "run_id", (F.coalesce("v", F.lit(0)) + 1).cast("int").alias("version"),
        F.lit(None).cast("string").alias("bundle_uri"), ts.alias("changed_at")).checkpoint()
    ours = events.join(best.select("model_name"), "model_name", "left_semi")
    moves, report = candidates, candidates.select(
        "model_name", F.col("run_id").alias("candidate_run_id"), F.col("version").alias("candidate_version"))
    for source, target in (("candidate", "challenger"), ("challenger", "champion")):
        decisions = promotion_decisions(ours.unionByName(number_events(moves, events)), runs, source, target).checkpoint()
        moves = moves.unionByName(promotion_events(decisions, target, changed_at))
        after = F.col("decision") == "promote"
        report = report.join(decisions.select(
            "model_name", F.col("decision").alias(f"{target}_decision"),
            F.when(after, F.col("source_run_id")).otherwise(F.col("incumbent_run_id")).alias(f"{target}_run_id"),
            F.when(after, F.col("source_version")).otherwise(F.col("incumbent_version")).alias(f"{target}_version")), "model_name", "left")
    return moves, report


def number_events(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Give new events ids above every existing id, in a stable order.

    New events per job are few (one per model), so a global row number over
    them is cheap; the existing maximum arrives as a scalar subquery."""
    top = existing.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("m")).scalar()
    w = Window.orderBy("model_name", "alias", "run_id", "version")
    return new.select(
        (top + F.row_number().over(w)).cast("long").alias("event_id"), *EVENT_COLUMNS
    )


def unseen_events(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop new events already in the log (same key, run, version and time),
    so a replay with the same ``changed_at`` appends nothing."""
    keys = ["model_name", "alias", "run_id", "version", "changed_at"]
    return new.join(existing.select(*keys), keys, "left_anti")


def model_summary(events: DataFrame, runs: DataFrame) -> DataFrame:
    """One descriptive row per current alias, 'NA' for missing parts."""
    cur = current_aliases(events)
    r = runs.select(
        "run_id",
        F.try_element_at("tags", F.lit("run_date")).alias("_run_date"),
        F.array_join(
            F.transform(F.array_sort(F.map_entries("params")),
                        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
            ";",
        ).alias("_params"),
        F.lit(True).alias("_found"),
    )
    j = cur.join(r, "run_id", "left")
    return j.select(
        "model_name", "alias", "version", "run_id",
        F.coalesce("bundle_uri", F.lit("NA")).alias("bundle_uri"),
        F.coalesce("_run_date", F.lit("NA")).alias("run_date"),
        F.when(F.col("_found"), F.col("_params")).otherwise(F.lit("NA")).alias("params_text"),
    )


def resolve_models(requests: DataFrame, events: DataFrame, runs: DataFrame, env: str,
                   model_name: str | None = None) -> DataFrame:
    """Resolve each request's model id: 'default' follows the environment's
    alias of ``model_name`` (default: the first model name in the log); any
    other id must name a recorded run."""
    alias = alias_for_env(env)
    name = F.lit(model_name) if model_name else events.select(F.min("model_name")).scalar()
    cur = current_aliases(events).where(
        (F.col("model_name") == name) & (F.col("alias") == alias)
    ).select(F.col("run_id").alias("_alias_run"))
    # At most one current alias row per model and alias: a scalar lookup.
    alias_run = cur.select(F.max("_alias_run")).scalar()
    known = runs.select(F.col("run_id").alias("_known")).distinct()
    is_default = F.col("model_id") == "default"
    with_known = requests.join(known, requests["model_id"] == known["_known"], "left")
    return with_known.select(
        "request_id",
        F.when(is_default, alias_run).otherwise(F.col("model_id")).alias("run_id"),
        F.when(is_default, F.lit(alias)).alias("alias"),
        F.when(is_default, alias_run.isNotNull()).otherwise(F.col("_known").isNotNull()).alias("resolved"),
    )


def alias_for_env(env: str) -> str:
    e = (env or "").strip().lower()
    if e in ("dev", "development"):
        return "challenger"
    if e in ("prod", "production"):
        return "champion"
    raise ValueError(f"unknown environment {env!r}")


def factor_effects(runs: DataFrame, grid_factors: DataFrame) -> DataFrame:
    """Mean train and test error of each experiment's runs per factor level.

    An experiment is named '<family>.<grid>'.  Active runs with both errors
    count; one that doesn't state a factor is left out for that factor."""
    train, test = F.col("metrics")["overall_train_rmse"], F.col("metrics")["overall_test_rmse"]
    dot = F.instr("experiment", ".")
    counted = runs.where(F.col("active") & (dot > 0)).select(
        "experiment", "params", F.expr("substring(experiment, instr(experiment, '.') + 1)").alias("grid"),
        train.alias("train"), test.alias("test"),
    ).where("train is not null and test is not null and not isnan(train) and not isnan(test)")
    factors = grid_factors.select("grid", "factor").distinct()
    levels = counted.join(factors, "grid").withColumn("level", F.col("params")[F.col("factor")])
    return levels.where("level is not null").groupBy("experiment", "factor", "level").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("train").alias("train_rmse"), F.avg("test").alias("test_rmse"))
