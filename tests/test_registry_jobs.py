import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidecast.plans import registry_jobs as RJ
from tidecast.sources.tables import ALIAS_EVENTS_SCHEMA, RUNS_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def landed(spark):
    root = tempfile.mkdtemp(prefix="registry-root-")
    spark.createDataFrame([
        (1, "fam-forecaster", "candidate", "rc", 2, "uri/rc", T0 + dt.timedelta(days=2)),
        (2, "fam-forecaster", "challenger", "ri", 1, "uri/ri", T0 + dt.timedelta(days=1)),
    ], ALIAS_EVENTS_SCHEMA).write.parquet(os.path.join(root, "alias_events.parquet"))
    spark.createDataFrame([
        ("rc", "fam.grid", T0, True, {}, {"run_date": "2025-01-01"}, {"overall_test_rmse": 0.1}),
        ("ri", "fam.grid", T0, True, {}, {"run_date": "2024-12-01"}, {"overall_test_rmse": 0.2}),
    ], RUNS_SCHEMA).write.parquet(os.path.join(root, "runs.parquet"))
    return root


def test_promotion_is_idempotent(spark):
    root = landed(spark)
    stamp = T0 + dt.timedelta(days=5)
    first = RJ.apply_promotions_job(spark, root, changed_at=stamp).collect()
    second = RJ.apply_promotions_job(spark, root, changed_at=stamp).collect()
    assert [(r["alias"], r["run_id"], r["bundle_uri"]) for r in first] == [("challenger", "rc", "uri/rc")]
    assert first == second
    log = RJ.event_log(spark, root, "registry_apply").read()
    assert log.count() == 3
    assert log.agg(F.max("event_id")).first()[0] == 3
    after = {(r["alias"]): r["run_id"] for r in RJ.promote_aliases_job(spark, root, changed_at=stamp).collect()}
    assert after == {"candidate": "rc", "challenger": "rc"}


def test_registration_keeps_versions_on_rerun(spark):
    root = landed(spark)
    a = RJ.register_best_candidate_job(spark, root).collect()
    b = RJ.register_best_candidate_job(spark, root).collect()
    assert [(r["model_name"], r["run_id"], r["version"]) for r in a] == [("fam-forecaster", "rc", 3)]
    assert a == b
    assert RJ.event_log(spark, root, "registry_register").read().count() == 3


def test_weekly_release_moves_aliases_once(spark):
    root = landed(spark)
    runs = [("rn", "fam.other", T0, True, {}, {"run_date": "2025-02-01"}, {"overall_test_rmse": 0.05}),
            ("rw", "fam.grid", T0, True, {}, {"run_date": "2025-02-01"}, {"overall_test_rmse": 0.3}),
            ("rb", "new.grid", T0, True, {}, {"run_date": "2025-02-01"}, {}),
            ("r2", "fam.grid", T0, True, {}, {"run_date": "2025-03-01"}, {"overall_test_rmse": 0.07})]
    trained = spark.createDataFrame(runs, RUNS_SCHEMA)
    for _ in range(2):
        rows = {r[0]: tuple(r)[1:] for r in RJ.weekly_model_release_job(spark, root, "2025-02-01", trained).collect()}
        assert rows == {"fam-forecaster": ("rn", 3, "promote", "rn", 3, "promote", "rn", 3),
                        "new-forecaster": ("rb", 1, "promote", "rb", 1, "promote", "rb", 1)}
        assert RJ.event_log(spark, root, RJ.SHARED).read().count() == 8
    # The next cycle sees this one's versions; its run is worse, so only the candidate moves.
    (row,) = RJ.weekly_model_release_job(spark, root, "2025-03-01", trained).collect()
    assert tuple(row) == ("fam-forecaster", "r2", 4, "keep", "rn", 3, "noop", "rn", 3)
    # The single steps can work on the same log.
    aliases = {(r.model_name, r.alias): r.version for r in RJ.promote_aliases_job(spark, root, store=RJ.SHARED, changed_at=T0 + dt.timedelta(days=99)).collect()}
    assert aliases["fam-forecaster", "candidate"] == 4 and aliases["fam-forecaster", "challenger"] == 3
