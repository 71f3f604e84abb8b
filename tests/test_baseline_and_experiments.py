import datetime as dt

import pytest
from tidecast.operators.drift import BaselineReduction
from tidecast.operators.registry import factor_effects
from tidecast.plans import monitor_jobs
from tidecast.sources.tables import GRID_FACTORS_SCHEMA, RUNS_SCHEMA


def test_baseline_is_frozen_once_and_survives_a_stop(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"

    def stop(self, path):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(BaselineReduction, "save", stop)
        with pytest.raises(KeyboardInterrupt):
            monitor_jobs.establish_drift_baseline_job(spark, root)
    frozen = monitor_jobs.establish_drift_baseline_job(spark, root)
    assert frozen.count() > 0
    assert sorted(monitor_jobs.establish_drift_baseline_job(spark, root).inputFiles()) == sorted(frozen.inputFiles())


def test_factor_effects(spark):
    factors = spark.createDataFrame([("g.h", 1, "lags", ["1", "3"]), ("g.h", 2, "calendar", ["True"])], GRID_FACTORS_SCHEMA)
    nan = float("nan")

    def run(run_id, params, train, test, experiment="panel.g.h", active=True):
        return (run_id, experiment, dt.datetime(2025, 1, 1), active, params, {},
                {"overall_train_rmse": train, "overall_test_rmse": test})

    runs = spark.createDataFrame([
        run("a", {"lags": "1", "calendar": "True", "seed": "4"}, 1.0, 3.0), run("b", {"lags": "1"}, 2.0, 5.0),
        run("c", {"lags": "3"}, 1.0, nan), run("d", {"lags": "3"}, 1.0, None), run("e", {"lags": "3"}, 1.0, 1.0, active=False),
        run("f", {"lags": "3"}, 1.0, 1.0, "panel.other"), run("g", {"lags": "3"}, 1.0, 1.0, "g"), run("h", None, 1.0, 1.0),
    ], RUNS_SCHEMA)
    assert sorted(map(tuple, factor_effects(runs, factors).collect())) == [
        ("panel.g.h", "calendar", "True", 1, 1.0, 3.0), ("panel.g.h", "lags", "1", 2, 1.5, 4.0)]
