import hashlib
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidecast.plans.storage import files_fingerprint, shared_by_ticker


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shared_table_is_reused_and_stays_bucketed(spark):
    import datetime as dt

    folder = os.path.join(tempfile.mkdtemp(prefix="shared-"), "panel")
    rows = [("A", dt.date(2024, 1, d), float(d)) for d in range(1, 6)] + [("B", dt.date(2024, 1, 1), 9.0)]
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame(rows, "ticker string, date date, close double")

    first = shared_by_ticker(spark, folder, build)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "tidecast_shared_" + hashlib.sha1(f"{folder}/buckets={n}".encode()).hexdigest()[:16]
    spark.sql(f"DROP TABLE {name}")  # as a new session would see it: files only
    again = shared_by_ticker(spark, folder, build)
    assert calls == [1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    lagged = again.select("ticker", F.lag("close").over(Window.partitionBy("ticker").orderBy("date")))
    assert "Exchange" not in _plan(lagged)


def test_fingerprint_changes_when_files_change(spark):
    folder = tempfile.mkdtemp(prefix="fp-")
    spark.range(3).write.parquet(os.path.join(folder, "t"))
    a = files_fingerprint(spark, os.path.join(folder, "t"))
    spark.range(4).write.mode("overwrite").parquet(os.path.join(folder, "t"))
    assert files_fingerprint(spark, os.path.join(folder, "t")) != a


def test_bucket_count_has_its_own_copy(spark):
    import datetime as dt

    folder = os.path.join(tempfile.mkdtemp(prefix="shared-n-"), "panel")
    rows = [(t, dt.date(2024, 1, 1), 1.0) for t in "ABCDEFG"]

    def build():
        return spark.createDataFrame(rows, "ticker string, date date, close double")

    a = shared_by_ticker(spark, folder, build, buckets=3)
    b = shared_by_ticker(spark, folder, build, buckets=5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert os.path.isdir(folder + "/buckets=3") and os.path.isdir(folder + "/buckets=5")


def test_missing_share_writes_no_scored_panel(spark, data_root, monkeypatch):
    from tidecast.plans import monitor_jobs

    written = []
    monkeypatch.setattr(monitor_jobs, "shared_by_ticker", lambda *args: written.append(args) or args[2]())
    assert monitor_jobs.missing_share_job(spark, f"{data_root}/sf0.001").count() > 0
    assert not written


def test_recent_dates_work_out_the_features_once(spark, data_root):
    import os

    from tidecast.plans import monitor_jobs as MJ

    plan = MJ.recent_dates_job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan


@pytest.fixture
def fresh_root(tmp_path, data_root):
    """Landed quotes without anything derived from them yet."""
    os.symlink(f"{data_root}/sf0.001/quotes.parquet", tmp_path / "quotes.parquet")
    return str(tmp_path)


def test_a_baseline_is_written_once(spark, fresh_root, monkeypatch):
    """Freezing the baseline writes its own rows alone, not the scored panel before."""
    from tidecast.plans import monitor_jobs

    written = []
    monkeypatch.setattr(monitor_jobs, "shared_by_ticker", lambda *args: written.append(args) or args[2]())
    assert monitor_jobs.establish_drift_baseline_job(spark, fresh_root).count() > 0
    assert not written


@pytest.mark.parametrize("job", ["refresh_drift_report_job", "metric_series_job", "ticker_count_range_job"])
def test_daily_metrics_write_current_rows_only(spark, fresh_root, monkeypatch, job):
    from tidecast.plans import monitor_jobs

    written = []
    monkeypatch.setattr(monitor_jobs, "shared_by_ticker", lambda *args: written.append(args[2]()) or written[-1])
    assert getattr(monitor_jobs, job)(spark, fresh_root).count() > 0
    baseline = monitor_jobs.establish_drift_baseline_job(spark, fresh_root)
    (rows,) = written
    assert rows.agg({"date": "min"}).first()[0] > baseline.agg({"date": "max"}).first()[0]


@pytest.mark.parametrize("job", ["category_test_drift_job", "ks_drift_job"])
def test_a_test_of_one_ticker_works_out_its_series_only(spark, data_root, monkeypatch, job):
    from tidecast.operators import indicators
    from tidecast.plans import monitor_jobs

    seen, whole = [], indicators._map_series
    monkeypatch.setattr(indicators, "_map_series", lambda df, *args, **more: seen.append(df) or whole(df, *args, **more))
    assert getattr(monitor_jobs, job)(spark, f"{data_root}/sf0.001").count() > 0
    assert [r[0] for df in seen for r in df.select("ticker").distinct().collect()] == [monitor_jobs.HOT_TICKER]
