"""Scheduled runs over a growing feed.  All readings are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from floodscope.operators.snapshot import next_run_time
from floodscope.plans import schedule, snapshots
from tests.conftest import RAW_SCHEMA

START = dt.datetime(2024, 3, 1)
FIGURES = ("province", "sample_count", "flood_events", "risk_score", "event_start", "event_end")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two provinces; lines arrive up to nine days late, some exactly at a run's time, and none for two weeks."""
    draw, rows = random.Random(3), []
    for i in range(900):
        day = draw.choice([*range(12), *range(30, 34)])
        arrived = START + dt.timedelta(days=day + draw.choice([0, 0, 0, 1, 9]), hours=draw.choice([6, 18, 3, 21]))
        date = "bad" if draw.random() < 0.1 else str((START + dt.timedelta(days=day)).date())
        rows.append((i, date, draw.choice("AB"), str(draw.randint(0, 90)), str(draw.random()), "30", "60", str(draw.randint(0, 1)), "f", arrived, None))
    rows.append((900, "bad", "A", "1", "1", "1", "1", "0", "f", START + dt.timedelta(days=70), None))  # its run falls back
    path = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{path}/observations.parquet")
    spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0)], "province string, lon double, lat double").write.parquet(f"{path}/centroids.parquet")
    return path


def figures(rows):
    rows = sorted(rows, key=lambda r: (r["detected_at"], r["province"]))
    return [[pytest.approx(r[c]) if isinstance(r[c], float) else r[c] for c in FIGURES] for r in rows]


def test_each_run_equals_a_full_computation(spark, folder, tmp_path):
    observations = spark.read.parquet(f"{folder}/observations.parquet")
    rows = schedule.incremental_snapshots(spark, folder).withColumn("run", F.unix_seconds("detected_at")).collect()
    assert len({(r["run"], r["province"]) for r in rows}) == len(rows)
    for hours in (5 * 24 + 18, 12 * 24 + 6, 70 * 24 + 18, 71 * 24 + 6):
        run = START + dt.timedelta(hours=hours)
        known = str(tmp_path / f"known{hours}")
        observations.where(F.col("ingested_at") <= F.lit(str(run)).cast("timestamp_ntz")).write.parquet(f"{known}/observations.parquet")
        spark.read.parquet(f"{folder}/centroids.parquet").write.parquet(f"{known}/centroids.parquet")
        expected = snapshots.risk_snapshot(spark, known, as_of=run, min_samples=30).collect()
        seconds = run.replace(tzinfo=dt.timezone.utc).timestamp()
        assert expected and figures(expected) == [[r[c] for c in FIGURES] for r in sorted(rows, key=lambda r: r["province"]) if r["run"] == seconds]


def test_a_stopped_call_counts_no_line_twice(spark, folder, tmp_path, monkeypatch):
    observations, centroids = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("observations", "centroids"))
    state = str(tmp_path / "state")
    whole = schedule.incremental_snapshots(spark, folder).select(*FIGURES, "detected_at").collect()

    def stop(*_):
        raise KeyboardInterrupt

    assert schedule.run_due(spark, observations, centroids, state, "2024-03-06T12:00:00Z")
    append = schedule.append_history
    for stopped in (stop, lambda *args: append(*args) and stop()):  # before and after the runs are appended
        monkeypatch.setattr(schedule, "append_history", stopped)
        with pytest.raises(KeyboardInterrupt):
            schedule.run_due(spark, observations, centroids, state, "2024-03-20T06:00:00Z")
    monkeypatch.setattr(schedule, "append_history", append)
    schedule.run_due(spark, observations, centroids, state, "2024-03-20T06:00:00Z")
    schedule.run_due(spark, observations, centroids, state, "2024-06-01T06:00:00Z")
    assert schedule.run_due(spark, observations, centroids, state, "2024-06-02T06:00:00Z") == 0
    history = spark.read.parquet(f"{state}/history").select(*FIGURES, "detected_at").collect()
    assert history and figures(history) == [[r[c] for c in FIGURES] for r in sorted(whole, key=lambda r: (r["detected_at"], r["province"]))]


def test_run_times(spark):
    for arrived, run in (("06:00:00", "06:00"), ("06:00:00.000001", "18:00"), ("18:00:00", "18:00"), ("03:00:00", "06:00")):
        found = spark.range(1).select(F.unix_micros(next_run_time(F.lit(f"2024-03-01 {arrived}+00:00").cast("timestamp")))).first()[0]
        assert dt.datetime.fromtimestamp(found / 1e6, dt.timezone.utc).strftime("%H:%M") == run
