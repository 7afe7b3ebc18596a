import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodscope.operators import snapshot as snap
from floodscope.operators.clean import clean_observations
from floodscope.schema import SNAPSHOT_COLUMNS


def _run(obs, cen, start, end, min_samples):
    daily = snap.daily_stats(clean_observations(obs))
    lo, hi = snap.requested_window(start, end, None)
    window = snap.resolve_window(daily, lo, hi)
    return window, snap.risk_snapshot(daily, cen, window, min_samples, "2024-01-21T00:00:00Z", "golden.csv")


def test_golden_snapshot_scores(golden):
    obs, cen = golden
    window, out = _run(obs, cen, "2024-01-01", "2024-01-07", 2)
    w = window.first()
    assert (w["effective_start"], w["effective_end"], w["rows"], w["fallback"]) == (
        dt.date(2024, 1, 1), dt.date(2024, 1, 7), 7, False)
    rows = {r["province"]: r for r in out.collect()}
    # Atlantis sets the maxima and is then dropped; Phrae never reaches 2 samples.
    assert set(rows) == {"Nan", "Bangkok"}
    assert rows["Nan"]["risk_score"] == pytest.approx(0.6)
    assert rows["Bangkok"]["risk_score"] == pytest.approx(0.1)
    assert rows["Nan"]["sample_count"] == 2 and rows["Nan"]["flood_events"] == 2
    assert rows["Nan"]["geometry"]["lon"] == pytest.approx(100.7715)
    assert out.columns == list(SNAPSHOT_COLUMNS)


def test_fallback_window(golden):
    obs, cen = golden
    window, out = _run(obs, cen, "2030-01-01", "2030-01-08", 1)
    w = window.first()
    assert (w["effective_start"], w["effective_end"], w["fallback"]) == (dt.date(2024, 1, 14), dt.date(2024, 1, 20), True)
    rows = out.collect()
    assert [(r["province"], r["risk_score"]) for r in rows] == [("Songkhla", 0.0)]
    _, empty = _run(obs, cen, "2030-01-01", "2030-01-08", 2)
    assert empty.count() == 0


def test_reversed_window_fails(golden):
    obs, cen = golden
    with pytest.raises(ValueError):
        _run(obs, cen, "2024-01-08", "2024-01-01", 1)


def test_no_rows_gives_empty_snapshot_with_columns(spark, golden):
    obs, cen = golden
    window, out = _run(obs.where("1 = 0"), cen, "2024-01-01", "2024-01-07", 1)
    assert out.count() == 0 and out.columns == list(SNAPSHOT_COLUMNS)
    assert window.first()["effective_start"] == dt.date(2024, 1, 1)


def test_unknown_extreme_moves_snapshot_scores(spark, golden):
    obs, cen = golden
    extra = spark.createDataFrame(
        [(99, "2024-01-03 00:00:00", "Atlantis", "9000", "900", "20", "99", "0", "f.csv", dt.datetime(2024, 1, 4), None)],
        obs.schema,
    )
    _, base = _run(obs, cen, "2024-01-01", "2024-01-07", 1)
    _, moved = _run(obs.unionByName(extra), cen, "2024-01-01", "2024-01-07", 1)
    a = {r["province"]: r["risk_score"] for r in base.collect()}
    b = {r["province"]: r["risk_score"] for r in moved.collect()}
    assert a["Nan"] != b["Nan"]


def test_calendar_snapshots_equal_single_runs(golden):
    obs, cen = golden
    daily = snap.daily_stats(clean_observations(obs))
    weekly = snap.calendar_snapshots(daily, cen, "week", 1, F.lit(None).cast("timestamp"), "g")
    week = {r["province"]: r["risk_score"] for r in weekly.where(F.col("week_start") == dt.date(2024, 1, 1)).collect()}
    _, single = _run(obs, cen, "2024-01-01", "2024-01-07", 1)
    assert week == pytest.approx({r["province"]: r["risk_score"] for r in single.collect()})


def test_trailing_window_counts_reading_in_eight_runs(golden):
    obs, cen = golden
    daily = snap.daily_stats(clean_observations(obs))
    runs = snap.trailing_snapshots(daily, cen, 1, "g")
    songkhla = runs.where(F.col("province") == "Songkhla").collect()
    assert [r["run_day"] for r in songkhla] == [dt.date(2024, 1, 20)]
    assert songkhla[0]["detected_at"] == dt.datetime(2024, 1, 21)
