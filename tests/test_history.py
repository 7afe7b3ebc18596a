import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodscope.operators import history as hist
from floodscope.schema import SNAPSHOT_SCHEMA


def _row(p, score, detected, end=dt.date(2024, 1, 7), geo=(100.0, 18.0), source="s.csv"):
    t = dt.datetime(2024, 1, detected, 12, tzinfo=dt.timezone.utc)
    return (p, 10, 1, 0.1, 1.0, 2.0, 25.0, 60.0, score, dt.date(2024, 1, 1), end, t, source,
            None if geo is None else {"lon": geo[0], "lat": geo[1]})


@pytest.fixture(scope="module")
def history(spark):
    # Made-up runs: repeated appends, a tie on detected_at and a missing point.
    rows = [
        _row("Nan", 0.5, 1), _row("Nan", 0.8, 3), _row("Nan", 0.8, 3),
        _row("Phrae", 0.2, 3, end=dt.date(2024, 1, 6)), _row("Phrae", 0.3, 3, end=dt.date(2024, 1, 7)),
        _row("Songkhla", None, 2, geo=None), _row("Songkhla", 0.9, 1),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_latest_per_province_tie_breaks(history):
    latest = {r["province"]: r for r in hist.latest_per_province(history).collect()}
    assert latest["Nan"]["risk_score"] == 0.8
    assert latest["Phrae"]["risk_score"] == 0.3
    assert latest["Songkhla"]["risk_score"] is None


def test_markers_skip_missing_points_but_kpis_keep_them(history):
    latest = hist.latest_per_province(history)
    assert hist.current_kpis(latest).first()["provinces"] == 3
    markers = {r["province"]: r for r in hist.province_markers(latest).collect()}
    assert set(markers) == {"Nan", "Phrae"}
    assert (markers["Nan"]["radius_m"], markers["Nan"]["risk_pct"]) == (4500 + 14400, 80.0)


def test_dedup_and_catalog(history):
    copies = hist.dedup_runs(history)
    assert copies.agg(F.sum("copies")).first()[0] == history.count()
    catalog = {r["detected_at"].day: r for r in hist.run_catalog(history).collect()}
    assert catalog[3]["duplicated"] is True and catalog[1]["duplicated"] is False


def test_changes_and_transitions(history):
    changes = hist.score_changes(history)
    nan = [r["risk_score"] for r in changes.where("province = 'Nan'").orderBy("detected_at").collect()]
    assert nan == [0.5, 0.8]
    alerts = {(r["province"], r["risk_score"]) for r in hist.high_risk_transitions(changes).collect()}
    assert alerts == {("Nan", 0.8), ("Songkhla", 0.9)}


def test_timeline_carries_state_forward(history):
    tl = {(r["province"], r["day"]): r["risk_score"] for r in hist.risk_timeline(history).collect()}
    assert tl[("Nan", dt.date(2024, 1, 1))] == 0.5
    assert tl[("Nan", dt.date(2024, 1, 2))] == 0.5
    assert tl[("Nan", dt.date(2024, 1, 3))] == 0.8
    assert ("Phrae", dt.date(2024, 1, 2)) not in tl


def test_lookback_has_no_upper_bound(history):
    kept = hist.within_lookback(history, "2024-01-02T12:00:00Z", 1)
    assert {r["detected_at"].day for r in kept.collect()} == {1, 2, 3}
    assert hist.within_lookback(history, "2024-01-03T12:00:00Z", 1).where(F.col("detected_at") < "2024-01-02").count() == 0


def test_merge_is_idempotent(history):
    merged = hist.merge_into_history(history, history.withColumn("path", F.lit("x")))
    again = hist.merge_into_history(merged, history.withColumn("path", F.lit("x")))
    assert merged.count() == again.count() == history.distinct().count()
