import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodscope.operators import events as ev
from floodscope.operators.clean import EVENT, clean_observations


@pytest.fixture(scope="module")
def scored(golden):
    obs, cen = golden
    return ev.score_events(ev.mapped_events(clean_observations(obs, EVENT), cen)).persist()


def test_golden_event_scores(scored):
    got = {r["obs_id"]: r["event_risk_score"] for r in scored.collect()}
    # Row 2 has no temperature; rows 4 and 5 have no centroid; row 3 lacks humidity.
    assert set(got) == {0, 1, 2, 6, 7}
    assert got[0] == pytest.approx(0.054140, abs=1e-6)
    assert got[1] == pytest.approx(0.308202, abs=1e-6)
    assert got[2] is None
    assert got[6] == pytest.approx(0.8)
    assert got[7] == pytest.approx(0.05)


def test_jitter_bounds_and_repartition_invariance(scored):
    a = {r["obs_id"]: (r["lon"], r["lat"]) for r in scored.collect()}
    b = {r["obs_id"]: (r["lon"], r["lat"]) for r in scored.repartition(7).collect()}
    assert a == b
    assert all(97 <= lon <= 106 and 5 <= lat <= 21 for lon, lat in a.values())


def test_selection_summary_uses_latest_reading_time(scored):
    day = F.lit(dt.date(2024, 1, 2))
    summary = {r["province"]: r for r in ev.selection_summary(ev.select_events(scored, day), day).collect()}
    assert summary["Bangkok"]["risk_score"] == pytest.approx(0.308202, abs=1e-6)
    assert summary["Bangkok"]["detected_at"] == dt.datetime(2024, 1, 2, 6, 0)
    assert summary["Phrae"]["risk_score"] == pytest.approx(0.8)


def test_hour_filter_rules(scored):
    day = dt.date(2024, 1, 2)
    assert ev.select_events(scored, day, hours=[]).count() == 2
    assert ev.select_events(scored, day, hours=[6]).count() == 1
    assert ev.select_events(scored, day, hours=[24, -1]).count() == 0
    assert ev.select_events(scored, day, province="bangkok").count() == 0


def test_sample_is_exact_and_repeatable(spark):
    # Made-up scored rows: many readings on one day.
    rows = spark.range(0, 5000).select(
        F.col("id").alias("obs_id"), F.lit(dt.datetime(2024, 1, 1, 6)).cast("timestamp_ntz").alias("date"),
        F.lit("Nan").alias("province"), F.lit(1.0).alias("rainfall_mm"), F.lit(1.0).alias("water_level_m"),
        F.lit(None).cast("double").alias("temperature_c"), F.lit(1.0).alias("humidity_percent"), F.lit(0).alias("is_flood"),
        F.lit("f.csv").alias("source_file"), F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("string").alias("remarks"), F.lit(100.0).alias("lon_center"), F.lit(18.0).alias("lat_center"),
        F.lit(100.0).alias("lon"), F.lit(18.0).alias("lat"), (F.col("id") / 5000.0).alias("event_risk_score"),
        F.lit(dt.date(2024, 1, 1)).alias("event_date"), F.lit(6).alias("event_hour"), F.lit("2024-01-01 06:00").alias("event_time_label"),
    )
    a = sorted(r["obs_id"] for r in ev.sample_events(rows, 100).collect())
    b = sorted(r["obs_id"] for r in ev.sample_events(rows.repartition(5), 100).collect())
    assert len(a) == 100 and a == b
    assert ev.sample_events(rows, 10000).count() == 5000


def test_colours_and_markers(spark):
    df = spark.createDataFrame([(0.0, 0), (0.125, 0), (0.6, 1), (1.0, 0), (None, 1)], "event_risk_score double, is_flood int")
    df = df.select("*", *[F.lit(v).alias(c) for c, v in [("province", "Nan"), ("rainfall_mm", 1.005), ("water_level_m", 2.5),
                                                      ("event_time_label", "x"), ("lon", 1.0), ("lat", 2.0)]])
    rows = ev.event_markers(df).collect()
    assert [(r["r"], r["g"], r["b"]) for r in rows] == [(245, 240, 24), (184, 236, 26), (51, 181, 137), (120, 76, 190), (None, None, None)]
    assert (rows[2]["radius_m"], rows[2]["alpha"], rows[2]["border"], rows[2]["risk_label"]) == (1820, 181, 154, "60.0%")
    assert rows[4]["radius_m"] is None and rows[4]["risk_label"] is None and rows[4]["flood_label"] == "Flood event"


def test_kpis_count_exactly_070_as_high(spark):
    summary = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", None)], "province string, risk_score double")
    k = ev.kpis(summary).first()
    assert (k["provinces"], k["high_risk"]) == (3, 1)
    assert k["average_risk"] == pytest.approx(0.45)


def test_markers_are_stored_by_day(spark, data_root, tmp_path):
    import os

    from floodscope.plans import drilldown

    out = tmp_path / "markers"
    markers = drilldown.event_markers_all(spark, f"{data_root}/sf0.01", str(out))
    days = [d for d in os.listdir(out) if d.startswith("event_date=")]
    assert len(days) == markers.select("event_date").distinct().count() > 300
    assert markers.count() == drilldown.scored_events(spark, f"{data_root}/sf0.01").count()
