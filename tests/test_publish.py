import datetime as dt
import os

import pytest

from floodscope.plans.snapshots import SinkError, backfill, publish
from floodscope.sources.history import HistoryTarget, read_history


def test_publish_empty_snapshot_writes_no_file(spark, golden, tmp_path):
    obs, cen = golden
    summary = publish(spark, obs, cen, str(tmp_path / "out"), None, "2024-01-01", "2024-01-07",
                      "2024-01-21T00:00:00Z", min_samples=50).first()
    assert summary["flood_geojson"] is None and summary["province_points"] == 0 and summary["db_status"] == "disabled"


def test_strict_sink_failure_raises_after_file(spark, golden, tmp_path):
    obs, cen = golden
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the table should be")
    target = HistoryTarget(path=str(blocker / "history"))
    lenient = publish(spark, obs, cen, str(tmp_path / "out"), target, "2024-01-01", "2024-01-07",
                      "2024-01-21T00:00:00Z", min_samples=2).first()
    assert lenient["db_status"] == "error" and lenient["db_error"]
    with pytest.raises(SinkError):
        publish(spark, obs, cen, str(tmp_path / "out2"), target, "2024-01-01", "2024-01-07",
                "2024-01-21T00:00:00Z", min_samples=2, strict=True)
    assert os.path.exists(tmp_path / "out2" / "flood_risk_2024-01-01_2024-01-07.geojson")


def test_backfill_resumes_without_duplicates(spark, golden, tmp_path):
    obs, cen = golden
    reqs = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 7), 1, dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc), "a.csv", False),
         (2, dt.date(2024, 1, 9), dt.date(2024, 1, 2), 1, dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc), "b.csv", False),
         (3, None, None, 1, dt.datetime(2024, 1, 21, tzinfo=dt.timezone.utc), "c.csv", True)],
        "request_id bigint, start_date date, end_date date, min_samples int, as_of timestamp, source_dataset string, strict boolean",
    )
    target = HistoryTarget(path=str(tmp_path / "history"))
    ledger = str(tmp_path / "ledger")
    rows = backfill(spark, obs, cen, reqs, target, ledger)
    assert {r["request_id"] for r in rows.collect()} == {1, 3}
    first = read_history(spark, target).count()
    statuses = {r["request_id"]: r["status"] for r in spark.read.parquet(ledger).collect()}
    assert statuses[2].startswith("failed") and statuses[1] == "ok"
    backfill(spark, obs, cen, reqs, target, ledger)
    assert read_history(spark, target).count() == first


def test_load_snapshots_falls_back_in_order(spark, golden, tmp_path):
    from floodscope.plans.history import load_snapshots

    obs, cen = golden
    folder = tmp_path / "data"
    obs.write.parquet(str(folder / "observations.parquet"))
    cen.write.parquet(str(folder / "centroids.parquet"))
    # No history table and no snapshot files: the feed is recomputed.
    (folder / "geojson_files.parquet").mkdir()
    out = load_snapshots(spark, str(folder), start="2024-01-01", end="2024-01-07", as_of="2024-01-21T00:00:00Z",
                         min_samples=2, source_dataset="golden.csv")
    assert {r["source"] for r in out.collect()} == {"csv:golden.csv"}
    # A usable newest file wins over the feed.
    good = ('{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"province": "Nan"}, '
            '"geometry": {"type": "Point", "coordinates": [100.0, 18.0]}}]}')
    files = spark.createDataFrame([("x/flood_risk_a.geojson", dt.datetime(2024, 1, 1), 10, good)],
                                  "path string, modified_at timestamp, size_bytes bigint, content string")
    out = load_snapshots(spark, str(folder), files=files)
    assert [r["source"] for r in out.collect()] == ["geojson:x/flood_risk_a.geojson"]
    # An empty but readable history table still wins.
    empty = spark.createDataFrame([], out.drop("source").schema)
    assert load_snapshots(spark, str(folder), history_table=empty, files=files).count() == 0
