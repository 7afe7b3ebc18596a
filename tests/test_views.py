"""Whole views: one run stores every table that a view shows."""

import datetime as dt

import pytest
from floodscope.plans import drilldown, history, snapshots


@pytest.fixture(scope="module")
def folder(spark, golden, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    observations, centroids = golden
    observations.write.parquet(f"{path}/observations.parquet")
    centroids.write.parquet(f"{path}/centroids.parquet")
    runs = snapshots.risk_snapshot(spark, path, start="2024-01-01", end="2024-01-31", min_samples=1)
    runs.write.parquet(f"{path}/snapshot_history.parquet")
    return path


def test_drilldown_stores_all_its_tables(spark, folder, tmp_path):
    out = str(tmp_path / "view")
    ranking = drilldown.event_drilldown(spark, folder, day="2024-01-02", max_points=1, output_dir=out).collect()
    assert [(r["rank"], r["province"], r["sample_count"]) for r in ranking] == [(1, "Phrae", 1), (2, "Bangkok", 1)]

    def stored(name):
        return spark.read.parquet(f"{out}/{name}")

    counts = stored("counts").first()
    assert (counts["rows_on_day"], counts["rows_selected"], counts["rows_shown"]) == (2, 2, 1)
    assert stored("kpis").first()["provinces"] == 2
    assert {r["province"] for r in stored("top_risk").collect()} == {"Phrae", "Bangkok"}
    marker, center = stored("markers").collect(), stored("center").first()
    assert len(marker) == 1 and (center["lon"], center["lat"]) == pytest.approx((marker[0]["lon"], marker[0]["lat"]))
    assert stored("facets").count() > 0


def test_current_risk_stores_all_its_tables(spark, folder, tmp_path):
    out = str(tmp_path / "view")
    ranking = history.current_risk(spark, folder, output_dir=out).collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    assert spark.read.parquet(f"{out}/kpis").first()["provinces"] == len(ranking)
    # The four provinces with a position; the centre is their mean.
    assert spark.read.parquet(f"{out}/markers").count() == 4
    assert spark.read.parquet(f"{out}/center").first()["lon"] == pytest.approx(100.503675)
