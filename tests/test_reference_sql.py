"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import glob
import math
import os

import duckdb
import pytest

from floodscope.plans import drilldown, history, outlook, reports, schedule, snapshots

CASES = [
    (reports.clean_snapshot_observations, reports.CLEAN_SNAPSHOT_OBSERVATIONS_SQL),
    (reports.data_quality_by_file, reports.DATA_QUALITY_BY_FILE_SQL),
    (reports.duplicate_readings_report, reports.DUPLICATE_READINGS_REPORT_SQL),
    (reports.dedup_observations, reports.DEDUP_OBSERVATIONS_SQL),
    (reports.extreme_water_readings, reports.EXTREME_WATER_READINGS_SQL),
    (reports.flood_spell_runs, reports.FLOOD_SPELL_RUNS_SQL),
    (snapshots.window_or_latest, snapshots.WINDOW_OR_LATEST_SQL),
    (snapshots.province_stats, snapshots.PROVINCE_STATS_SQL),
    (snapshots.monthly_risk_snapshots, snapshots.MONTHLY_RISK_SNAPSHOTS_SQL),
    (snapshots.restated_snapshots, snapshots.RESTATED_SNAPSHOTS_SQL),
    (schedule.incremental_snapshots, schedule.INCREMENTAL_SNAPSHOTS_SQL),
    (outlook.water_level_lead_lag, outlook.WATER_LEVEL_LEAD_LAG_SQL),
    (outlook.risk_ranking_backtest, outlook.RISK_RANKING_BACKTEST_SQL),
    (drilldown.scored_events, drilldown.SCORED_EVENTS_SQL),
    (drilldown.event_drilldown, drilldown.EVENT_DRILLDOWN_SQL),
    (drilldown.event_drilldown_side_tables, drilldown.EVENT_DRILLDOWN_SIDE_TABLES_SQL),
    (drilldown.request_counts, drilldown.REQUEST_COUNTS_SQL),
    (drilldown.request_top_risk, drilldown.REQUEST_TOP_RISK_SQL),
    (history.current_risk, history.CURRENT_RISK_SQL),
    (history.province_markers, history.PROVINCE_MARKERS_SQL),
    (history.province_risk_timeline, history.PROVINCE_RISK_TIMELINE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple("" if x is None else (f"{x:.6f}" if isinstance(x, float) else str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(data_root, "sf0.01", "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, data_root, job, sql):
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, os.path.join(data_root, "sf0.01")).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatched, mismatched[:2]
