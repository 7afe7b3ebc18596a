"""Forecasts, leading water levels, the ranking's track record and restated runs.  All figures are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from floodscope.operators import outlook
from floodscope.plans import snapshots
from floodscope.sources.history import HistoryTarget, read_history
from tests.conftest import RAW_SCHEMA

DAY = dt.date(2024, 1, 1)
DAILY = "province string, date date, n bigint, floods bigint, water_level_m_sum double, water_level_m_cnt bigint"


def daily(spark, rows):
    """(province, day number, readings, floods, mean level)"""
    return spark.createDataFrame([(p, DAY + dt.timedelta(d), n, f, float(level * n), n) for p, d, n, f, level in rows], DAILY)


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0), ("Quiet", 3.0, 3.0)], "province string, lon double, lat double")


def test_forecast_uses_earlier_days_only(spark, places):
    draw = random.Random(2)
    rows = [(p, d, draw.randint(0, 9), 0, 1) for p in ("A", "B", "Elsewhere") for d in range(60)]
    rows = [(p, d, n, sum(draw.random() < 0.05 for _ in range(n)), level) for p, d, n, _, level in rows if n]
    before = outlook.flood_forecast(daily(spark, rows), places).collect()
    assert len(before) == 3 * 91 and max(r["day"] for r in before) == DAY + dt.timedelta(60)
    assert all(0 <= r["forecast_rate"] <= 1 for r in before)
    own = {(r["province"], r["day"]): r for r in before}
    for (province, day), row in own.items():
        week = [r for r in rows if r[0] == province and 1 <= (day - DAY).days - r[1] <= 8]
        expected = sum(r[3] for r in week) / sum(r[2] for r in week) if week else None
        assert row["naive_rate"] == (expected if expected is None else pytest.approx(expected))
    # Floods from day 40 on change no forecast up to that day.
    changed = [(p, d, n, n if d >= 40 else f, level) for p, d, n, f, level in rows]
    after = {(r["province"], r["day"]): r for r in outlook.flood_forecast(daily(spark, changed), places).collect()}
    early = [key for key in own if key[1] <= DAY + dt.timedelta(40)]
    assert early and all(own[key]["forecast_rate"] == after[key]["forecast_rate"] for key in early)
    assert own["A", DAY + dt.timedelta(45)]["forecast_rate"] != after["A", DAY + dt.timedelta(45)]["forecast_rate"]


def test_leading_levels_equal_brute_force(spark, places):
    draw = random.Random(4)
    rows = [(p, d, 2, 0, draw.randint(0, 50) / 10) for p in ("A", "B") for d in range(30) if d not in (7, 8, 20)]
    rows += [("Quiet", d, 1, 0, 3) for d in (4, 5, 6)] + [("Elsewhere", d, 1, 0, d) for d in range(9)]
    level = {(p, d): v for p, d, _, _, v in rows}
    change = {(p, d): v - level[p, d - 1] for (p, d), v in level.items() if (p, d - 1) in level and p != "Elsewhere"}
    expected = {}
    for leader in ("A", "B", "Quiet"):
        for follower in {"A", "B", "Quiet"} - {leader}:
            for lag in range(1, 8):
                pairs = [(v, change[follower, d + lag]) for (p, d), v in change.items() if p == leader and (follower, d + lag) in change]
                if pairs:
                    x, y = np.array(pairs).T
                    varies = len(set(x)) > 1 and len(set(y)) > 1
                    expected[leader, follower, lag] = (len(pairs), pytest.approx(np.corrcoef(x, y)[0, 1]) if varies else None)
    found = outlook.water_level_lead_lag(daily(spark, rows), places).collect()
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in found} == expected


def test_backtest_by_hand(spark):
    rows = [  # province, day, readings, floods, score
        ("A", 0, 10, 0, 0.9), ("B", 0, 10, 0, 0.5), ("A", 2, 4, 1, 0.2), ("B", 2, 4, 0, 0.3), ("B", 7, 5, 5, None), ("A", 9, 1, 1, 0.1),
    ]
    summaries = spark.createDataFrame(
        [(p, DAY + dt.timedelta(d), n, f, s, f / n) for p, d, n, f, s in rows],
        "province string, event_start date, sample_count bigint, flood_events bigint, risk_score double, flood_rate double",
    )
    found = {r["rank"]: tuple(r)[1:] for r in outlook.risk_ranking_backtest(summaries).collect()}
    # Days 0 and 2 have a full week after them.  A, then B rank first; day 9 is in the week after day 2.
    assert found == {1: (2, pytest.approx(0.6), 9, 6, pytest.approx(6 / 9)), 2: (2, pytest.approx(0.35), 10, 6, pytest.approx(0.6))}


@pytest.fixture(scope="module")
def folder(spark, golden, tmp_path_factory):
    """Readings of two provinces that arrive on two days, and three run requests."""
    path = str(tmp_path_factory.mktemp("late"))
    _, centroids = golden
    rows, draw = [], random.Random(6)
    for i in range(80):
        province, day = draw.choice(["Nan", "Phrae", "Atlantis"]), draw.randint(1, 9)
        values = [str(draw.randint(0, 90)) for _ in range(4)]
        arrived = dt.datetime(2024, 1, 10) if i % 3 else dt.datetime(2024, 1, 20)
        rows.append((i, f"2024-01-{day:02d} 06:00:00", province, *values, str(i % 2), "f.csv", arrived, None))
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{path}/observations.parquet")
    centroids.write.parquet(f"{path}/centroids.parquet")
    utc = dt.timezone.utc
    requests = [
        (1, dt.date(2024, 1, 2), dt.date(2024, 1, 5), 2, dt.datetime(2024, 1, 10, tzinfo=utc), "a", False),
        (2, None, None, 1, dt.datetime(2024, 1, 19, 23, tzinfo=utc), "b", False),
        (3, dt.date(2024, 1, 5), dt.date(2024, 1, 2), 1, dt.datetime(2024, 1, 21, tzinfo=utc), "c", True),
        (4, dt.date(2024, 1, 1), dt.date(2024, 1, 9), 1, dt.datetime(2024, 1, 9, tzinfo=utc), "d", False),
    ]
    schema = "request_id bigint, start_date date, end_date date, min_samples int, as_of timestamp, source_dataset string, strict boolean"
    spark.createDataFrame(requests, schema).write.parquet(f"{path}/run_requests.parquet")
    return path


def test_restated_runs_equal_single_runs(spark, folder, tmp_path):
    found = snapshots.restated_snapshots(spark, folder).collect()
    arrived = str(tmp_path / "arrived")
    spark.read.parquet(f"{folder}/observations.parquet").where("ingested_at <= '2024-01-10'").write.parquet(f"{arrived}/observations.parquet")
    spark.read.parquet(f"{folder}/centroids.parquet").write.parquet(f"{arrived}/centroids.parquet")
    asked = {1: ("2024-01-02", "2024-01-05", 2, "2024-01-10T00:00:00Z"), 2: (None, None, 1, "2024-01-19T23:00:00Z")}
    for request, (start, end, least, as_of) in asked.items():
        for version, data in (("then", arrived), ("now", folder)):
            single = snapshots.risk_snapshot(spark, data, start, end, as_of, least).collect()
            rows = [r for r in found if r["request_id"] == request and r[f"samples_{version}"] is not None]
            assert {(r["province"], r[f"samples_{version}"], round(r[f"risk_score_{version}"], 9)) for r in rows} == {
                (r["province"], r["sample_count"], round(r["risk_score"], 9)) for r in single
            }
    # Nothing had arrived at the fourth request's time; the third is reversed.
    assert {r["request_id"] for r in found} == {1, 2, 4}
    assert all(r["samples_then"] is None for r in found if r["request_id"] == 4)


def test_history_in_a_catalog_table(spark, folder):
    """Publishing twice doubles the table and leaves the ranking as it is, in any time zone."""
    table, zone = f"monitoring.runs_{random.randrange(10**9)}", spark.conf.get("spark.sql.session.timeZone")
    first = snapshots.publish_and_monitor(spark, folder, table).collect()
    history = read_history(spark, HistoryTarget(table=table))
    once = history.count()
    appended = snapshots.backfill_snapshots(spark, folder).drop("request_id")
    assert appended.exceptAll(history).isEmpty() and history.exceptAll(appended).isEmpty()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
        assert snapshots.publish_and_monitor(spark, folder, table).collect() == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.table(table).count() == 2 * once > 0
    assert [r["rank"] for r in first] == [1, 2]
    spark.sql(f"DROP TABLE {table}")


def test_no_target_means_none(spark, folder):
    summary = snapshots.publish_snapshot(spark, folder, target=None, min_samples=1).first()
    assert (summary["db_status"], summary["rows_inserted"]) == ("disabled", 0)
    with pytest.raises(snapshots.SinkError):
        snapshots.publish_snapshot(spark, folder, target=None, strict=True, min_samples=1)
    assert snapshots.append_snapshot_history(spark, folder, target=None).first()[0] == 0
    assert snapshots.append_snapshot_history(spark, folder, min_samples=1).first()[0] == 2
