"""Jobs run again: on new data, after a stop, and on machines in other time zones."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import GOLDEN_CENTROIDS, GOLDEN_ROWS, RAW_SCHEMA
from floodscope.functions.parsing import parse_iso_instant, parse_number, parse_timestamp
from floodscope.plans import drilldown, history, reports, snapshots
from floodscope.schema import SNAPSHOT_COLUMNS
from floodscope.session import run_folder
from floodscope.sources.history import HistoryTarget, read_history


def _feed(spark, rows, first_id=0):
    lines = [(first_id + i, *r, "feed00_20240101.csv", dt.datetime(2024, 1, 21), None) for i, r in enumerate(rows)]
    return spark.createDataFrame(lines, RAW_SCHEMA)


def test_results_follow_appended_readings(spark, tmp_path):
    folder = str(tmp_path)
    _feed(spark, GOLDEN_ROWS).write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame(GOLDEN_CENTROIDS, "province string, lon double, lat double").write.parquet(f"{folder}/centroids.parquet")
    window = {"start": "2024-01-01", "end": "2024-01-31", "min_samples": 1}

    def counts():
        rows = snapshots.risk_snapshot(spark, folder, **window).collect()
        return {r["province"]: r["sample_count"] for r in rows}, drilldown.scored_events(spark, folder).count()

    before, scored = counts()
    more = ("2024-01-05 06:00:00", "Phrae", "1", "1", "1", "1", "0")  # made up
    _feed(spark, [more], 100).write.mode("append").parquet(f"{folder}/observations.parquet")
    assert counts() == (before | {"Phrae": before["Phrae"] + 1}, scored + 1)


SNAPSHOT_TIMES = """
import sys
from pyspark.sql import functions as F
from floodscope.plans.snapshots import publish_snapshot, risk_snapshot
from floodscope.session import local_session
from floodscope.sources.history import HistoryTarget, read_history
spark, data, out = local_session(2, 2), sys.argv[1], sys.argv[2]
publish_snapshot(spark, data, out + "/files", HistoryTarget(path=out + "/table"), min_samples=1)
table = read_history(spark, HistoryTarget(path=out + "/table"))
text = spark.read.text(out + "/files", wholetext=True).select(F.regexp_extract("value", r'"detected_at": ?"([^"]*)"', 1)).first()[0]
rows = risk_snapshot(spark, data, min_samples=1)
print("TIMES", text, *(d.select(F.unix_micros("detected_at")).first()[0] for d in (table, rows)))
"""


def test_detection_time_does_not_depend_on_the_machine(data_root, tmp_path):
    def times(zone):
        done = subprocess.run(
            [sys.executable, "-c", SNAPSHOT_TIMES, f"{data_root}/sf0.001", str(tmp_path / zone.replace("/", "_"))],
            env=os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, timeout=300,
        )
        return next(line for line in done.stdout.splitlines() if line.startswith("TIMES")).split()[1:]

    text, table, rows = times("UTC")
    assert table == rows and dt.datetime.fromisoformat(text).timestamp() * 1_000_000 == int(table)
    assert times("Asia/Bangkok") == [text, table, rows]


def test_unused_columns_are_not_read(spark, data_root):
    plan = reports.flood_rate_by_month(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "remarks" not in plan and "source_file" not in plan


def _requests(spark):
    # Two made-up runs that share their time and dataset name.
    day, now = dt.date, dt.datetime(2024, 1, 21, tzinfo=dt.timezone.utc)
    rows = [(1, day(2024, 1, 1), day(2024, 1, 7), 1, now, "a.csv"), (2, day(2024, 1, 1), day(2024, 1, 31), 1, now, "a.csv")]
    return spark.createDataFrame(rows, "request_id long, start_date date, end_date date, min_samples int, as_of timestamp, source_dataset string")


def test_backfill_appends_every_request_once(spark, golden, tmp_path):
    observations, centroids = golden
    target, ledger, requests = HistoryTarget(path=str(tmp_path / "table")), str(tmp_path / "ledger"), _requests(spark)

    def run(some):
        return snapshots.backfill(spark, observations, centroids, some, target, ledger).groupBy("request_id").count().collect()

    first = {r["request_id"]: r["count"] for r in run(requests.where("request_id = 1"))}
    every = {r["request_id"]: r["count"] for r in run(requests)}
    assert read_history(spark, target).count() == sum(every.values()) and every[1] == first[1]
    lines = spark.read.parquet(ledger).collect()
    assert {r["request_id"]: r["rows_appended"] for r in lines} == every

    # A stop between the append and the ledger's last line: nothing is appended twice.
    stopped = str(tmp_path / "stopped")
    spark.read.parquet(f"{ledger}-started").write.parquet(f"{stopped}-started")
    snapshots.backfill(spark, observations, centroids, requests, target, stopped)
    assert read_history(spark, target).count() == sum(every.values())


def test_merging_twice_keeps_rows_appended_between(spark, data_root):
    folder, target = f"{data_root}/sf0.001", run_folder(spark, "merged")
    first = history.merge_geojson_into_history(spark, folder, target)
    count = first.count()
    first.limit(1).withColumn("province", F.lit("Made up")).select(*SNAPSHOT_COLUMNS).write.mode("append").parquet(target)
    again = history.merge_geojson_into_history(spark, folder, target)
    assert again.count() == count + 1 and again.where("province = 'Made up'").count() == 1


@pytest.mark.parametrize("end", ["\n", "\u0085", " ", " "])
def test_line_ends_around_values(spark, end):
    row = spark.createDataFrame([(f"7.5{end}", f"2024-01-02{end}")], "n string, d string")
    assert row.select(parse_number("n"), parse_timestamp("d")).first() == (7.5, None)


def test_instants_need_an_offset(spark):
    rows = spark.createDataFrame([("2024-01-02T03:04:05+07:00",), ("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05",)], "t string")
    found = [r[0] for r in rows.select(F.unix_seconds(parse_iso_instant("t"))).collect()]
    assert found == [1704139445, 1704164645, None]


def test_exports_leave_other_files_alone(spark, data_root, tmp_path):
    kept = tmp_path / "flood_risk_2024-01-01_2024-01-08.geojson"
    kept.write_text("made up")
    folder = f"{data_root}/sf0.001"
    runs = [history.export_history_geojson_per_run(spark, folder, str(tmp_path)).count() for _ in range(2)]
    rejected = [reports.quarantine_rejected_readings(spark, folder, str(tmp_path)).count() for _ in range(2)]
    assert kept.read_text() == "made up" and runs[0] == runs[1] and rejected[0] == rejected[1] > 0
    files = [path for path in tmp_path.glob("export-*/run=*/*") if path.name.startswith("part-")]
    assert len(files) == 2 * runs[0]


def test_merging_returns_one_copy_of_repeated_rows(spark, data_root):
    folder, target = f"{data_root}/sf0.001", run_folder(spark, "repeated")
    rows = spark.read.parquet(f"{folder}/snapshot_history.parquet").select(*SNAPSHOT_COLUMNS)
    rows.unionByName(rows).write.parquet(target)
    merged = history.merge_geojson_into_history(spark, folder, target)
    assert merged.count() == merged.distinct().count() and rows.exceptAll(merged).distinct().join(merged, "province", "left_anti").isEmpty()
