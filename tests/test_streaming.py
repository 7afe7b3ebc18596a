import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from floodscope.operators.clean import EVENT, clean_observations
from floodscope.streaming import feed as streams
from tests.conftest import RAW_SCHEMA


def _feed_file(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rows(start, n, day):
    # Made-up readings; every seventh has junk rainfall.
    out = []
    for i in range(start, start + n):
        rain = "abc" if i % 7 == 0 else str(i % 13)
        out.append((i, f"2024-01-{day:02d} {i % 24:02d}:00:00", "Nan", rain, str(1 + i % 5), "25", "60", str(i % 2),
                    f"feed_{day}.csv", dt.datetime(2024, 1, day, 23), None))
    return out


def test_clean_stream_resumes_without_loss_or_duplicates(spark, tmp_path):
    src = str(tmp_path / "feed")
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    paths = streams.StreamPaths(str(tmp_path / "sink"))
    _feed_file(spark, src, _rows(0, 40, 1))
    streams.run_clean_stream(streams.feed_stream(spark, src, schema, "*.parquet"), paths)
    _feed_file(spark, src, _rows(40, 40, 2))
    # A restart with the same checkpoint picks up only the new file.
    streams.run_clean_stream(streams.feed_stream(spark, src, schema, "*.parquet"), paths)
    clean = streams.read_batches(spark, paths.output("clean"))
    quarantine = streams.read_batches(spark, paths.output("quarantine"))
    everything = spark.read.parquet(src)
    expected = clean_observations(everything, EVENT)
    assert clean.count() == expected.count()
    assert sorted(r["obs_id"] for r in clean.collect()) == sorted(r["obs_id"] for r in expected.collect())
    assert clean.count() + quarantine.count() == 80


def test_daily_partials_fold_to_batch_figures(spark):
    rows = _rows(0, 30, 1) + [(99, "2023-12-01 00:00:00", "Nan", "1", "1", "1", "1", "1", "late.csv", dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    one = streams.fold_daily_partials(streams.daily_partials(df))
    split = streams.fold_daily_partials(
        streams.daily_partials(df.where(F.col("obs_id") < 15)).unionByName(streams.daily_partials(df.where(F.col("obs_id") >= 15)))
    )
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, split.collect()))
    late = one.where(F.col("day") == dt.date(2023, 12, 1)).first()
    assert late["late_rows"] == 1 and late["readings"] == 0


def test_scored_stream_rescores_when_bounds_move(spark, tmp_path):
    from floodscope.operators import events as ev
    from floodscope.sources.tables import table_path

    data = tmp_path / "data"
    cen = spark.createDataFrame([("Nan", 100.0, 18.0)], "province string, lon double, lat double")
    cen.write.parquet(table_path(str(data), "centroids"))
    root = str(tmp_path / "stream")
    first = _rows(0, 30, 1)
    # Made-up second delivery with a new extreme rainfall, which moves every score.
    second = [(1000, "2024-01-02 05:00:00", "Nan", "999", "3", "25", "60", "0", "feed_2.csv", dt.datetime(2024, 1, 2, 23), None)]
    spark.createDataFrame(first, RAW_SCHEMA).coalesce(1).write.parquet(f"{data}/observations.parquet")
    before = {r["obs_id"]: r["event_risk_score"] for r in streams.stream_scored_events(spark, str(data), root=root).collect()}
    stored = {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{root}/*/batch_id=*/*.parquet")}
    spark.createDataFrame(second, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/observations.parquet")
    # The appended part file is a new arrival for the restarted stream.
    out = streams.stream_scored_events(spark, str(data), root=root)
    after = {r["obs_id"]: r["event_risk_score"] for r in out.collect()}
    obs = spark.read.parquet(f"{data}/observations.parquet")
    expected = ev.score_events(ev.mapped_events(clean_observations(obs, EVENT), cen))
    want = {r["obs_id"]: r["event_risk_score"] for r in expected.collect()}
    assert set(after) == set(want)
    assert all(abs((after[k] or 0) - (want[k] or 0)) < 1e-12 for k in want)
    changed = [k for k in before if before[k] is not None and abs(before[k] - after[k]) > 1e-9]
    assert changed
    # Every score was revised, and no stored file was written again.
    assert stored and all(os.stat(file).st_mtime_ns == written for file, written in stored.items())
