"""Scheduled snapshot runs over a growing feed.

Between calls a state folder keeps what earlier calls found out: daily figures
of the lines read so far, the days on which lines arrived, the history of all
runs, and a ledger of finished calls.  A call reads only lines that arrived
after the last finished one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.timeutil import as_instant, fetch_instant, ntz_as_utc, utc_wallclock
from floodscope.operators import snapshot as snap
from floodscope.operators.clean import clean_observations, require_columns
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.plans.snapshots import DEFAULT_DATASET, _score_sql
from floodscope.session import run_folder
from floodscope.sources.history import HistoryTarget, append_history, ensure_history, read_history
from floodscope.sources.tables import path_exists

SCHEDULED_MIN_SAMPLES = 30
COLUMNS = (
    "detected_at", "province", "sample_count", "flood_events", "flood_rate", "rainfall_mm_mean", "water_level_m_mean",
    "temperature_c_mean", "humidity_percent_mean", "risk_score", "event_start", "event_end", "geometry",
)
LEDGER = "batch string, until timestamp"


def run_due(
    spark: SparkSession,
    observations: DataFrame,
    centroids: DataFrame,
    state: str,
    until: dt.datetime | str | Column,
    min_samples: int = SCHEDULED_MIN_SAMPLES,
    source_dataset: str = DEFAULT_DATASET,
) -> int:
    """Make all scheduled runs up to ``until`` that are still to be made; returns the
    number of rows appended to the history in ``state``.

    Only lines that arrived since the last finished call are read: the bound on
    ``ingested_at`` reaches the files' statistics, so files and row groups that have not
    grown are passed over.  Their daily figures join those kept from earlier calls.  A
    call counts once the ledger lists it.  After a stop, the next call starts from the
    same place; figures that the ledger does not list are left out, and runs that the
    history already holds are not appended again.
    """
    require_columns(observations)
    target, batch, until = HistoryTarget(path=f"{state}/history"), uuid.uuid4().hex, as_instant(until)
    ledger = spark.createDataFrame([], LEDGER)
    if path_exists(spark, f"{state}/ledger"):
        ledger = spark.read.schema(LEDGER).parquet(f"{state}/ledger")
    last = fetch_instant(ledger.agg(F.max("until").alias("until")), F.col("until"))

    new = observations.where(F.col("ingested_at") <= utc_wallclock(until))
    if last is not None:
        new = new.where(F.col("ingested_at") > utc_wallclock(last))
    lines = clean_observations(new).withColumn("slot", snap.next_run_time(ntz_as_utc("ingested_at")))
    parts = {"figures": snap.daily_stats(lines, ("slot", "province", "date")), "arrivals": new.select(F.to_date("ingested_at").alias("day")).distinct()}
    batches = ledger.select("batch").unionByName(spark.range(1).select(F.lit(batch).alias("batch")))
    for name, part in parts.items():
        part.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{state}/{name}")
        parts[name] = spark.read.parquet(f"{state}/{name}").join(batches, "batch", "left_semi")

    ensure_history(spark, target)
    runs = snap.scheduled_runs(parts["arrivals"]).where(F.col("run") <= until)
    if last is not None:
        runs = runs.where(F.col("run") > last)
    made = read_history(spark, target).select(F.col("detected_at").alias("run")).distinct()
    runs = runs.join(made, "run", "left_anti")
    appended = append_history(snap.scheduled_snapshots(runs, parts["figures"], centroids, min_samples, source_dataset), target)
    spark.range(1).select(F.lit(batch).alias("batch"), until.alias("until")).coalesce(1).write.mode("append").parquet(f"{state}/ledger")
    return appended


def incremental_snapshots(spark: SparkSession, data_dir: str, state: str | None = None, calls: int = 3) -> DataFrame:
    """The history of all scheduled runs over the folder's feed, made as it arrives.

    The feed's time is cut into ``calls`` spans, each worked off by a call of its own
    that reads only the lines of its span.  ``state`` is by default a new folder.
    """
    state = state or run_folder(spark, "schedule")
    feed = inputs.observations(spark, data_dir)
    first, last = feed.agg(F.min(F.to_date("ingested_at")), F.max(F.to_date("ingested_at"))).first()
    ensure_history(spark, HistoryTarget(path=f"{state}/history"))
    if last is not None:
        days = {first + (last - first) * n // calls for n in range(1, calls + 1)}
        for day in sorted(days):
            until = dt.datetime.combine(day, dt.time(6), dt.timezone.utc) + dt.timedelta(days=1)
            run_due(spark, feed, inputs.centroids(spark, data_dir), state, until)
    return read_history(spark, HistoryTarget(path=f"{state}/history")).select(*COLUMNS)


# ------------------------------------------------------- reference SQL (DuckDB)
# Each run over all lines that had arrived by its time, without anything kept between runs.

INCREMENTAL_SNAPSHOTS_SQL = f"""WITH scores AS (
  WITH {_sql.CLEAN_SNAPSHOT},
  runs AS (
    SELECT DISTINCT unnest([day + INTERVAL 18 HOUR, day + INTERVAL 30 HOUR]) AS run
    FROM (SELECT DISTINCT date_trunc('day', ingested_at)::TIMESTAMP AS day FROM observations)),
  spans AS (
    SELECT run, run::DATE - 7 AS lo, run::DATE AS hi, max(date) AS latest, count(*) FILTER (WHERE date BETWEEN run::DATE - 7 AND run::DATE) AS n_in
    FROM runs JOIN clean ON ingested_at <= run GROUP BY run),
  stats AS (
    SELECT run, province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events, avg(rainfall_mm) AS rainfall_mm_mean,
      avg(water_level_m) AS water_level_m_mean, avg(temperature_c) AS temperature_c_mean, avg(humidity_percent) AS humidity_percent_mean,
      min(date) AS event_start, max(date) AS event_end
    FROM spans JOIN clean ON ingested_at <= run AND date BETWEEN CASE WHEN n_in > 0 THEN lo ELSE latest - 6 END AND CASE WHEN n_in > 0 THEN hi ELSE latest END
    GROUP BY run, province),
  {_score_sql("stats", ["run"], "30", "timezone('UTC', n.run)", "NULL")})
SELECT {", ".join(COLUMNS)} FROM scores"""
