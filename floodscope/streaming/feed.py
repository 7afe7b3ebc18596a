"""Structured Streaming versions of the feed jobs.

Each stream reads newly arrived Parquet files of the feed, processes every
micro-batch with the same DataFrame operators as the batch jobs and writes
its outputs in ``foreachBatch`` to folders named by the batch id.  A replayed
batch (after a crash between writing and committing the offset) overwrites
its own folder, so the outputs hold each input line exactly once; restarts
resume from the checkpoint.  Aggregated outputs store decomposable
per-batch partials (counts, sums, minima) that the reader folds together,
so arrival order never changes the result and no state grows per reading.

The current-risk stream instead keeps Spark's own streaming state: one
latest row per province, updated as history rows arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.operators import events as ev
from floodscope.operators import history as hist
from floodscope.operators.clean import EVENT, SNAPSHOT, clean_observations, quarantine_rejected, require_columns
from floodscope.plans import sqlparts as _sql
from floodscope.schema import DEFAULT_SEED, SNAPSHOT_COLUMNS
from floodscope.session import run_folder
from floodscope.sources.tables import path_exists, read_table, table_path


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def feed_stream(
    spark: SparkSession, folder: str, schema, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files arriving in ``folder`` (optionally only names
    matching ``file_pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All committed batch folders of an output, without the batch id."""
    if not path_exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


def _run(stream: DataFrame, handler, paths: StreamPaths, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------- cleaning


def run_clean_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Clean each batch (event profile): good rows to ``clean``, rejected
    lines with a reason to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(clean_observations(batch, EVENT), paths.output("clean"), batch_id)
        _write_batch(quarantine_rejected(batch, EVENT), paths.output("quarantine"), batch_id)
        batch.unpersist()

    return _run(stream, handle, paths, available_now)


def _source(spark: SparkSession, data_dir: str, name: str):
    """Path, schema and stream of a table arriving in the data folder: new
    part files of a table folder, or the table's file in the data folder."""
    from floodscope.sources.tables import hadoop_fs

    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    fs, p = hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, schema, feed_stream(spark, path, schema, "*.parquet")
    return path, schema, feed_stream(spark, data_dir, schema, f"{name}.parquet")


def stream_clean_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the cleaning stream over the feed until it is caught up and
    return the clean table."""
    path, schema, stream = _source(spark, data_dir, "observations")
    require_columns(spark.read.parquet(path))
    paths = StreamPaths(root or run_folder(spark, "stream_clean"))
    run_clean_stream(stream, paths)
    return read_batches(spark, paths.output("clean"), clean_observations(spark.read.parquet(path), EVENT).schema)


# ------------------------------------------------------ daily statistics

LATE_AFTER_DAYS = 3


def daily_partials(batch: DataFrame) -> DataFrame:
    """Per province and day partial figures of one batch: on-time rows (the
    day closes three days after it ends, by arrival date) and late rows."""
    clean = clean_observations(batch, SNAPSHOT)
    on_time = F.col("date") >= F.date_sub(F.to_date("ingested_at"), LATE_AFTER_DAYS)
    return clean.groupBy("province", F.col("date").alias("day")).agg(
        F.count_if(on_time).alias("readings"),
        F.sum(F.when(on_time, F.col("is_flood"))).alias("flood_events"),
        F.sum(F.when(on_time, F.col("rainfall_mm"))).alias("rain_sum"),
        F.sum(F.when(on_time, F.col("water_level_m"))).alias("water_sum"),
        F.count_if(~on_time).alias("late_rows"),
    )


def fold_daily_partials(parts: DataFrame) -> DataFrame:
    """Fold per-batch daily partials into per-province daily figures."""
    agg = parts.groupBy("province", "day").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.coalesce(F.sum("flood_events"), F.lit(0)).cast("long").alias("flood_events"),
        F.sum("rain_sum").alias("rain_sum"),
        F.sum("water_sum").alias("water_sum"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )
    has = F.col("readings") > 0
    return agg.select(
        "province",
        "day",
        "readings",
        "flood_events",
        F.when(has, F.col("rain_sum") / F.col("readings")).alias("rainfall_mm_mean"),
        F.when(has, F.col("water_sum") / F.col("readings")).alias("water_level_m_mean"),
        "late_rows",
    )


def stream_province_daily_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-province daily figures kept up to date as readings arrive; late rows counted apart."""
    path, schema, stream = _source(spark, data_dir, "observations")
    paths = StreamPaths(root or run_folder(spark, "stream_daily"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(daily_partials(batch), paths.output("partials"), batch_id)

    _run(stream, handle, paths)
    empty = daily_partials(spark.createDataFrame([], schema)).schema
    return fold_daily_partials(read_batches(spark, paths.output("partials"), empty))


# ------------------------------------------------------------ flood alerts


def alert_partials(batch: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per-batch flood alert partials: first flood reading, count and first arrival per province and day."""
    floods = ev.mapped_events(clean_observations(batch, EVENT), centroids).where(F.col("is_flood") == 1)
    return floods.groupBy("province", F.to_date("date").alias("event_date")).agg(
        F.min(F.struct("date", "obs_id")).alias("first"),
        F.count(F.lit(1)).alias("flood_readings"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def fold_alerts(parts: DataFrame) -> DataFrame:
    """Fold per-batch alert partials into one alert per province and day."""
    agg = parts.groupBy("province", "event_date").agg(
        F.min("first").alias("first"),
        F.sum("flood_readings").cast("long").alias("flood_readings"),
        F.min("first_ingested_at").alias("first_ingested_at"),
    )
    return agg.select(
        "province",
        "event_date",
        F.col("first.date").alias("first_reading_at"),
        F.col("first.obs_id").alias("obs_id"),
        "flood_readings",
        "first_ingested_at",
    )


def stream_flood_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One alert per mapped province and day with a flood reading.  Each
    batch also logs the alerts it raised for the first time."""
    path, schema, stream = _source(spark, data_dir, "observations")
    centroids = read_table(spark, data_dir, "centroids")
    paths = StreamPaths(root or run_folder(spark, "stream_alerts"))
    empty = alert_partials(spark.createDataFrame([], schema), centroids).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = alert_partials(batch, centroids).persist()
        seen = (
            spark.read.parquet(paths.output("partials")).where(F.col("batch_id") < batch_id).select("province", "event_date")
            if path_exists(spark, paths.output("partials"))
            else None
        )
        new = parts if seen is None else parts.join(seen, ["province", "event_date"], "left_anti")
        _write_batch(fold_alerts(new), paths.output("raised"), batch_id)
        _write_batch(parts, paths.output("partials"), batch_id)
        parts.unpersist()

    _run(stream, handle, paths)
    return fold_alerts(read_batches(spark, paths.output("partials"), empty))


# ------------------------------------------------------------ scored events


def stream_scored_events(spark: SparkSession, data_dir: str, root: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep event scores over everything received.

    Each batch adds its parsed readings and their extremes.  Scores are computed on
    read from the extremes of all batches, so one that moves them revises every
    score and rewrites nothing."""
    path, schema, stream = _source(spark, data_dir, "observations")
    centroids = read_table(spark, data_dir, "centroids")
    paths = StreamPaths(root or run_folder(spark, "stream_scored"))
    mapped_out, bounds_out = paths.output("mapped"), paths.output("bounds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(ev.mapped_events(clean_observations(batch, EVENT), centroids), mapped_out, batch_id)
        _write_batch(ev.wide_bounds(spark.read.parquet(f"{mapped_out}/batch_id={batch_id}")), bounds_out, batch_id)

    _run(stream, handle, paths)
    every = read_batches(spark, bounds_out)
    extremes = every.agg(*((F.min if c.endswith("_min") else F.max)(c).alias(c) for c in every.columns)).first()
    return ev.score_events(read_batches(spark, mapped_out), seed, extremes).select(*ev.SCORED_COLUMNS)


# ------------------------------------------------------------ current risk


def stream_current_risk(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest row per province maintained by a stateful streaming aggregate
    over appended history rows (complete mode: the state is one row per
    province)."""
    path, schema, stream = _source(spark, data_dir, "snapshot_history")
    paths = StreamPaths(root or run_folder(spark, "stream_current"))
    latest = stream.groupBy("province").agg(hist.latest_struct())
    out = paths.output("current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    query = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, out):
        return spark.createDataFrame([], hist.latest_per_province(spark.read.parquet(path)).schema)
    versions = spark.read.parquet(out)
    newest = versions.select(F.max("batch_id")).scalar()
    current = versions.where(F.col("batch_id") == newest)
    return current.select(F.col("province"), *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "province"])


# ------------------------------------------------------- reference SQL (DuckDB)
# What the streams hold once the whole feed has arrived.

STREAM_PROVINCE_DAILY_STATS_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
t AS (SELECT *, date >= CAST(ingested_at AS DATE) - {LATE_AFTER_DAYS} AS on_time FROM clean)
SELECT province, date AS day, count(*) FILTER (WHERE on_time) AS readings,
  coalesce(sum(is_flood) FILTER (WHERE on_time), 0)::BIGINT AS flood_events,
  avg(rainfall_mm) FILTER (WHERE on_time) AS rainfall_mm_mean, avg(water_level_m) FILTER (WHERE on_time) AS water_level_m_mean,
  count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM t GROUP BY province, date"""

STREAM_FLOOD_ALERTS_SQL = f"""WITH {_sql.CLEAN_EVENT},
f AS (SELECT *, CAST(date AS DATE) AS event_date FROM clean_event
      WHERE is_flood = 1 AND province IN (SELECT province FROM centroids)),
r AS (SELECT *, row_number() OVER (PARTITION BY province, event_date ORDER BY date, obs_id) AS rn,
        count(*) OVER (PARTITION BY province, event_date) AS n,
        min(ingested_at) OVER (PARTITION BY province, event_date) AS first_in FROM f)
SELECT province, event_date, date AS first_reading_at, obs_id, n AS flood_readings, first_in AS first_ingested_at
FROM r WHERE rn = 1"""
