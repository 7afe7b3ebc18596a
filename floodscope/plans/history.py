"""History and GeoJSON jobs over a data folder.

"Now" for the history views defaults to the newest detection time in the
history table, so the views show the state as of the latest run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.operators import events as ev
from floodscope.operators import history as hist
from floodscope.operators.clean import MissingColumnsError, missing_columns
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.schema import CURRENT_RISK_REQUIRED, DEFAULT_LOOKBACK_DAYS, SNAPSHOT_COLUMNS
from floodscope.session import run_folder
from floodscope.sources import geojson as gj
from floodscope.sources.tables import path_exists, read_table

logger = logging.getLogger(__name__)


def _as_of(spark, data_dir, as_of):
    return inputs.resolve_as_of(as_of, inputs.history_as_of(spark, data_dir))


def history_within_lookback(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """History rows detected within the lookback before as_of (no upper bound)."""
    return hist.within_lookback(inputs.history(spark, data_dir), _as_of(spark, data_dir, as_of), lookback_days)


def latest_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's most recently detected snapshot row."""
    return hist.latest_per_province(inputs.history(spark, data_dir))


def rank_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current province states ranked by risk, then flood rate."""
    return hist.rank_provinces(hist.latest_per_province(inputs.history(spark, data_dir)))


@dataclass
class CurrentRisk:
    ranking: DataFrame
    kpis: DataFrame
    markers: DataFrame
    center: DataFrame


def current_risk_view(
    history: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS, keep: Callable[[DataFrame, str], DataFrame] | None = None
) -> CurrentRisk:
    """Validate, take each province's latest row within the lookback, rank,
    and derive the headline figures and the map layer.

    With ``keep``, which stores a table under a name and returns it as read back,
    the history is read once for all of them."""
    missing = missing_columns(history, CURRENT_RISK_REQUIRED)
    if missing:
        raise MissingColumnsError(missing, "snapshot history")
    keep = keep or (lambda df, name: df)
    latest = keep(hist.latest_per_province(hist.within_lookback(history, as_of, lookback_days)), "latest")
    markers = hist.province_markers(latest)
    return CurrentRisk(
        ranking=hist.rank_provinces(latest),
        kpis=hist.current_kpis(latest),
        markers=markers,
        center=ev.map_center(markers),
    )


def _current(spark, data_dir, as_of, lookback_days, keep=None):
    return current_risk_view(inputs.history(spark, data_dir), _as_of(spark, data_dir, as_of), lookback_days, keep)


def current_risk(
    spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS, output_dir: str | None = None
) -> DataFrame:
    """Store all tables of the current state in ``output_dir`` (default: a new run
    folder), each under its name in ``CurrentRisk``, and return the ranking."""
    folder = output_dir or run_folder(spark, "current_risk")
    view = _current(spark, data_dir, as_of, lookback_days, inputs.keep_in(spark, folder))
    return inputs.store_view(spark, view, folder)


def current_risk_kpis(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Provinces monitored, their average risk and how many are high risk."""
    return _current(spark, data_dir, as_of, lookback_days).kpis


def province_markers(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Map markers for the current state of each province with a position."""
    return _current(spark, data_dir, as_of, lookback_days).markers


def map_center(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Mean position of the current-state markers."""
    return _current(spark, data_dir, as_of, lookback_days).center


def history_dedup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct history rows with how many copies each had."""
    return hist.dedup_runs(inputs.history(spark, data_dir))


def history_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per published run: size, score range, window, duplication."""
    return hist.run_catalog(inputs.history(spark, data_dir))


def risk_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's risk score beside the province's previous one."""
    return hist.score_changes(inputs.history(spark, data_dir))


def high_risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where a province first reached high risk after being below or unknown."""
    return hist.high_risk_transitions(hist.score_changes(inputs.history(spark, data_dir)))


def province_risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day, the state a current-risk view showed at the end of the day."""
    return hist.risk_timeline(inputs.history(spark, data_dir))


# ---------------------------------------------------------------- GeoJSON


def _files(spark, data_dir):
    return read_table(spark, data_dir, "geojson_files")


def scan_geojson_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of every accepted GeoJSON file, with its path."""
    return gj.scan_snapshots(_files(spark, data_dir))


def geojson_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that give no snapshot rows, with the reason."""
    return gj.rejected_files(_files(spark, data_dir))


def newest_geojson_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of the most recently modified snapshot file.  Without a usable
    one there are no rows, and a warning in the log says why."""
    files = _files(spark, data_dir)
    if problem := gj.newest_snapshot_problem(files):
        logger.warning("No snapshot read: %s", problem)
    return gj.newest_snapshot(files)


def geojson_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: parse, coordinate system, counts of problems, name pattern."""
    return gj.validate_files(_files(spark, data_dir))


def merge_geojson_into_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge file-only snapshots into the history table and return it, one copy of each row.

    A ``target`` that exists is the history: it gains the rows that it lacks
    and loses none, so rows appended between two merges stay.  A new one
    starts from the folder's history table."""
    path = target or f"{run_folder(spark, 'history_merged')}"
    files = gj.scan_snapshots(_files(spark, data_dir))
    if path_exists(spark, path):
        present = spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)
        lacking = hist.merge_into_history(present.limit(0), files).exceptAll(present.distinct())
        lacking.write.mode("append").parquet(path)
    else:
        hist.merge_into_history(inputs.history(spark, data_dir), files).write.parquet(path)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS).distinct()


def export_history_geojson_per_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One FeatureCollection file per run of the deduplicated history."""
    runs = hist.dedup_runs(inputs.history(spark, data_dir)).drop("copies")
    return gj.write_run_files(runs, output_dir or run_folder(spark, "geojson_runs"))


# ----------------------------------------------------------- source choice


def load_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    history_table: DataFrame | None = None,
    files: DataFrame | None = None,
    **snapshot_params,
) -> DataFrame:
    """Snapshot rows from the first source that works, tagged: the history
    table (even when empty), else the newest GeoJSON file, else a fresh
    snapshot computed from the feed.

    Each candidate is forced (persisted and counted) inside its own guard,
    so a failure surfaces where it can still fall through.
    """
    from floodscope.plans.snapshots import DEFAULT_DATASET, risk_snapshot

    try:
        hist_df = history_table if history_table is not None else inputs.history(spark, data_dir)
        as_of_col = inputs.resolve_as_of(as_of, hist_df.select(F.max("detected_at")).scalar())
        rows = hist.within_lookback(hist_df, as_of_col, lookback_days).select(*SNAPSHOT_COLUMNS).persist()
        rows.count()
        return rows.withColumn("source", F.lit("database"))
    except Exception:
        pass
    try:
        file_df = files if files is not None else _files(spark, data_dir)
        newest = gj.newest_snapshot_file(file_df).persist()
        picked = newest.select("path").first()
        if picked is not None:
            rows = gj.scan_snapshots(newest).persist()
            if rows.count() > 0 or gj.parse_files(newest).select("accepted").first()[0]:
                return rows.select(*SNAPSHOT_COLUMNS).withColumn("source", F.lit(f"geojson:{picked[0]}"))
    except Exception:
        pass
    snapshot = risk_snapshot(spark, data_dir, **snapshot_params)
    name = snapshot_params.get("source_dataset", DEFAULT_DATASET)
    return snapshot.withColumn("source", F.lit(f"csv:{name}"))


# ------------------------------------------------------- reference SQL (DuckDB)
# "Now" is the newest detection in the history; the lookback is 90 days.

_LATEST_ORDER = """detected_at DESC NULLS LAST, event_end DESC NULLS LAST, risk_score DESC NULLS LAST,
  sample_count DESC NULLS LAST, flood_events DESC NULLS LAST, flood_rate DESC NULLS LAST,
  rainfall_mm_mean DESC NULLS LAST, water_level_m_mean DESC NULLS LAST, temperature_c_mean DESC NULLS LAST,
  humidity_percent_mean DESC NULLS LAST, event_start DESC NULLS LAST, source_dataset DESC NULLS LAST,
  geometry.lon DESC NULLS LAST, geometry.lat DESC NULLS LAST"""
_COLS = ", ".join(SNAPSHOT_COLUMNS)
_WITHIN = """within AS (SELECT * FROM snapshot_history
  WHERE detected_at >= (SELECT max(detected_at) FROM snapshot_history) - INTERVAL 2160 HOUR)"""


def _latest(rel: str) -> str:
    return f"""latest AS (SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY {_LATEST_ORDER}) AS _rn FROM {rel}) WHERE _rn = 1)"""


_RANK = """SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, flood_rate DESC NULLS LAST, province) AS INTEGER) AS rank,
  province, risk_score, flood_rate, flood_events, sample_count, rainfall_mm_mean, water_level_m_mean, event_start, event_end, detected_at
FROM latest"""
_PRGB = _sql.rgb("risk_score")

HISTORY_WITHIN_LOOKBACK_SQL = f"WITH {_WITHIN} SELECT {_COLS} FROM within"
LATEST_PER_PROVINCE_SQL = f"WITH {_latest('snapshot_history')} SELECT * FROM latest"
RANK_PROVINCES_SQL = f"WITH {_latest('snapshot_history')} {_RANK}"
CURRENT_RISK_SQL = f"WITH {_WITHIN}, {_latest('within')} {_RANK}"
CURRENT_RISK_KPIS_SQL = f"""WITH {_WITHIN}, {_latest('within')}
SELECT count(*) AS provinces, avg(risk_score) AS average_risk, count(*) FILTER (WHERE risk_score >= 0.7) AS high_risk FROM latest"""
_MARKERS = f"""markers AS (
  SELECT province, risk_score, flood_rate, geometry.lon AS lon, geometry.lat AS lat, round_even(risk_score * 100.0, 1) AS risk_pct,
    CAST(round_even(4500.0 + 18000.0 * risk_score, 0) AS INTEGER) AS radius_m,
    CAST(round_even(160.0 + 90.0 * risk_score, 0) AS INTEGER) AS alpha,
    CAST(round_even(110.0 + 120.0 * risk_score, 0) AS INTEGER) AS border,
    {_sql.risk_label('risk_score')} AS risk_label, {_PRGB['r']} AS r, {_PRGB['g']} AS g, {_PRGB['b']} AS b
  FROM latest WHERE geometry IS NOT NULL AND geometry.lon IS NOT NULL AND geometry.lat IS NOT NULL)"""
PROVINCE_MARKERS_SQL = f"WITH {_WITHIN}, {_latest('within')}, {_MARKERS} SELECT * FROM markers"
MAP_CENTER_SQL = f"WITH {_WITHIN}, {_latest('within')}, {_MARKERS} SELECT avg(lat) AS lat, avg(lon) AS lon FROM markers"
HISTORY_DEDUP_RUNS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM snapshot_history GROUP BY ALL"
HISTORY_RUN_CATALOG_SQL = f"""WITH d AS (SELECT {_COLS}, count(*) AS copies FROM snapshot_history GROUP BY ALL)
SELECT detected_at, source_dataset, sum(copies)::BIGINT AS rows, count(DISTINCT province) AS provinces,
  sum(risk_score * copies) / sum(CASE WHEN risk_score IS NOT NULL THEN copies END) AS mean_risk, max(risk_score) AS max_risk,
  min(event_start) AS window_start, max(event_end) AS window_end, sum(copies) > count(*) AS duplicated
FROM d GROUP BY detected_at, source_dataset"""
_CHANGES = f"""d AS (SELECT DISTINCT {_COLS} FROM snapshot_history),
changes AS (
  SELECT province, detected_at, source_dataset, event_start, event_end, risk_score,
    lag(risk_score) OVER (PARTITION BY province ORDER BY {_LATEST_ORDER.replace('DESC NULLS LAST', 'ASC NULLS FIRST')}) AS previous_score
  FROM d)"""
RISK_SCORE_CHANGES_SQL = f"WITH {_CHANGES} SELECT *, risk_score - previous_score AS change FROM changes"
HIGH_RISK_TRANSITIONS_SQL = f"""WITH {_CHANGES}
SELECT province, detected_at, source_dataset, event_start, event_end, risk_score, previous_score FROM changes
WHERE risk_score >= 0.7 AND (previous_score IS NULL OR previous_score < 0.7)"""
PROVINCE_RISK_TIMELINE_SQL = f"""WITH h AS (SELECT *, CAST(timezone('UTC', detected_at) AS DATE) AS dday FROM snapshot_history),
days AS (
  SELECT province, CAST(unnest(generate_series(min(dday), (SELECT max(dday) FROM h), INTERVAL 1 DAY)) AS DATE) AS day
  FROM h GROUP BY province),
cand AS (
  SELECT d.province, d.day, h.*, row_number() OVER (PARTITION BY d.province, d.day ORDER BY {_LATEST_ORDER.replace('detected_at', 'h.detected_at')}) AS _rn
  FROM days d JOIN h ON h.province = d.province AND h.dday <= d.day)
SELECT province, day, risk_score, flood_rate, detected_at, source_dataset FROM cand WHERE _rn = 1"""
STREAM_CURRENT_RISK_SQL = LATEST_PER_PROVINCE_SQL

_CRS_NAMES = ", ".join(f"'{n}'" for n in gj.WGS84_NAMES)
_PARSED = f"""valid AS (
  SELECT path, modified_at, CASE WHEN json_valid(content) THEN content END AS content FROM geojson_files),
parsed AS (
  SELECT path, modified_at, content,
    coalesce(json_extract_string(content, '$.type') = 'FeatureCollection'
      AND json_type(content, '$.features') = 'ARRAY', false) AS parses
  FROM valid),
checked AS (
  SELECT *, CASE WHEN parses THEN json_extract(content, '$.crs') IS NULL
      OR coalesce(json_extract_string(content, '$.crs.properties.name') IN ({_CRS_NAMES}), false) END AS crs_ok
  FROM parsed),
feats AS (
  SELECT path, unnest(json_extract(CASE WHEN parses AND crs_ok THEN content END, '$.features[*]')) AS f
  FROM checked WHERE parses AND crs_ok)"""


def _prop(name: str) -> str:
    return f"json_extract_string(f, '$.properties.{name}')"


_DATE_OK = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_INSTANT_OK = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*'"
_FEATURE_ROWS = f"""SELECT path, {_prop('province')} AS province,
  TRY_CAST({_prop('sample_count')} AS BIGINT) AS sample_count, TRY_CAST({_prop('flood_events')} AS BIGINT) AS flood_events,
  TRY_CAST({_prop('flood_rate')} AS DOUBLE) AS flood_rate, TRY_CAST({_prop('rainfall_mm_mean')} AS DOUBLE) AS rainfall_mm_mean,
  TRY_CAST({_prop('water_level_m_mean')} AS DOUBLE) AS water_level_m_mean,
  TRY_CAST({_prop('temperature_c_mean')} AS DOUBLE) AS temperature_c_mean,
  TRY_CAST({_prop('humidity_percent_mean')} AS DOUBLE) AS humidity_percent_mean,
  TRY_CAST({_prop('risk_score')} AS DOUBLE) AS risk_score,
  CASE WHEN regexp_full_match({_prop('event_start')}, {_DATE_OK}) THEN TRY_CAST({_prop('event_start')} AS DATE) END AS event_start,
  CASE WHEN regexp_full_match({_prop('event_end')}, {_DATE_OK}) THEN TRY_CAST({_prop('event_end')} AS DATE) END AS event_end,
  CASE WHEN regexp_full_match({_prop('detected_at')}, {_INSTANT_OK}) THEN TRY_CAST({_prop('detected_at')} AS TIMESTAMPTZ) END AS detected_at,
  {_prop('source_dataset')} AS source_dataset,
  CASE WHEN json_extract(f, '$.geometry.coordinates') IS NOT NULL AND json_type(f, '$.geometry.coordinates') = 'ARRAY'
    THEN struct_pack(lon := TRY_CAST(json_extract_string(f, '$.geometry.coordinates[0]') AS DOUBLE),
                     lat := TRY_CAST(json_extract_string(f, '$.geometry.coordinates[1]') AS DOUBLE)) END AS geometry
FROM feats"""

SCAN_GEOJSON_SNAPSHOTS_SQL = f"WITH {_PARSED} {_FEATURE_ROWS}"
NEWEST_GEOJSON_SNAPSHOT_SQL = f"""WITH {_PARSED.replace("FROM geojson_files),", '''FROM (SELECT * FROM geojson_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'flood_risk_.*[.]geojson')
    ORDER BY modified_at DESC, path ASC LIMIT 1)),''', 1)} {_FEATURE_ROWS}"""
GEOJSON_FILE_VALIDATION_SQL = f"""WITH {_PARSED.split(',' + chr(10) + 'feats AS')[0]},
per_feature AS (
  SELECT path, unnest(json_extract(CASE WHEN parses THEN content END, '$.features[*]')) AS f FROM checked WHERE parses),
counts AS (
  SELECT path,
    count(*) FILTER (WHERE {_prop('event_start')} IS NULL OR {_prop('event_end')} IS NULL) AS missing_window,
    count(*) FILTER (WHERE ({_prop('event_start')} IS NOT NULL AND (NOT regexp_full_match({_prop('event_start')}, {_DATE_OK}) OR TRY_CAST({_prop('event_start')} AS DATE) IS NULL))
      OR ({_prop('event_end')} IS NOT NULL AND (NOT regexp_full_match({_prop('event_end')}, {_DATE_OK}) OR TRY_CAST({_prop('event_end')} AS DATE) IS NULL))
      OR ({_prop('detected_at')} IS NOT NULL AND (NOT regexp_full_match({_prop('detected_at')}, {_INSTANT_OK}) OR TRY_CAST({_prop('detected_at')} AS TIMESTAMPTZ) IS NULL))) AS bad_dates,
    count(*) FILTER (WHERE json_extract(f, '$.geometry') IS NULL OR json_type(f, '$.geometry') = 'NULL'
      OR json_extract(f, '$.geometry.coordinates') IS NULL OR json_type(f, '$.geometry.coordinates') = 'NULL') AS null_geometry
  FROM per_feature GROUP BY path)
SELECT c.path, c.parses, c.crs_ok, c.parses AND coalesce(c.crs_ok, false) AS accepted,
  CASE WHEN c.parses THEN json_array_length(c.content, '$.features') END AS feature_count,
  CASE WHEN c.parses THEN coalesce(n.missing_window, 0) END AS missing_window,
  CASE WHEN c.parses THEN coalesce(n.bad_dates, 0) END AS bad_dates,
  CASE WHEN c.parses THEN coalesce(n.null_geometry, 0) END AS null_geometry,
  regexp_full_match(regexp_extract(c.path, '[^/]*$'), 'flood_risk_.*[.]geojson') AS matches_name
FROM checked c LEFT JOIN counts n USING (path)"""
MERGE_GEOJSON_INTO_HISTORY_SQL = f"""WITH {_PARSED}, rows AS ({_FEATURE_ROWS})
SELECT DISTINCT * FROM (
  SELECT {_COLS} FROM snapshot_history
  UNION ALL
  SELECT {_COLS} FROM rows WHERE province IS NOT NULL AND event_start IS NOT NULL AND event_end IS NOT NULL
    AND detected_at IS NOT NULL AND source_dataset IS NOT NULL)"""
LOAD_SNAPSHOTS_SQL = f"WITH {_WITHIN} SELECT {_COLS}, 'database' AS source FROM within"
EXPORT_HISTORY_GEOJSON_PER_RUN_SQL = f"""WITH d AS (SELECT DISTINCT {_COLS} FROM snapshot_history)
SELECT detected_at, source_dataset, count(*) AS feature_count,
  count(*) FILTER (WHERE geometry IS NULL OR geometry.lon IS NULL OR geometry.lat IS NULL) AS features_without_geometry
FROM d GROUP BY detected_at, source_dataset"""
