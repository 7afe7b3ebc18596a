"""Event drill-down jobs over a data folder.

Every job starts from the folder's scored readings, parsed and stored once per
session without a shuffle.  Defaults are the drill-down's opening view: the latest day, all
provinces, all hours, 15,000 plotted points, seed 42.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodscope.operators import events as ev
from floodscope.operators import requests as rq
from floodscope.operators.events import RANKING_COLUMNS
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.schema import DEFAULT_MAX_POINTS, DEFAULT_SEED
from floodscope.session import run_folder
from floodscope.sources.tables import read_table


def scored_events(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every cleaned, mapped reading with its event risk score and position."""
    return inputs.scored(spark, data_dir, seed)


def normalization_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min/max per measure over the population event scores use."""
    from floodscope.operators.clean import EVENT

    mapped = ev.mapped_events(inputs.clean(spark, data_dir, EVENT), inputs.centroids(spark, data_dir))
    return ev.normalization_bounds(mapped)


def has_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether readings carry a real time of day (decides the hour filter)."""
    return ev.has_time_of_day(inputs.scored(spark, data_dir))


def event_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, provinces and hours a drill-down offers, with first and last day."""
    return ev.event_facets(inputs.scored(spark, data_dir))


def select_events(spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = ()) -> DataFrame:
    """The scored readings of one selection (day, optional province, optional hours)."""
    return ev.select_events(inputs.scored(spark, data_dir), day, province, hours)


def _summary(spark, data_dir, day, province, hours):
    scored = inputs.scored(spark, data_dir)
    d = ev.selection_day(scored, day)
    selected = scored.where(ev.selection_filter(scored, d, province, hours))
    return ev.selection_summary(selected, d)


def selection_summary(spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = ()) -> DataFrame:
    """Per province of a selection: counts, means, mean event score, latest time, centroid."""
    return _summary(spark, data_dir, day, province, hours)


def selection_kpis(spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = ()) -> DataFrame:
    """Provinces shown, their average risk and how many are high risk."""
    return ev.kpis(_summary(spark, data_dir, day, province, hours))


def selection_counts(
    spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = (),
    max_points: int = DEFAULT_MAX_POINTS,
) -> DataFrame:
    """Readings on the day, in the selection and plotted after the point cap."""
    return ev.selection_counts(inputs.scored(spark, data_dir), day, province, hours, max_points)


def top_risk(spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = ()) -> DataFrame:
    """The five highest-risk provinces of a selection, with labels and colours."""
    return ev.top_risk(_summary(spark, data_dir, day, province, hours))


def sample_events(
    spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = (),
    max_points: int = DEFAULT_MAX_POINTS, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The capped, repeatable sample of a selection's readings."""
    selected = ev.select_events(inputs.scored(spark, data_dir), day, province, hours)
    return ev.sample_events(selected, max_points, seed)


def event_markers(spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = ()) -> DataFrame:
    """Markers for every reading of the selection."""
    return ev.event_markers(ev.select_events(inputs.scored(spark, data_dir), day, province, hours))


@dataclass
class Drilldown:
    """Everything one drill-down view shows; all frames share one selection."""

    ranking: DataFrame
    facets: DataFrame
    counts: DataFrame
    kpis: DataFrame
    top_risk: DataFrame
    markers: DataFrame
    center: DataFrame


def drilldown(
    scored: DataFrame, day=None, province: str | None = None, hours: Sequence[int] = (),
    max_points: int = DEFAULT_MAX_POINTS, seed: int = DEFAULT_SEED, keep: Callable[[DataFrame, str], DataFrame] | None = None,
) -> Drilldown:
    """The whole view: ranking, facets, counts, KPIs, labels and the capped
    marker layer with its centre.  Summaries use the full selection; only
    the markers use the sample.

    ``keep`` stores a table under a name and returns it as read back.  With it, the
    summary and the markers, from which most other tables derive, are computed once.
    """
    keep = keep or (lambda df, name: df)
    d = F.lit(scored.agg(F.max("event_date")).first()[0]).cast("date") if day is None else ev.selection_day(scored, day)
    selected = scored.where(ev.selection_filter(scored, d, province, hours))
    summary = keep(ev.selection_summary(selected, d), "summary")
    markers = keep(ev.event_markers(ev.sample_events(selected, max_points, seed)), "markers")
    return Drilldown(
        ranking=ev.rank_rows(summary),
        facets=ev.event_facets(scored),
        counts=ev.selection_counts(scored, d, province, hours, max_points),
        kpis=ev.kpis(summary),
        top_risk=ev.top_risk(summary),
        markers=markers,
        center=ev.map_center(markers),
    )


def event_drilldown(
    spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = (),
    max_points: int = DEFAULT_MAX_POINTS, seed: int = DEFAULT_SEED, output_dir: str | None = None,
) -> DataFrame:
    """Store all tables of the drill-down in ``output_dir`` (default: a new run
    folder), each under its name in ``Drilldown``, and return the ranking."""
    folder = output_dir or run_folder(spark, "drilldown")
    view = drilldown(inputs.scored(spark, data_dir, seed), day, province, hours, max_points, seed, inputs.keep_in(spark, folder))
    return inputs.store_view(spark, view, folder).select(*RANKING_COLUMNS)


SIDE_TABLE_SCHEMA = (
    "side_table string, position int, name string, value double, province string, risk_score double, risk_label string, "
    "flood_label string, rainfall_mm double, water_level_m double, event_time_label string, lon double, lat double, "
    "radius_m int, alpha int, border int, r int, g int, b int"
)


def side_tables(view: Drilldown) -> DataFrame:
    """All that a drill-down page shows beside its ranking, as one table.

    ``side_table`` names the kind of row: ``day``, ``province`` and ``hour`` are the
    filter choices in order, ``count`` and ``kpi`` the figures by name, ``label`` the
    labelled provinces by rank, ``marker`` the plotted readings and ``centre`` their
    mean position.  Columns that a kind doesn't have are null.
    """
    choices = [
        view.facets.select(F.lit(kind).alias("side_table"), F.posexplode(column).alias("position", "name")).withColumn("position", F.col("position") + 1)
        for kind, column in (("day", "days"), ("province", "provinces"), ("hour", "hours"))
    ]
    figures = [
        table.select(F.lit(kind).alias("side_table"), F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in table.columns))))
        for kind, table in (("count", view.counts), ("kpi", view.kpis))
    ]
    labels = view.top_risk.select(
        F.lit("label").alias("side_table"), F.col("rank").alias("position"), F.col("label").alias("name"), F.col("risk_score").alias("value"),
        "lon", "lat", "r", "g", "b",
    )
    markers = view.markers.select(F.lit("marker").alias("side_table"), "*")
    centre = view.center.select(F.lit("centre").alias("side_table"), "lon", "lat")
    kinds = {field.name: field.dataType for field in T.StructType.fromDDL(SIDE_TABLE_SCHEMA)}
    parts = [
        part.select(*(F.col(name).cast(kind).alias(name) if name in part.columns else F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()))
        for part in (*choices, *figures, labels, markers, centre)
    ]
    return reduce(DataFrame.unionByName, parts)


def event_drilldown_side_tables(
    spark: SparkSession, data_dir: str, day=None, province: str | None = None, hours: Sequence[int] = (),
    max_points: int = DEFAULT_MAX_POINTS, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Everything that a drill-down page shows beside its ranking, in one result."""
    keep = inputs.keep_in(spark, run_folder(spark, "side_tables"))
    return side_tables(drilldown(inputs.scored(spark, data_dir, seed), day, province, hours, max_points, seed, keep))


# ------------------------------------------------------------ precomputed


def daily_selection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-province, all-hour summary of every day, from the cube."""
    cube = ev.selection_cube(inputs.scored(spark, data_dir))
    out = ev.summary_from_cube(cube, ["event_date"])
    return out.withColumns({"event_start": F.col("event_date"), "event_end": F.col("event_date")}).select(*ev.SUMMARY_COLUMNS)


def daily_event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline figures for every day."""
    summaries = daily_selection_summaries(spark, data_dir)
    return ev.kpis(summaries.withColumnRenamed("event_start", "event_date"), ["event_date"])


def hourly_selection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province summaries for every day and hour."""
    cube = ev.selection_cube(inputs.scored(spark, data_dir))
    out = ev.summary_from_cube(cube, ["event_date", "event_hour"])
    return out.select(
        "event_date", F.col("event_hour").cast("int"), *[c for c in ev.SUMMARY_COLUMNS if c not in ("event_start", "event_end")]
    )


def event_markers_all(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Markers for every scored reading, written partitioned by event_date to
    ``output_dir``, which must not exist yet; returns the stored table."""
    scored = inputs.scored(spark, data_dir)
    markers = ev.event_markers(scored, extra=["obs_id", "event_date"])
    path = output_dir or run_folder(spark, "event_markers")
    inputs.write_parts(markers, path, "event_date")
    cols = ["obs_id", "event_date", *ev.MARKER_COLUMNS]
    return spark.read.parquet(path).select(*cols)


# ------------------------------------------------------------ request log


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "view_requests")


def request_selection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province summary every logged drill-down request would show."""
    return rq.request_summaries(_requests(spark, data_dir), inputs.scored(spark, data_dir))


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures every logged request would show."""
    requests = _requests(spark, data_dir)
    return rq.request_kpis(requests, rq.request_summaries(requests, inputs.scored(spark, data_dir)))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged request: readings on its day, selected and plotted."""
    return rq.request_counts(_requests(spark, data_dir), inputs.scored(spark, data_dir))


def request_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five labelled highest-risk provinces of every logged request."""
    return rq.request_top_risk(request_selection_summaries(spark, data_dir))


def request_event_samples(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The capped sample every logged request would plot, as markers."""
    keep = inputs.keep_in(spark, run_folder(spark, "request_samples"))
    return rq.request_sample_markers(_requests(spark, data_dir), inputs.scored(spark, data_dir, seed), seed, keep)


# ------------------------------------------------------- reference SQL (DuckDB)
# The opening view: the latest day, all provinces, all hours, 15,000 points.

SCORED_EVENTS_SQL = f"WITH {_sql.SCORED} SELECT * FROM scored"
NORMALIZATION_BOUNDS_SQL = f"""WITH {_sql.SCORED}
SELECT 'rainfall_mm' AS measure, r_lo AS min_value, r_hi AS max_value, r_hi IS NULL OR r_hi - r_lo < 1e-9 AS degenerate FROM bounds
UNION ALL SELECT 'water_level_m', w_lo, w_hi, w_hi IS NULL OR w_hi - w_lo < 1e-9 FROM bounds
UNION ALL SELECT 'humidity_percent', h_lo, h_hi, h_hi IS NULL OR h_hi - h_lo < 1e-9 FROM bounds
UNION ALL SELECT 'temperature_c', t_lo, t_hi, t_hi IS NULL OR t_hi - t_lo < 1e-9 FROM bounds"""
_HAS_TIME = """coalesce(min(hour(date)) <> max(hour(date)) OR min(minute(date)) <> max(minute(date))
  OR min(second(date)) <> max(second(date)), false)"""
HAS_TIME_OF_DAY_SQL = f"WITH {_sql.SCORED} SELECT {_HAS_TIME} AS has_time FROM scored"
EVENT_FACETS_SQL = f"""WITH {_sql.SCORED}
SELECT list_sort(list_distinct(list(event_date))) AS days, list_sort(list_distinct(list(province))) AS provinces,
  CASE WHEN {_HAS_TIME} THEN list_sort(list_distinct(list(event_hour))) ELSE CAST([] AS INTEGER[]) END AS hours,
  min(event_date) AS first_day, max(event_date) AS last_day
FROM scored"""
_SELECTED = f"""{_sql.SCORED},
selected AS (SELECT * FROM scored WHERE event_date = (SELECT max(event_date) FROM scored))"""
SELECT_EVENTS_SQL = f"WITH {_SELECTED} SELECT * FROM selected"
_SUMMARY = f"""{_SELECTED},
summary AS (
  SELECT province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events, avg(rainfall_mm) AS rainfall_mm_mean,
    avg(water_level_m) AS water_level_m_mean, avg(event_risk_score) AS risk_score, max(date) AS detected_at,
    max(lon_center) AS lon, max(lat_center) AS lat, sum(is_flood) / count(*) AS flood_rate,
    (SELECT max(event_date) FROM scored) AS event_start, (SELECT max(event_date) FROM scored) AS event_end
  FROM selected GROUP BY province)"""
SELECTION_SUMMARY_SQL = f"WITH {_SUMMARY} SELECT * FROM summary"
SELECTION_KPIS_SQL = f"""WITH {_SUMMARY}
SELECT count(*) AS provinces, avg(risk_score) AS average_risk, count(*) FILTER (WHERE risk_score >= 0.7) AS high_risk FROM summary"""
SELECTION_COUNTS_SQL = f"""WITH {_SELECTED}
SELECT (SELECT count(*) FROM selected) AS rows_on_day, (SELECT count(*) FROM selected) AS rows_selected,
  least((SELECT count(*) FROM selected), 15000) AS rows_shown"""
_RGB = _sql.rgb("risk_score")
TOP_RISK_SQL = f"""WITH {_SUMMARY},
r AS (SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, province ASC) AS rank FROM summary)
SELECT CAST(rank AS INTEGER) AS rank, province, risk_score, {_sql.risk_label('risk_score')} AS risk_label,
  CASE WHEN risk_score IS NOT NULL THEN province || ' (' || {_sql.risk_label('risk_score')} || ')' END AS label,
  lon, lat, {_RGB['r']} AS r, {_RGB['g']} AS g, {_RGB['b']} AS b
FROM r WHERE rank <= 5"""


def _markers(rel: str, extra: str = "") -> str:
    s = "event_risk_score"
    rgb = _sql.rgb(s)
    alpha = f"(70.0 + 110.0 * {s} + 45.0 * is_flood)"
    alpha = f"(CASE WHEN {alpha} < 70 THEN 70.0 WHEN {alpha} > 230 THEN 230.0 ELSE {alpha} END)"
    known = f"{s} IS NOT NULL"
    return f"""SELECT {extra}province, {s} AS risk_score, {_sql.risk_label(s)} AS risk_label,
  CASE WHEN is_flood = 1 THEN 'Flood event' ELSE 'No flood' END AS flood_label,
  round_even(rainfall_mm, 2) AS rainfall_mm, round_even(water_level_m, 2) AS water_level_m, event_time_label, lon, lat,
  CASE WHEN {known} THEN CAST(round_even(500.0 + 2200.0 * {s}, 0) AS INTEGER) END AS radius_m,
  CASE WHEN {known} THEN CAST(round_even({alpha}, 0) AS INTEGER) END AS alpha,
  CASE WHEN {known} THEN CAST(round_even(100.0 + 90.0 * {s}, 0) AS INTEGER) END AS border,
  {rgb['r']} AS r, {rgb['g']} AS g, {rgb['b']} AS b
FROM {rel}"""


EVENT_MARKERS_SQL = f"WITH {_SELECTED} {_markers('selected')}"
EVENT_MARKERS_ALL_SQL = f"WITH {_sql.SCORED} {_markers('scored', 'obs_id, event_date, ')}"
EVENT_DRILLDOWN_SQL = f"""WITH {_SUMMARY},
r AS (SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, flood_rate DESC NULLS LAST, province ASC) AS rank FROM summary)
SELECT CAST(rank AS INTEGER) AS rank, province, risk_score, flood_rate, flood_events, sample_count, rainfall_mm_mean,
  water_level_m_mean, event_start, event_end, detected_at FROM r"""
_BY_DAY = """SELECT province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events, avg(rainfall_mm) AS rainfall_mm_mean,
    avg(water_level_m) AS water_level_m_mean, avg(event_risk_score) AS risk_score, max(date) AS detected_at,
    max(lon_center) AS lon, max(lat_center) AS lat, sum(is_flood) / count(*) AS flood_rate, event_date AS event_start,
    event_date AS event_end
  FROM scored GROUP BY province, event_date"""
DAILY_SELECTION_SUMMARIES_SQL = f"WITH {_sql.SCORED} {_BY_DAY}"
DAILY_EVENT_KPIS_SQL = f"""WITH {_sql.SCORED}, d AS ({_BY_DAY})
SELECT event_start AS event_date, count(*) AS provinces, avg(risk_score) AS average_risk,
  count(*) FILTER (WHERE risk_score >= 0.7) AS high_risk FROM d GROUP BY event_start"""
HOURLY_SELECTION_SUMMARIES_SQL = f"""WITH {_sql.SCORED}
SELECT event_date, event_hour, province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events,
  avg(rainfall_mm) AS rainfall_mm_mean, avg(water_level_m) AS water_level_m_mean, avg(event_risk_score) AS risk_score,
  max(date) AS detected_at, max(lon_center) AS lon, max(lat_center) AS lat, sum(is_flood) / count(*) AS flood_rate
FROM scored GROUP BY event_date, event_hour, province"""
_REQ = f"""{_sql.SCORED},
ht AS (SELECT {_HAS_TIME} AS has_time FROM scored),
req AS (
  SELECT request_id, coalesce(day, (SELECT max(event_date) FROM scored)) AS sel_day, province AS sel_province,
    coalesce(hours, []) AS sel_hours, coalesce(max_points, 15000) AS cap,
    len(coalesce(hours, [])) = 0 OR NOT (SELECT has_time FROM ht) AS all_hours
  FROM view_requests),
pairs AS (
  SELECT r.request_id, r.sel_day, r.cap, s.* FROM req r JOIN scored s ON s.event_date = r.sel_day
    AND (r.sel_province IS NULL OR s.province = r.sel_province)
    AND (r.all_hours OR list_contains(r.sel_hours, s.event_hour)))"""
_REQ_SUMMARY = f"""{_REQ},
rsum AS (
  SELECT request_id, province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events, avg(rainfall_mm) AS rainfall_mm_mean,
    avg(water_level_m) AS water_level_m_mean, avg(event_risk_score) AS risk_score, max(date) AS detected_at,
    max(lon_center) AS lon, max(lat_center) AS lat, sum(is_flood) / count(*) AS flood_rate, sel_day AS event_start, sel_day AS event_end
  FROM pairs GROUP BY request_id, province, sel_day)"""
REQUEST_SELECTION_SUMMARIES_SQL = f"WITH {_REQ_SUMMARY} SELECT * FROM rsum"
REQUEST_KPIS_SQL = f"""WITH {_REQ_SUMMARY}
SELECT v.request_id, count(s.province) AS provinces, avg(s.risk_score) AS average_risk,
  count(*) FILTER (WHERE s.risk_score >= 0.7) AS high_risk
FROM view_requests v LEFT JOIN rsum s USING (request_id) GROUP BY v.request_id"""
REQUEST_COUNTS_SQL = f"""WITH {_REQ}
SELECT r.request_id, (SELECT count(*) FROM scored s WHERE s.event_date = r.sel_day) AS rows_on_day,
  (SELECT count(*) FROM pairs p WHERE p.request_id = r.request_id) AS rows_selected,
  least((SELECT count(*) FROM pairs p WHERE p.request_id = r.request_id), r.cap) AS rows_shown
FROM req r"""
REQUEST_TOP_RISK_SQL = f"""WITH {_REQ_SUMMARY},
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY risk_score DESC NULLS LAST, province ASC) AS rank FROM rsum)
SELECT request_id, CAST(rank AS INTEGER) AS rank, province, risk_score, {_sql.risk_label('risk_score')} AS risk_label,
  CASE WHEN risk_score IS NOT NULL THEN province || ' (' || {_sql.risk_label('risk_score')} || ')' END AS label,
  lon, lat, {_RGB['r']} AS r, {_RGB['g']} AS g, {_RGB['b']} AS b
FROM r WHERE rank <= 5"""
_FIGURES = " ".join(
    f"UNION ALL SELECT '{kind}', NULL, '{name}', {name}::DOUBLE FROM {kind}s"
    for kind, names in (("count", ("rows_on_day", "rows_selected", "rows_shown")), ("kpi", ("provinces", "average_risk", "high_risk")))
    for name in names
)
EVENT_DRILLDOWN_SIDE_TABLES_SQL = f"""WITH facets AS ({EVENT_FACETS_SQL}), counts AS ({SELECTION_COUNTS_SQL}), kpis AS ({SELECTION_KPIS_SQL}),
labels AS ({TOP_RISK_SQL}), markers AS ({EVENT_MARKERS_SQL}),
named AS (
  SELECT 'day' AS side_table, unnest(range(1, len(days) + 1)) AS position, strftime(unnest(days), '%Y-%m-%d') AS name, NULL::DOUBLE AS value FROM facets
  UNION ALL SELECT 'province', unnest(range(1, len(provinces) + 1)), unnest(provinces), NULL FROM facets
  UNION ALL SELECT 'hour', unnest(range(1, len(hours) + 1)), CAST(unnest(hours) AS VARCHAR), NULL FROM facets
  {_FIGURES}),
rows AS (
  SELECT * FROM named
  UNION ALL BY NAME SELECT 'label' AS side_table, rank AS position, label AS name, risk_score AS value, lon, lat, r, g, b FROM labels
  UNION ALL BY NAME SELECT 'marker' AS side_table, * FROM markers
  UNION ALL BY NAME SELECT 'centre' AS side_table, avg(lon) AS lon, avg(lat) AS lat FROM markers)
SELECT {", ".join(column.split(" ")[0] for column in SIDE_TABLE_SCHEMA.split(", "))} FROM rows"""
