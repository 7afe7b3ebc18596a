"""Feed, trend and statistics reports over a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from floodscope.operators import clean as cl
from floodscope.operators import feed, stats, trends
from floodscope.operators.clean import EVENT, SNAPSHOT
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.session import run_folder
from floodscope.sources.tables import read_table


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The required columns of the feed; raises listing the missing names."""
    raw = read_table(spark, data_dir, "observations")
    cl.require_columns(raw)
    return cl.column_check(raw)


def clean_snapshot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows under the snapshot profile (day-level dates, humidity optional)."""
    return inputs.clean(spark, data_dir, SNAPSHOT)


def clean_event_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows under the event profile (time of day kept, humidity required)."""
    return inputs.clean(spark, data_dir, EVENT)


def quarantine_rejected_readings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected raw lines with a reason, written to a folder of their own below
    ``output_dir`` (default: a new run folder), beside those of earlier runs."""
    rejected = cl.quarantine_rejected(inputs.observations(spark, data_dir), SNAPSHOT)
    path = f"{output_dir or run_folder(spark, 'quarantine')}/{uuid.uuid4().hex[:12]}"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw line per reading id: the first delivered."""
    return cl.dedup_observations(inputs.observations(spark, data_dir))


def data_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, failures per cleaning rule, unknown provinces and lines kept."""
    return feed.data_quality_by_file(inputs.observations(spark, data_dir), inputs.centroids(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids delivered more than once, with copies, files, arrival span and agreement."""
    return feed.duplicate_readings(read_table(spark, data_dir, "observations"))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: how late readings arrive and how many are over two days late."""
    return feed.late_readings(read_table(spark, data_dir, "observations"))


def unknown_province_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned province names without a map position, with a case-insensitive match."""
    return feed.unknown_provinces(inputs.clean(spark, data_dir, SNAPSHOT), inputs.centroids(spark, data_dir))


def province_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that differ from a centroid name only by outer spaces or case."""
    return feed.province_variants(read_table(spark, data_dir, "observations"), inputs.centroids(spark, data_dir))


def province_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day: readings, floods, rainfall total and measure means."""
    return trends.province_daily_stats(inputs.clean(spark, data_dir, SNAPSHOT))


def province_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped province and hour of day: readings, flood rate, rain and water means."""
    return trends.province_hourly_profile(inputs.clean(spark, data_dir, EVENT), inputs.centroids(spark, data_dir))


def flood_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and month: readings, floods and flood rate."""
    return trends.flood_rate_by_month(inputs.clean(spark, data_dir, SNAPSHOT))


def top_rainfall_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per province, the k days with the most rainfall."""
    return trends.top_rainfall_days(inputs.clean(spark, data_dir, SNAPSHOT), k)


def extreme_water_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per province, the k highest water-level readings, each reading counted once."""
    return trends.extreme_water_readings(inputs.clean(spark, data_dir, EVENT), k)


def flood_spell_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, maximal runs of consecutive days with a flood flag."""
    return trends.flood_spells(inputs.clean(spark, data_dir, SNAPSHOT))


def missing_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped province, the days of the data span without a usable reading."""
    return trends.missing_days(inputs.clean(spark, data_dir, SNAPSHOT), inputs.centroids(spark, data_dir))


def reading_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day: readings and how many distinct hours reported."""
    return trends.reading_hour_coverage(inputs.clean(spark, data_dir, EVENT))


def approx_water_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: approximate median, 90th and 99th percentile water level."""
    return stats.water_level_quantiles(inputs.clean(spark, data_dir, SNAPSHOT))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and month: lines and an approximate count of distinct reading ids."""
    return stats.distinct_readings(inputs.clean(spark, data_dir, SNAPSHOT))


def approx_event_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median and 90th percentile of event risk scores."""
    return stats.event_score_quantiles(inputs.scored(spark, data_dir))


def measure_flood_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped province: correlation of water level and rainfall with the flood flag."""
    mapped = trends.mapped_only(inputs.clean(spark, data_dir, SNAPSHOT), inputs.centroids(spark, data_dir))
    return stats.measure_flood_correlation(mapped)


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the event score cut at 0.00, 0.05, ..., 1.00."""
    return stats.threshold_calibration(inputs.scored(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

CLEAN_SNAPSHOT_OBSERVATIONS_SQL = f"WITH {_sql.CLEAN_SNAPSHOT} SELECT * FROM clean"
CLEAN_EVENT_OBSERVATIONS_SQL = f"WITH {_sql.CLEAN_EVENT} SELECT * FROM clean_event"
CHECK_REQUIRED_COLUMNS_SQL = """
SELECT CAST([] AS VARCHAR[]) AS missing, true AS ok
FROM (SELECT date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood FROM observations LIMIT 1)"""
DEDUP_OBSERVATIONS_SQL = """
SELECT obs_id, date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood, source_file, ingested_at, remarks
FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST,
        date ASC NULLS FIRST, province ASC NULLS FIRST, rainfall_mm ASC NULLS FIRST, water_level_m ASC NULLS FIRST,
        temperature_c ASC NULLS FIRST, humidity_percent ASC NULLS FIRST, is_flood ASC NULLS FIRST, remarks ASC NULLS FIRST) AS rn
      FROM observations) WHERE rn = 1"""
DATA_QUALITY_BY_FILE_SQL = f"""WITH {_sql.TYPED}
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE ts IS NULL) AS bad_date,
  count(*) FILTER (WHERE province IS NULL) AS bad_province,
  count(*) FILTER (WHERE rainfall_mm IS NULL) AS bad_rainfall,
  count(*) FILTER (WHERE water_level_m IS NULL) AS bad_water_level,
  count(*) FILTER (WHERE temperature_c IS NULL) AS bad_temperature,
  count(*) FILTER (WHERE humidity_percent IS NULL) AS bad_humidity,
  count(*) FILTER (WHERE is_flood IS NULL) AS bad_flag,
  count(*) FILTER (WHERE province IS NOT NULL AND province NOT IN (SELECT province FROM centroids)) AS unknown_province,
  count(*) FILTER (WHERE ts IS NOT NULL AND province IS NOT NULL AND rainfall_mm IS NOT NULL AND water_level_m IS NOT NULL AND is_flood IS NOT NULL) AS kept_snapshot,
  count(*) FILTER (WHERE ts IS NOT NULL AND province IS NOT NULL AND rainfall_mm IS NOT NULL AND water_level_m IS NOT NULL AND is_flood IS NOT NULL AND humidity_percent IS NOT NULL) AS kept_event
FROM typed GROUP BY source_file"""
DUPLICATE_READINGS_REPORT_SQL = """
WITH lines AS (
  SELECT obs_id, date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood, source_file, ingested_at, remarks, count(*) AS c
  FROM observations GROUP BY ALL)
SELECT obs_id, sum(c)::BIGINT AS copies, count(DISTINCT source_file) AS files, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at, (sum(c) - count(*))::BIGINT AS exact_copies,
  count(DISTINCT (date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood)) <= 1 AS same_values
FROM lines GROUP BY obs_id HAVING sum(c) >= 2"""
LATE_READINGS_REPORT_SQL = f"""
WITH t AS (SELECT source_file, epoch_us(ingested_at) - epoch_us({_sql.timestamp()}) AS us FROM observations)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE us / 3.6e9 > 48.0) AS late_rows, max(us / 3.6e9) AS max_delay_hours,
  count(*) FILTER (WHERE us / 3.6e9 > 48.0) / count(*) AS late_share
FROM t WHERE us IS NOT NULL GROUP BY source_file"""
UNKNOWN_PROVINCE_REPORT_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT}
SELECT c.province, count(*) AS rows, min(c.date) AS first_day, max(c.date) AS last_day,
  (SELECT min(m.province) FROM centroids m WHERE lower(m.province) = lower(c.province)) AS case_match
FROM clean c WHERE c.province NOT IN (SELECT province FROM centroids) GROUP BY c.province"""
PROVINCE_NAME_VARIANTS_SQL = f"""
SELECT o.province AS raw_value, c.province, count(*) AS rows, {_sql.strip('o.province')} = c.province AS kept
FROM observations o JOIN centroids c ON lower({_sql.strip('o.province')}) = lower(c.province)
WHERE o.province IS NOT NULL AND o.province NOT IN (SELECT province FROM centroids)
GROUP BY o.province, c.province"""
PROVINCE_DAILY_STATS_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT}
SELECT province, date AS day, count(*) AS readings, sum(is_flood)::BIGINT AS flood_events, sum(rainfall_mm) AS rainfall_mm_total,
  avg(rainfall_mm) AS rainfall_mm_mean, avg(water_level_m) AS water_level_m_mean, max(water_level_m) AS water_level_m_max,
  avg(humidity_percent) AS humidity_percent_mean, avg(temperature_c) AS temperature_c_mean
FROM clean GROUP BY province, date"""
PROVINCE_HOURLY_PROFILE_SQL = f"""WITH {_sql.CLEAN_EVENT}
SELECT province, CAST(hour(date) AS INTEGER) AS hour, count(*) AS readings, avg(is_flood) AS flood_rate,
  avg(rainfall_mm) AS rainfall_mm_mean, avg(water_level_m) AS water_level_m_mean
FROM clean_event WHERE province IN (SELECT province FROM centroids) GROUP BY ALL"""
FLOOD_RATE_BY_MONTH_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT}
SELECT province, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS readings, sum(is_flood)::BIGINT AS flood_events,
  sum(is_flood) / count(*) AS flood_rate
FROM clean GROUP BY ALL"""
TOP_RAINFALL_DAYS_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
d AS (SELECT province, date AS day, sum(rainfall_mm) AS rainfall_mm_total, count(*) AS readings FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY rainfall_mm_total DESC, day ASC) AS rank FROM d)
SELECT province, CAST(rank AS INTEGER) AS rank, day, rainfall_mm_total, readings FROM r WHERE rank <= 5"""
EXTREME_WATER_READINGS_SQL = f"""WITH {_sql.CLEAN_EVENT},
r AS (SELECT *, dense_rank() OVER (PARTITION BY province ORDER BY water_level_m DESC, date ASC, obs_id ASC) AS rank FROM clean_event)
SELECT province, CAST(rank AS INTEGER) AS rank, obs_id, date, water_level_m, min(rainfall_mm) AS rainfall_mm, max(is_flood) AS is_flood
FROM r WHERE rank <= 3 GROUP BY province, rank, obs_id, date, water_level_m"""
FLOOD_SPELL_RUNS_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
d AS (SELECT province, date, sum(is_flood) AS floods FROM clean GROUP BY ALL HAVING sum(is_flood) > 0),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY province ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT province, min(date) AS spell_start, max(date) AS spell_end, CAST(max(date) - min(date) + 1 AS INTEGER) AS days,
  sum(floods)::BIGINT AS flood_readings
FROM g GROUP BY province, grp"""
MISSING_DAYS_REPORT_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM clean)
SELECT c.province, s.day FROM centroids c, span s
WHERE NOT EXISTS (SELECT 1 FROM clean x WHERE x.province = c.province AND x.date = s.day)"""
READING_HOUR_COVERAGE_SQL = f"""WITH {_sql.CLEAN_EVENT}
SELECT province, CAST(date AS DATE) AS day, count(*) AS readings, CAST(count(DISTINCT hour(date)) AS INTEGER) AS hours_reported,
  CAST(24 - count(DISTINCT hour(date)) AS INTEGER) AS hours_missing
FROM clean_event GROUP BY ALL"""
MEASURE_FLOOD_CORRELATION_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT}
SELECT province, count(*) AS readings,
  CASE WHEN var_pop(water_level_m) > 0 AND var_pop(is_flood) > 0 THEN corr(water_level_m, is_flood) END AS water_flood_corr,
  CASE WHEN var_pop(rainfall_mm) > 0 AND var_pop(is_flood) > 0 THEN corr(rainfall_mm, is_flood) END AS rain_flood_corr
FROM clean WHERE province IN (SELECT province FROM centroids) GROUP BY province"""
THRESHOLD_CALIBRATION_SQL = f"""WITH {_sql.SCORED},
s AS (SELECT event_risk_score, is_flood FROM scored WHERE event_risk_score IS NOT NULL),
t AS (SELECT CAST(unnest([{', '.join(repr(x) for x in stats.THRESHOLDS)}]) AS DOUBLE) AS threshold),
c AS (
  SELECT threshold, count(*) FILTER (WHERE event_risk_score >= threshold) AS flagged,
    count(*) FILTER (WHERE event_risk_score >= threshold AND is_flood = 1) AS hits,
    (SELECT sum(is_flood) FROM s) AS positives
  FROM t, s GROUP BY threshold),
p AS (
  SELECT threshold, flagged, hits, CASE WHEN flagged > 0 THEN hits / flagged END AS precision,
    CASE WHEN positives > 0 THEN hits / positives END AS recall FROM c)
SELECT *, CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall > 0
  THEN 2 * precision * recall / (precision + recall) END AS f1 FROM p"""
