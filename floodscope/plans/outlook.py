"""Forecasts, early signs and the ranking's track record over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodscope.operators import outlook
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.plans.drilldown import DAILY_SELECTION_SUMMARIES_SQL, daily_selection_summaries


def flood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected share of flood readings per province for the last 90 days and the coming one."""
    return outlook.flood_forecast(inputs.daily(spark, data_dir), inputs.centroids(spark, data_dir))


def water_level_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces whose water level moves one to seven days ahead of another's."""
    return outlook.water_level_lead_lag(inputs.daily(spark, data_dir), inputs.centroids(spark, data_dir))


def risk_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floods in the week after each day, by the rank that provinces held on it."""
    return outlook.risk_ranking_backtest(daily_selection_summaries(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

WATER_LEVEL_LEAD_LAG_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
level AS (SELECT province, date, avg(water_level_m) AS level FROM clean SEMI JOIN centroids USING (province) GROUP BY ALL),
change AS (
  SELECT a.province, a.date, a.level - b.level AS change FROM level a JOIN level b ON a.province = b.province AND a.date = b.date + 1)
SELECT a.province AS leader, b.province AS follower, CAST(b.date - a.date AS INTEGER) AS lag_days, count(*) AS days,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM change a JOIN change b ON a.province <> b.province AND b.date - a.date BETWEEN 1 AND 7 GROUP BY ALL"""

RISK_RANKING_BACKTEST_SQL = f"""WITH daily AS ({DAILY_SELECTION_SUMMARIES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_start
    ORDER BY risk_score DESC NULLS LAST, flood_rate DESC NULLS LAST, province) AS rank
  FROM daily),
held AS (
  SELECT rank, any_value(r.risk_score) AS risk_score, coalesce(sum(d.sample_count), 0) AS readings, coalesce(sum(d.flood_events), 0) AS floods
  FROM ranked r LEFT JOIN daily d ON d.province = r.province AND d.event_start BETWEEN r.event_start + 1 AND r.event_start + 7
  WHERE r.event_start + 7 <= (SELECT max(event_start) FROM daily) GROUP BY rank, r.event_start)
SELECT CAST(rank AS INTEGER) AS rank, count(*) AS days, avg(risk_score) AS risk_score_mean, sum(readings)::BIGINT AS later_readings,
  sum(floods)::BIGINT AS later_floods, CASE WHEN sum(readings) > 0 THEN sum(floods) / sum(readings) END AS later_flood_rate
FROM held GROUP BY rank"""
