"""Model jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.scoring import minmax_columns
from floodscope.operators import models
from floodscope.operators import snapshot as snap
from floodscope.plans import inputs


def flood_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood probability of every held-out reading (obs_id divisible by 5)."""
    return models.flood_probability(inputs.scored(spark, data_dir))


def fit_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refitted weights of the event and province formulas.  Province terms
    are fitted on weekly province statistics, normalised within each week."""
    daily = inputs.daily(spark, data_dir).withColumn("week_start", F.date_sub("date", (F.dayofweek("date") + 5) % 7))
    stats = snap.stats_from_daily(daily, ["week_start", "province"]).withColumn(
        "flood_rate", F.col("flood_events") / F.col("sample_count")
    )
    stats = minmax_columns(stats, ["rainfall_mm_mean", "water_level_m_mean", "humidity_percent_mean"], keys=["week_start"])
    return models.fit_weights(inputs.scored(spark, data_dir), stats)
