"""Looking ahead: flood forecasts, water levels that announce others, and whether
high ranks are followed by floods.

All work starts from daily figures per province, whose number grows with provinces
and days, not with readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodscope.operators.events import ranking_order
from floodscope.schema import DEFAULT_WINDOW_DAYS

FORECAST_DAYS = 90
LEARNING_DAYS = 120

# How many readings of all provinces together a forecast may add to a province's own.
POOLED_READINGS = (0, 30, 100, 300, 1000, 3000, 10000)

LONGEST_LAG = 7
OUTCOME_DAYS = 7


def _days_around(keys: list[str], day: str, first: int, last: int):
    """The rows of the same ``keys`` from ``first`` to ``last`` days after a row's day."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(first, last)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def flood_forecast(daily: DataFrame, centroids: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected share of flood readings for each mapped province and day, up to the
    day after the last one with data, beside the plain rate of the eight days before.

    A forecast mixes the province's own last eight days with a number of readings at
    the rate of all provinces.  That number is learned day by day: the one whose
    forecasts had the least squared error over the ``LEARNING_DAYS`` before.  Nothing
    dated on or after a day enters its forecast.
    """
    known = daily.join(centroids.select("province"), "province", "left_semi").groupBy("province", F.col("date").alias("day"))
    known = known.agg(F.sum("n").alias("readings"), F.sum("floods").alias("flood_events"))
    span = known.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first = F.least(span.select("first").scalar(), F.date_sub(span.select("last").scalar(), days - 1))
    coming = F.date_add(span.select("last").scalar(), 1)
    grid = centroids.select("province").distinct().select("province", F.explode(F.sequence(first, coming)).alias("day"))
    rows = grid.join(known, ["province", "day"], "left").fillna(0, ["readings", "flood_events"])

    own = _days_around(["province"], "day", -DEFAULT_WINDOW_DAYS, -1)
    rows = rows.withColumns({"n": F.coalesce(F.sum("readings").over(own), F.lit(0)), "f": F.coalesce(F.sum("flood_events").over(own), F.lit(0))})
    # The rate of all provinces together: of the last eight days, else of all days before.
    by_day = rows.groupBy("day").agg(F.sum("n").alias("n"), F.sum("f").alias("f"), F.sum("readings").alias("r"), F.sum("flood_events").alias("e"))
    before = _days_around([], "day", Window.unboundedPreceding, -1)
    pooled = F.coalesce(_ratio(F.col("f"), F.col("n")), _ratio(F.sum("e").over(before), F.sum("r").over(before)), F.lit(0.0))
    rows = rows.join(by_day.select("day", pooled.alias("pooled")), "day")

    def forecast(weight: Column) -> Column:
        return F.when(F.col("n") + weight > 0, (F.col("f") + weight * F.col("pooled")) / (F.col("n") + weight)).otherwise(F.col("pooled"))

    rows = rows.withColumn("forecasts", F.array(*(forecast(F.lit(weight)) for weight in POOLED_READINGS)))
    errors = []
    for choice in range(len(POOLED_READINGS)):
        rate = F.col("forecasts")[choice]
        error = F.col("flood_events") * (1 - rate) ** 2 + (F.col("readings") - F.col("flood_events")) * rate**2
        errors.append(F.sum(F.when(F.col("n") > 0, error)).alias(f"error{choice}"))
    learning = _days_around([], "day", -LEARNING_DAYS, -1)
    past = [F.struct(F.coalesce(F.sum(f"error{i}").over(learning), F.lit(0.0)).alias("error"), F.lit(i).alias("choice")) for i in range(len(POOLED_READINGS))]
    choices = rows.groupBy("day").agg(*errors).select("day", F.array_min(F.array(*past))["choice"].alias("choice"))
    return rows.join(choices, "day").where(F.col("day") >= F.date_sub(coming, days)).select(
        "province",
        "day",
        F.col("forecasts")[F.col("choice")].alias("forecast_rate"),
        _ratio(F.col("f"), F.col("n")).alias("naive_rate"),
        F.col("readings").cast("long"),
        F.col("flood_events").cast("long"),
    )


def water_level_lead_lag(daily: DataFrame, centroids: DataFrame, longest_lag: int = LONGEST_LAG) -> DataFrame:
    """How daily changes of one province's water level go with another's changes one to
    ``longest_lag`` days later, for each ordered pair of mapped provinces.

    ``days`` counts the days with both changes.  ``correlation`` is null for a single
    day or where either side never varies.
    """
    mapped = daily.join(centroids.select("province"), "province", "left_semi")
    levels = mapped.groupBy("province", "date").agg((F.sum("water_level_m_sum") / F.sum("water_level_m_cnt")).alias("level"))
    yesterday = F.max("level").over(_days_around(["province"], "date", -1, -1))
    changes = levels.select("province", "date", (F.col("level") - yesterday).alias("change")).where("change is not null")
    lags = F.explode(F.sequence(F.lit(1), F.lit(longest_lag))).alias("lag_days")
    leaders = changes.select(F.col("province").alias("leader"), F.col("change").alias("lead"), "date", lags)
    leaders = leaders.withColumn("date", F.expr("date_add(date, lag_days)"))
    followers = changes.select(F.col("province").alias("follower"), F.col("change").alias("follow"), "date")
    pairs = leaders.join(followers, "date").where("leader <> follower").groupBy("leader", "follower", "lag_days")
    varies = (F.min("lead") < F.max("lead")) & (F.min("follow") < F.max("follow"))
    spread = F.stddev_pop("lead") * F.stddev_pop("follow")
    correlation = F.when(varies & (spread > 0), F.covar_pop("lead", "follow") / spread)
    return pairs.agg(F.count(F.lit(1)).alias("days"), correlation.alias("correlation"))


def risk_ranking_backtest(summaries: DataFrame, outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """For each rank in the daily risk rankings, the floods reported in the
    ``outcome_days`` after, by the provinces that held it.

    ``summaries`` has one row per province and day.  Days whose outcome is not complete
    yet are left out.  A reading counts once for each day that it follows.
    """
    after = _days_around(["province"], "event_start", 1, outcome_days)
    ranked = summaries.select(
        "event_start",
        "risk_score",
        F.row_number().over(Window.partitionBy("event_start").orderBy(*ranking_order())).alias("rank"),
        F.sum("sample_count").over(after).alias("readings"),
        F.sum("flood_events").over(after).alias("floods"),
    )
    latest = summaries.select(F.max("event_start")).scalar()
    held = ranked.where(F.date_add("event_start", outcome_days) <= latest).groupBy("rank").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("risk_score").alias("risk_score_mean"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("later_readings"),
        F.coalesce(F.sum("floods"), F.lit(0)).alias("later_floods"),
    )
    return held.withColumn("later_flood_rate", _ratio(F.col("later_floods"), F.col("later_readings")))
