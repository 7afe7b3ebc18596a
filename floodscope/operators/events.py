"""Per-reading risk scores and the drill-down views built on them.

Scoring normalises each measure against the whole mapped population, so it
needs global bounds first: they are scalar subqueries (one small aggregate,
combined map-side) inlined into the scoring projection.  Nothing is joined
to a one-row table and no window spans the whole table.

Drill-down summaries are decomposable (counts, sums, maxima), so answering
many selections at once goes through a cube of (day, hour, province)
partial aggregates instead of re-reading readings per selection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from floodscope.functions.randomness import clamp, keyed_normal_pair, keyed_uniform
from floodscope.functions.scoring import clip01, minmax_columns, scaled, weighted_sum
from floodscope.functions.styling import (
    clip,
    flood_label,
    linear,
    risk_label,
    risk_rgb,
    round_half_even,
    to_int,
)
from floodscope.functions.timeutil import as_date
from floodscope.schema import (
    DEFAULT_MAX_POINTS,
    DEFAULT_SEED,
    EVENT_MARKER,
    EVENT_WEIGHTS,
    HIGH_RISK_THRESHOLD,
    JITTER_SIGMA_LAT,
    JITTER_SIGMA_LON,
    LAT_BOUNDS,
    LON_BOUNDS,
    TOP_RISK_COUNT,
)
from floodscope.sources.tables import centroid_lookup

NORMALISED = ("rainfall_mm", "water_level_m", "humidity_percent", "temperature_c")


def mapped_events(clean_event: DataFrame, centroids: DataFrame) -> DataFrame:
    """Event-profile rows whose province has a centroid, with lon/lat_center."""
    lookup = centroid_lookup(centroids, prefix="_c_").withColumnsRenamed(
        {"_c_lon": "lon_center", "_c_lat": "lat_center"}
    )
    return clean_event.join(lookup, "province", "inner").select(*clean_event.columns, "lon_center", "lat_center")


def wide_bounds(mapped: DataFrame) -> DataFrame:
    """One row: ``<measure>_min`` and ``<measure>_max`` of each measure."""
    aggs = []
    for m in NORMALISED:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    return mapped.agg(*aggs)


def normalization_bounds(mapped: DataFrame) -> DataFrame:
    """Min and max of each measure over the scored population, one row per
    measure, with whether the range is degenerate."""
    wide = wide_bounds(mapped)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}_min").alias("min_value"),
                    F.col(f"{m}_max").alias("max_value"),
                )
                for m in NORMALISED
            ]
        )
    )
    out = wide.select(stacked.alias("b")).select("b.*")
    degenerate = F.col("max_value").isNull() | ((F.col("max_value") - F.col("min_value")) < 1e-9)
    return out.withColumn("degenerate", degenerate)


def score_events(mapped: DataFrame, seed: int = DEFAULT_SEED, bounds: Row | None = None) -> DataFrame:
    """Event risk score, jittered map position and time parts for each row.

    Measures are normalised over ``mapped`` itself, or with ``bounds``, a row of
    ``wide_bounds``.  Given that, scoring is a projection without any aggregate, so
    readings can be stored as parsed and scored whenever they are read: a new extreme
    changes the bounds and no stored row.
    """
    if bounds is None:
        scored = minmax_columns(mapped, NORMALISED, empty_is_zero=True)
    else:
        edges = {m: (F.lit(bounds[f"{m}_min"]).cast("double"), F.lit(bounds[f"{m}_max"]).cast("double")) for m in NORMALISED}
        scored = mapped.withColumns({f"{m}_n": scaled(F.col(m), low, high, empty_is_zero=True) for m, (low, high) in edges.items()})
    weights = dict(EVENT_WEIGHTS)
    names = {m: f"{m}_n" for m in NORMALISED}
    zx, zy = keyed_normal_pair("obs_id", seed)
    out = scored.withColumns(
        {
            "lon": clamp(F.col("lon_center") + F.lit(JITTER_SIGMA_LON) * zx, *LON_BOUNDS),
            "lat": clamp(F.col("lat_center") + F.lit(JITTER_SIGMA_LAT) * zy, *LAT_BOUNDS),
            "event_risk_score": clip01(weighted_sum(weights, names)),
            # A stored day stays as it is, so that filters on it select files.
            "event_date": F.col("event_date") if "event_date" in mapped.columns else F.to_date("date"),
            "event_hour": F.hour("date"),
            "event_time_label": F.date_format("date", "yyyy-MM-dd HH:mm"),
        }
    )
    given = [c for c in mapped.columns if c != "event_date"]
    return out.select(*given, "lon", "lat", "event_risk_score", "event_date", "event_hour", "event_time_label")


SCORED_COLUMNS = (
    "obs_id",
    "date",
    "province",
    "rainfall_mm",
    "water_level_m",
    "temperature_c",
    "humidity_percent",
    "is_flood",
    "source_file",
    "ingested_at",
    "remarks",
    "lon_center",
    "lat_center",
    "lon",
    "lat",
    "event_risk_score",
    "event_date",
    "event_hour",
    "event_time_label",
)


# ---------------------------------------------------------------- facets


def has_time_of_day(scored: DataFrame) -> DataFrame:
    """One row: whether hour, minute or second takes more than one value."""
    parts = [F.hour("date"), F.minute("date"), F.second("date")]
    varied = None
    for p in parts:
        cond = F.coalesce(F.min(p) != F.max(p), F.lit(False))
        varied = cond if varied is None else varied | cond
    return scored.agg(varied.alias("has_time"))


def event_facets(scored: DataFrame) -> DataFrame:
    """Days, provinces and hours on offer, plus first and last day."""
    has_time = has_time_of_day(scored).select("has_time").scalar()
    return scored.agg(
        F.sort_array(F.collect_set("event_date")).alias("days"),
        F.sort_array(F.collect_set("province")).alias("provinces"),
        F.when(has_time, F.sort_array(F.collect_set("event_hour")))
        .otherwise(F.array().cast("array<int>"))
        .alias("hours"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )


# ------------------------------------------------------------- selection


def latest_day(scored: DataFrame) -> Column:
    return scored.select(F.max("event_date")).scalar()


def selection_day(scored: DataFrame, day: dt.date | str | Column | None) -> Column:
    return latest_day(scored) if day is None else as_date(day)


def selection_filter(
    scored: DataFrame,
    day: Column,
    province: str | None = None,
    hours: Sequence[int] | None = None,
) -> Column:
    cond = F.col("event_date") == day
    if province is not None:
        cond = cond & (F.col("province") == F.lit(province))
    if hours:
        has_time = has_time_of_day(scored).select("has_time").scalar()
        cond = cond & (F.col("event_hour").isin(*[int(h) for h in hours]) | ~has_time)
    return cond


def select_events(
    scored: DataFrame,
    day: dt.date | str | Column | None = None,
    province: str | None = None,
    hours: Sequence[int] | None = None,
) -> DataFrame:
    """The readings of one selection: one day (default the latest), an
    optional province (exact match) and optional hours.

    No hour filter applies for an empty list or when readings carry no time
    of day; hours outside 0-23 match nothing.
    """
    d = selection_day(scored, day)
    return scored.where(selection_filter(scored, d, province, hours))


def selection_counts(
    scored: DataFrame,
    day: dt.date | str | Column | None = None,
    province: str | None = None,
    hours: Sequence[int] | None = None,
    max_points: int = DEFAULT_MAX_POINTS,
) -> DataFrame:
    d = selection_day(scored, day)
    selected = selection_filter(scored, d, province, hours)
    agg = scored.where(F.col("event_date") == d).agg(
        F.count(F.lit(1)).alias("rows_on_day"), F.count_if(selected).alias("rows_selected")
    )
    return agg.select(
        F.col("rows_on_day").cast("long"),
        F.col("rows_selected").cast("long"),
        F.least(F.col("rows_selected"), F.lit(max_points)).cast("long").alias("rows_shown"),
    )


SUMMARY_COLUMNS = (
    "province",
    "sample_count",
    "flood_events",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "risk_score",
    "detected_at",
    "lon",
    "lat",
    "flood_rate",
    "event_start",
    "event_end",
)


def selection_summary(selected: DataFrame, day: Column) -> DataFrame:
    """Per province of a selection: counts, means, mean event score as
    ``risk_score``, latest reading time as ``detected_at`` and the centroid."""
    agg = selected.groupBy("province").agg(
        F.count(F.lit(1)).cast("long").alias("sample_count"),
        F.sum("is_flood").cast("long").alias("flood_events"),
        F.avg("rainfall_mm").alias("rainfall_mm_mean"),
        F.avg("water_level_m").alias("water_level_m_mean"),
        F.avg("event_risk_score").alias("risk_score"),
        F.max("date").alias("detected_at"),
        F.max("lon_center").alias("lon"),
        F.max("lat_center").alias("lat"),
    )
    return agg.withColumns(
        {
            "flood_rate": F.col("flood_events") / F.col("sample_count"),
            "event_start": day,
            "event_end": day,
        }
    ).select(*SUMMARY_COLUMNS)


def kpis(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Provinces shown, their unweighted mean risk and how many are high risk."""
    aggs = [
        F.count(F.lit(1)).cast("long").alias("provinces"),
        F.avg("risk_score").alias("average_risk"),
        F.count_if(F.col("risk_score") >= HIGH_RISK_THRESHOLD).cast("long").alias("high_risk"),
    ]
    return summary.groupBy(*keys).agg(*aggs) if keys else summary.agg(*aggs)


RANKING_COLUMNS = (
    "rank",
    "province",
    "risk_score",
    "flood_rate",
    "flood_events",
    "sample_count",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "event_start",
    "event_end",
    "detected_at",
)


def ranking_order() -> list[Column]:
    return [F.desc_nulls_last("risk_score"), F.desc_nulls_last("flood_rate"), F.asc("province")]


def rank_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ranking view: risk, then flood rate (both descending, nulls last), then
    province.  The input is one row per province (per key), so the window
    holds at most the number of provinces."""
    w = Window.partitionBy(*keys).orderBy(*ranking_order()) if keys else Window.orderBy(*ranking_order())
    return df.withColumn("rank", F.row_number().over(w)).select(*keys, *RANKING_COLUMNS)


def top_risk(summary: DataFrame, k: int = TOP_RISK_COUNT, keys: Sequence[str] = ()) -> DataFrame:
    """The k highest-risk provinces (nulls last, ties by province) with
    labels and colours."""
    order = [F.desc_nulls_last("risk_score"), F.asc("province")]
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    top = summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rgb = risk_rgb("risk_score")
    label = risk_label(F.col("risk_score"))
    return top.select(
        *keys,
        F.col("rank").cast("int"),
        "province",
        "risk_score",
        label.alias("risk_label"),
        F.when(label.isNotNull(), F.concat(F.col("province"), F.lit(" ("), label, F.lit(")"))).alias("label"),
        "lon",
        "lat",
        rgb["r"].alias("r"),
        rgb["g"].alias("g"),
        rgb["b"].alias("b"),
    )


# --------------------------------------------------------------- sampling


def sample_key(seed: int = DEFAULT_SEED) -> Column:
    return keyed_uniform("obs_id", seed, "sample")


SAMPLE_ORDER = ("obs_id", "ingested_at", "source_file", "date")

BUCKETS_PER_HALVING = 4
LAST_BUCKET = 255
PARTS_OF_BUCKET = 64


def sample_bucket(key: Column) -> Column:
    """The bucket of a hash in [0, 1): higher numbers hold smaller hashes, and each
    bucket is about a sixth as wide as all that lies below its upper edge."""
    return F.least(F.coalesce(F.floor(-BUCKETS_PER_HALVING * F.log2(key)), F.lit(LAST_BUCKET)), F.lit(LAST_BUCKET)).cast("int")


def bucket_part(key: Column) -> Column:
    """The part of its bucket in which a hash lies: here too, higher numbers hold
    smaller hashes."""
    place = -BUCKETS_PER_HALVING * F.log2(key)
    return F.coalesce(F.floor((place - F.floor(place)) * PARTS_OF_BUCKET), F.lit(0)).cast("int")


def sample_events(selected: DataFrame, max_points: int = DEFAULT_MAX_POINTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(max_points, rows) rows, drawn by a keyed hash order.

    The draw depends only on the data and the seed, never on partitioning.  Counts per
    hash bucket show in which one the cap is reached, so that hardly more than
    ``max_points`` rows are left to be sorted in one place, however many there are.
    """
    rows = selected.withColumn("_u", sample_key(seed)).withColumn("_bucket", sample_bucket(F.col("_u")))
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"))
    nearer = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("_taken", F.coalesce(F.sum("n").over(nearer), F.lit(0))).where(F.col("_taken") < int(max_points))
    near = rows.where(F.col("_bucket") >= needed.select(F.min("_bucket")).scalar())
    order = ["_u", *(c for c in SAMPLE_ORDER if c in selected.columns)]
    return near.orderBy(*order).limit(int(max_points)).drop("_u", "_bucket")


# ---------------------------------------------------------------- markers

MARKER_COLUMNS = (
    "province",
    "risk_score",
    "risk_label",
    "flood_label",
    "rainfall_mm",
    "water_level_m",
    "event_time_label",
    "lon",
    "lat",
    "radius_m",
    "alpha",
    "border",
    "r",
    "g",
    "b",
)


def event_markers(selected: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Map markers for readings: size, opacity, border, colour and labels;
    all NULL for a NULL score."""
    s = F.col("event_risk_score")
    known = s.isNotNull()
    m = EVENT_MARKER
    alpha = clip(
        linear(s, *m["alpha"]) + F.lit(float(m["alpha_flood"])) * F.col("is_flood"), *m["alpha_clip"]
    )
    rgb = risk_rgb(s)
    cols = {
        "risk_score": s,
        "risk_label": risk_label(s),
        "flood_label": flood_label(F.col("is_flood")),
        "rainfall_mm": round_half_even(F.col("rainfall_mm"), 2),
        "water_level_m": round_half_even(F.col("water_level_m"), 2),
        "radius_m": F.when(known, to_int(linear(s, *m["radius"]))),
        "alpha": F.when(known, to_int(alpha)),
        "border": F.when(known, to_int(linear(s, *m["border"]))),
        "r": rgb["r"],
        "g": rgb["g"],
        "b": rgb["b"],
    }
    return selected.select(
        *extra, *[cols[c].alias(c) if c in cols else F.col(c) for c in MARKER_COLUMNS]
    )


def map_center(points: DataFrame) -> DataFrame:
    return points.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


# ----------------------------------------------------------- cube of parts


def selection_cube(scored: DataFrame) -> DataFrame:
    """Partial summaries per (event_date, event_hour, province): everything a
    selection summary needs, in decomposable form."""
    return scored.groupBy("event_date", "event_hour", "province").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_flood").alias("floods"),
        F.sum("rainfall_mm").alias("rain_sum"),
        F.sum("water_level_m").alias("water_sum"),
        F.sum("event_risk_score").alias("score_sum"),
        F.count("event_risk_score").alias("score_cnt"),
        F.max("date").alias("latest"),
        F.max("lon_center").alias("lon"),
        F.max("lat_center").alias("lat"),
    )


def summary_from_cube(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll cube rows up to one summary row per (keys, province)."""
    agg = parts.groupBy(*keys, "province").agg(
        F.sum("n").cast("long").alias("sample_count"),
        F.sum("floods").cast("long").alias("flood_events"),
        (F.sum("rain_sum") / F.sum("n")).alias("rainfall_mm_mean"),
        (F.sum("water_sum") / F.sum("n")).alias("water_level_m_mean"),
        F.when(F.sum("score_cnt") > 0, F.sum("score_sum") / F.sum("score_cnt")).alias("risk_score"),
        F.max("latest").alias("detected_at"),
        F.max("lon").alias("lon"),
        F.max("lat").alias("lat"),
    )
    return agg.withColumn("flood_rate", F.col("flood_events") / F.col("sample_count"))
