"""The snapshot history: current state, rankings, runs, changes, timelines.

The history is append-only and keyless, so reruns and repeated appends are
resolved on read.  Latest-row picks are written as ``max`` over a struct
whose field order is the tie-break order: Spark combines that aggregate
map-side, so even a province holding a third of the table sends at most
one row per task into the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodscope.functions.styling import linear, risk_label, risk_pct, risk_rgb, to_int
from floodscope.functions.timeutil import as_instant, utc_date
from floodscope.operators.events import rank_rows
from floodscope.schema import DEFAULT_LOOKBACK_DAYS, HIGH_RISK_THRESHOLD, PROVINCE_MARKER, SNAPSHOT_COLUMNS

# Tie-break order of the latest-row pick after detected_at and event_end.
_LATEST_ORDER = (
    "detected_at",
    "event_end",
    "risk_score",
    "sample_count",
    "flood_events",
    "flood_rate",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "temperature_c_mean",
    "humidity_percent_mean",
    "event_start",
    "source_dataset",
    "geometry",
)


def within_lookback(
    history: DataFrame, as_of: dt.datetime | str | Column, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Rows detected at or after as_of minus the lookback; no upper bound.

    With a literal as_of the predicate reaches the Parquet scan.
    """
    cutoff = as_instant(as_of) - F.make_dt_interval(F.lit(lookback_days))
    return history.where(F.col("detected_at") >= cutoff)


def latest_struct() -> Column:
    return F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER])).alias("_best")


def _unpack(best: str = "_best", keys: tuple = ("province",)) -> list[Column]:
    return [F.col(k) for k in keys] + [
        F.col(f"{best}.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c not in keys
    ]


def latest_per_province(history: DataFrame) -> DataFrame:
    """Each province's most recently detected row (ties: later event_end,
    higher risk_score, then the other columns descending, nulls last)."""
    return history.groupBy("province").agg(latest_struct()).select(*_unpack()).select(*SNAPSHOT_COLUMNS)


def rank_provinces(latest: DataFrame) -> DataFrame:
    return rank_rows(latest)


def current_kpis(latest: DataFrame) -> DataFrame:
    return latest.agg(
        F.count(F.lit(1)).cast("long").alias("provinces"),
        F.avg("risk_score").alias("average_risk"),
        F.count_if(F.col("risk_score") >= HIGH_RISK_THRESHOLD).cast("long").alias("high_risk"),
    )


PROVINCE_MARKER_COLUMNS = (
    "province",
    "risk_score",
    "flood_rate",
    "lon",
    "lat",
    "risk_pct",
    "radius_m",
    "alpha",
    "border",
    "risk_label",
    "r",
    "g",
    "b",
)


def province_markers(latest: DataFrame) -> DataFrame:
    """Markers for provinces with a position; NULL styling for a NULL score."""
    placed = latest.where(
        F.col("geometry").isNotNull() & F.col("geometry.lon").isNotNull() & F.col("geometry.lat").isNotNull()
    )
    s = F.col("risk_score")
    known = s.isNotNull()
    m = PROVINCE_MARKER
    rgb = risk_rgb(s)
    return placed.select(
        "province",
        "risk_score",
        "flood_rate",
        F.col("geometry.lon").alias("lon"),
        F.col("geometry.lat").alias("lat"),
        risk_pct(s).alias("risk_pct"),
        F.when(known, to_int(linear(s, *m["radius"]))).alias("radius_m"),
        F.when(known, to_int(linear(s, *m["alpha"]))).alias("alpha"),
        F.when(known, to_int(linear(s, *m["border"]))).alias("border"),
        risk_label(s).alias("risk_label"),
        rgb["r"].alias("r"),
        rgb["g"].alias("g"),
        rgb["b"].alias("b"),
    )


def dedup_runs(history: DataFrame) -> DataFrame:
    """One row per distinct row over all 14 columns, with its copy count."""
    return history.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))


def run_catalog(history: DataFrame) -> DataFrame:
    """One line per run (detected_at, source_dataset)."""
    distinct = dedup_runs(history)
    weighted = F.col("risk_score") * F.col("copies")
    return distinct.groupBy("detected_at", "source_dataset").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct("province").cast("long").alias("provinces"),
        (F.sum(weighted) / F.sum(F.when(F.col("risk_score").isNotNull(), F.col("copies")))).alias("mean_risk"),
        F.max("risk_score").alias("max_risk"),
        F.min("event_start").alias("window_start"),
        F.max("event_end").alias("window_end"),
        (F.sum("copies") > F.count(F.lit(1))).alias("duplicated"),
    )


_CHANGE_ORDER = _LATEST_ORDER


def score_changes(history: DataFrame) -> DataFrame:
    """Each deduplicated snapshot's score next to the province's previous one."""
    rows = dedup_runs(history)
    order = [F.asc_nulls_first(c) for c in _CHANGE_ORDER]
    w = Window.partitionBy("province").orderBy(*order)
    prev = F.lag("risk_score").over(w)
    return rows.select(
        "province",
        "detected_at",
        "source_dataset",
        "event_start",
        "event_end",
        "risk_score",
        prev.alias("previous_score"),
    ).withColumn("change", F.col("risk_score") - F.col("previous_score"))


def high_risk_transitions(changes: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    return changes.where(
        (F.col("risk_score") >= threshold)
        & (F.col("previous_score").isNull() | (F.col("previous_score") < threshold))
    ).select("province", "detected_at", "source_dataset", "event_start", "event_end", "risk_score", "previous_score")


def risk_timeline(history: DataFrame) -> DataFrame:
    """Per province and UTC day, the row a current-state view would have
    shown at the end of that day.

    The best row of each detection day is an aggregate; a running max over
    the province's detection days carries it forward, and each state is
    expanded over the days until the next detection day.
    """
    day = utc_date("detected_at")
    last_day = history.select(F.max(day)).scalar()
    daily = history.withColumn("day", day).groupBy("province", "day").agg(latest_struct())
    w = Window.partitionBy("province").orderBy("day")
    carried = daily.withColumns(
        {
            "_state": F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_until": F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day),
        }
    )
    expanded = carried.withColumn("day", F.explode(F.sequence("day", "_until")))
    return expanded.select(
        "province",
        "day",
        F.col("_state.risk_score").alias("risk_score"),
        F.col("_state.flood_rate").alias("flood_rate"),
        F.col("_state.detected_at").alias("detected_at"),
        F.col("_state.source_dataset").alias("source_dataset"),
    )


def merge_into_history(history: DataFrame, file_rows: DataFrame) -> DataFrame:
    """History plus snapshot rows known only from files, one copy of each
    distinct row (nulls equal)."""
    required = ["province", "event_start", "event_end", "detected_at", "source_dataset"]
    usable = file_rows
    for c in required:
        usable = usable.where(F.col(c).isNotNull())
    return history.select(*SNAPSHOT_COLUMNS).unionByName(usable.select(*SNAPSHOT_COLUMNS)).distinct()
