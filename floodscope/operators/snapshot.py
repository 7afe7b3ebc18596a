"""Province risk snapshots.

A snapshot aggregates cleaned readings per province over a date window,
keeps provinces with enough samples, normalises their means against each
other, scores them and places them on the map.

Every variant is built from one pre-aggregate: per province and day, the
row count, flood count and the sums and counts of each measure.  That table
is produced with a map-side combined aggregation, so a hot province costs no
more shuffle than a cold one, and its size depends on provinces x days, not
on the number of readings.  Windows (one run, weekly, monthly, trailing,
per-file, a log of requests) are then sums over those daily rows, and the
normalisation is partitioned by run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodscope.functions.scoring import clip01, minmax_columns, weighted_sum
from floodscope.functions.timeutil import as_date, as_instant, utc_date, utc_midnight
from floodscope.schema import (
    DEFAULT_MIN_SAMPLES,
    DEFAULT_WINDOW_DAYS,
    FALLBACK_WINDOW_DAYS,
    PROVINCE_WEIGHTS,
    SNAPSHOT_COLUMNS,
)
from floodscope.sources.tables import centroid_lookup

_SUMMED = ("rainfall_mm", "water_level_m", "temperature_c", "humidity_percent")


def daily_stats(clean: DataFrame, keys: Sequence[str] = ("province", "date")) -> DataFrame:
    """Decomposable per-(keys) aggregates of snapshot-profile rows."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("is_flood").cast("long").alias("floods")]
    for m in _SUMMED:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_cnt")]
    return clean.groupBy(*keys).agg(*aggs)


def _mean(m: str) -> Column:
    cnt = F.sum(f"{m}_cnt")
    return F.when(cnt > 0, F.sum(f"{m}_sum") / cnt).alias(f"{m}_mean")


def stats_from_daily(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Province statistics of each run: sums of the daily rows that belong
    to it.  ``keys`` are the run keys followed by ``province``."""
    return daily.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("sample_count"),
        F.sum("floods").cast("long").alias("flood_events"),
        *[_mean(m) for m in _SUMMED],
        F.min("date").alias("event_start"),
        F.max("date").alias("event_end"),
    )


PROVINCE_STATS_COLUMNS = (
    "province",
    "sample_count",
    "flood_events",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "temperature_c_mean",
    "humidity_percent_mean",
    "event_start",
    "event_end",
)


def score_snapshot(
    stats: DataFrame,
    centroids: DataFrame,
    run_keys: Sequence[str] = (),
    min_samples: int | Column = DEFAULT_MIN_SAMPLES,
    detected_at: Column | None = None,
    source_dataset: Column | str | None = None,
) -> DataFrame:
    """Threshold, normalise within each run, score, then geolocate.

    Unknown provinces take part in the normalisation and are dropped only
    afterwards, by the inner join with the centroids, so they still move
    the scores of the others.  Scores are relative to their run.
    """
    threshold = min_samples if isinstance(min_samples, Column) else F.lit(min_samples)
    kept = stats.where(F.col("sample_count") >= threshold).withColumn(
        "flood_rate", F.col("flood_events") / F.col("sample_count")
    )
    norm_cols = ["rainfall_mm_mean", "water_level_m_mean", "humidity_percent_mean"]
    kept = minmax_columns(kept, norm_cols, keys=run_keys, empty_is_zero=False)
    score = weighted_sum(PROVINCE_WEIGHTS, {c: f"{c}_n" for c in norm_cols})
    kept = kept.withColumn("risk_score", clip01(score))
    located = kept.join(centroid_lookup(centroids), "province", "inner")
    source = F.lit(source_dataset) if isinstance(source_dataset, str) or source_dataset is None else source_dataset
    out = located.withColumns(
        {
            "detected_at": detected_at if detected_at is not None else F.lit(None).cast("timestamp"),
            "source_dataset": source.cast("string"),
            "geometry": F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")),
        }
    )
    return out.select(*run_keys, *SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- windows


def default_window(as_of: Column) -> tuple[Column, Column]:
    """The eight days ending on as_of's UTC date."""
    end = utc_date(as_of)
    return F.date_sub(end, DEFAULT_WINDOW_DAYS - 1), end


def requested_window(
    start: dt.date | str | Column | None, end: dt.date | str | Column | None, as_of: Column
) -> tuple[Column, Column]:
    """Explicit bounds when both are given, else the default window.

    A reversed explicit window is an error, raised before anything runs.
    """
    if start is None or end is None:
        return default_window(as_of)
    if not isinstance(start, Column) and not isinstance(end, Column):
        s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
        if s > e:
            raise ValueError(f"window start {s} is after its end {e}")
    return as_date(start), as_date(end)


def resolve_window(daily: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row: requested and effective bounds, rows in the effective window,
    and whether it fell back to the last seven days holding data.

    The fallback fires only when no cleaned row lies in the requested window;
    with no cleaned rows at all the requested window stays.
    """
    latest = daily.select(F.max("date")).scalar()
    fb_start = F.date_sub(latest, FALLBACK_WINDOW_DAYS - 1)
    agg = daily.agg(
        F.coalesce(F.sum(F.when(F.col("date").between(start, end), F.col("n"))), F.lit(0)).alias("in_window"),
        F.coalesce(F.sum(F.when(F.col("date").between(fb_start, latest), F.col("n"))), F.lit(0)).alias("in_fallback"),
        F.max("date").alias("latest"),
    )
    fallback = (F.col("in_window") == 0) & F.col("latest").isNotNull()
    return agg.select(
        start.alias("requested_start"),
        end.alias("requested_end"),
        F.when(fallback, F.date_sub("latest", FALLBACK_WINDOW_DAYS - 1)).otherwise(start).alias("effective_start"),
        F.when(fallback, F.col("latest")).otherwise(end).alias("effective_end"),
        F.when(fallback, F.col("in_fallback")).otherwise(F.col("in_window")).cast("long").alias("rows"),
        fallback.alias("fallback"),
    )


def effective_bounds(window: DataFrame | tuple) -> tuple:
    """(start, end) of a window row, or the given pair of bounds."""
    if isinstance(window, DataFrame):
        return window.select("effective_start").scalar(), window.select("effective_end").scalar()
    return tuple(as_date(b) if b is not None else F.lit(None).cast("date") for b in window)


def province_stats(daily: DataFrame, window: DataFrame | tuple) -> DataFrame:
    """Province statistics within the effective window: a one-row window
    frame (bounds become scalar subqueries) or literal (start, end) bounds,
    which keep the plan free of nested subqueries."""
    lo, hi = effective_bounds(window)
    inside = daily.where(F.col("date").between(lo, hi))
    return stats_from_daily(inside, ["province"]).select(*PROVINCE_STATS_COLUMNS)


def risk_snapshot(
    daily: DataFrame,
    centroids: DataFrame,
    window: DataFrame | tuple,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    as_of: dt.datetime | str | Column | None = None,
    source_dataset: str | Column | None = None,
) -> DataFrame:
    """The 14-column snapshot of one run over its effective window."""
    stats = province_stats(daily, window)
    detected = as_instant(as_of) if as_of is not None else None
    return score_snapshot(stats, centroids, (), min_samples, detected, source_dataset)


# ---------------------------------------------------------- many runs at once


def _week_start(day: Column) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday starts the week.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def calendar_snapshots(
    daily: DataFrame,
    centroids: DataFrame,
    period: str,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    as_of: Column | None = None,
    source_dataset: str | Column | None = None,
) -> DataFrame:
    """A snapshot for every day, week (Monday-Sunday) or month holding data.

    Each period normalises among its own kept provinces.
    """
    key = {"day": "day", "week": "week_start", "month": "month_start"}[period]
    start = {
        "day": F.col("date"),
        "week": _week_start(F.col("date")),
        "month": F.trunc("date", "month"),
    }[period]
    members = daily.withColumn(key, start)
    stats = stats_from_daily(members, [key, "province"])
    return score_snapshot(stats, centroids, [key], min_samples, as_of, source_dataset)


def trailing_snapshots(
    daily: DataFrame,
    centroids: DataFrame,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    source_dataset: str | Column | None = None,
) -> DataFrame:
    """Replay of the daily scheduled run: for every day d with data, the
    snapshot over [d - 7, d], detected at the start of the next UTC day.

    Each daily row is fanned out to the eight runs it belongs to; the fan-out
    acts on the small daily aggregate, never on readings.
    """
    days = daily.select(F.col("date").alias("run_day")).distinct()
    fanned = daily.withColumn(
        "run_day", F.explode(F.sequence(F.col("date"), F.date_add("date", DEFAULT_WINDOW_DAYS - 1)))
    ).join(days, "run_day", "left_semi")
    stats = stats_from_daily(fanned, ["run_day", "province"])
    detected = utc_midnight(F.date_add("run_day", 1))
    return score_snapshot(stats, centroids, ["run_day"], min_samples, detected, source_dataset)


def per_file_snapshots(
    daily_by_file: DataFrame,
    centroids: DataFrame,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    as_of: Column | None = None,
) -> DataFrame:
    """Each feed file scored as its own run over its last seven days of data,
    named after the file.  ``daily_by_file`` is keyed by source_file,
    province and date."""
    latest = F.max("date").over(Window.partitionBy("source_file"))
    members = daily_by_file.withColumn("_latest", latest).where(
        F.col("date") >= F.date_sub("_latest", FALLBACK_WINDOW_DAYS - 1)
    )
    stats = stats_from_daily(members, ["source_file", "province"])
    return score_snapshot(stats, centroids, ["source_file"], min_samples, as_of, F.col("source_file"))


def requested_bounds(requests: DataFrame) -> DataFrame:
    """Adds the window that each run request asks for; a null bound means the default
    eight-day window of as_of's UTC date."""
    start, end = default_window(F.col("as_of"))
    both = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return requests.withColumns(
        {"requested_start": F.when(both, F.col("start_date")).otherwise(start), "requested_end": F.when(both, F.col("end_date")).otherwise(end)}
    )


def request_windows(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Effective window of every run request.

    Columns in: request_id, start_date, end_date, as_of, plus anything else
    (kept).  A null bound means the default eight-day window of as_of's UTC
    date.  Adds requested/effective bounds, ``rows``, ``fallback`` and
    ``status`` (``reversed`` requests get no effective window).
    """
    req = requested_bounds(requests).withColumn("reversed", F.col("requested_start") > F.col("requested_end"))
    totals = daily.groupBy("date").agg(F.sum("n").alias("n"))
    latest = totals.select(F.max("date")).scalar()
    valid = req.where(~F.col("reversed"))
    spans = valid.select(
        "request_id", F.explode(F.sequence("requested_start", "requested_end")).alias("date")
    )
    in_window = spans.join(totals, "date").groupBy("request_id").agg(F.sum("n").alias("in_window"))
    fb_rows = totals.where(F.col("date") >= F.date_sub(latest, FALLBACK_WINDOW_DAYS - 1)).agg(F.sum("n")).scalar()
    out = req.join(in_window, "request_id", "left").withColumn("in_window", F.coalesce("in_window", F.lit(0)))
    fallback = ~F.col("reversed") & (F.col("in_window") == 0) & latest.isNotNull()
    return out.withColumns(
        {
            "effective_start": F.when(F.col("reversed"), None)
            .when(fallback, F.date_sub(latest, FALLBACK_WINDOW_DAYS - 1))
            .otherwise(F.col("requested_start")),
            "effective_end": F.when(F.col("reversed"), None).when(fallback, latest).otherwise(F.col("requested_end")),
            "rows": F.when(F.col("reversed"), None)
            .when(fallback, F.coalesce(fb_rows, F.lit(0)))
            .otherwise(F.col("in_window"))
            .cast("long"),
            "fallback": fallback,
            "status": F.when(F.col("reversed"), F.lit("failed: window start is after its end")).otherwise(F.lit("ok")),
        }
    ).drop("in_window", "reversed")


def request_snapshots(windows: DataFrame, daily: DataFrame, centroids: DataFrame) -> DataFrame:
    """Snapshot rows of every request with an effective window, keyed by
    request_id; each request normalises only its own provinces."""
    spans = windows.where(F.col("effective_start").isNotNull()).select(
        "request_id", F.explode(F.sequence("effective_start", "effective_end")).alias("date")
    )
    stats = stats_from_daily(spans.join(daily, "date"), ["request_id", "province"])
    params = windows.select("request_id", "min_samples", "as_of", "source_dataset")
    stats = stats.join(params, "request_id")
    return score_snapshot(
        stats,
        centroids,
        ["request_id"],
        F.col("min_samples"),
        F.col("as_of").cast("timestamp"),
        F.col("source_dataset"),
    )


def arrival_step(arrived: Column, times: Sequence[str]) -> Column:
    """How many of the sorted ``times``, ISO texts in UTC, lie before an arrival.

    Written as nested comparisons that halve the list, so it stays in generated code."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(arrived <= as_instant(times[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(times))


def snapshots_as_known(requests: DataFrame, steps: DataFrame, centroids: DataFrame) -> DataFrame:
    """Snapshot rows of every run request over only the lines it could know, keyed by
    request_id.

    ``steps`` holds daily partial sums per ``step``, as from ``arrival_step``; a request
    knows those up to its own ``step``.  Each request finds its own latest data when its
    window is empty, and normalises only its own provinces.
    """
    asked = requested_bounds(requests).where("requested_start <= requested_end")
    newest = requests.select(F.max("step")).scalar()
    known = steps.where(F.col("step") <= newest).withColumn("step", F.explode(F.sequence("step", newest)))
    rows = known.join(asked, "step")
    every = Window.partitionBy("request_id")
    asked_for = F.col("date").between(F.col("requested_start"), F.col("requested_end"))
    rows = rows.withColumns({"_asked": asked_for, "_any": F.max(asked_for).over(every), "_latest": F.max("date").over(every)})
    recent = F.col("date") >= F.date_sub("_latest", FALLBACK_WINDOW_DAYS - 1)
    inside = rows.where(F.when(F.col("_any"), F.col("_asked")).otherwise(recent))
    stats = stats_from_daily(inside, ["request_id", "province"]).join(requests.select("request_id", "min_samples", "as_of", "source_dataset"), "request_id")
    return score_snapshot(stats, centroids, ["request_id"], F.col("min_samples"), F.col("as_of"), F.col("source_dataset"))


def restated_snapshots(requests: DataFrame, steps: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every run request's scores as they stood at its ``as_of`` beside those over all
    lines known now, both added up from the same daily ``steps``."""
    then = snapshots_as_known(requests, steps, centroids)
    now = request_snapshots(request_windows(requests, steps), steps, centroids)
    figures = {"sample_count": "samples", "flood_rate": "flood_rate", "risk_score": "risk_score"}
    versions = [
        rows.select("request_id", "province", *(F.col(column).alias(f"{name}_{version}") for column, name in figures.items()))
        for version, rows in (("then", then), ("now", now))
    ]
    columns = (f"{name}_{version}" for name in figures.values() for version in ("then", "now"))
    return versions[0].join(versions[1], ["request_id", "province"], "full").select("request_id", "province", *columns)


HALF_DAY, SIX_HOURS = 43_200_000_000, 21_600_000_000  # microseconds


def next_run_time(arrived: Column) -> Column:
    """The first 06:00 or 18:00 UTC at or after an arrival, the times at which scheduled runs happen."""
    halves = F.call_function("div", F.unix_micros(arrived) - SIX_HOURS + HALF_DAY - 1, F.lit(HALF_DAY))
    return F.timestamp_micros(halves * HALF_DAY + SIX_HOURS)


def scheduled_runs(arrival_days: DataFrame) -> DataFrame:
    """The times (``run``) of all scheduled runs: for each ``day`` on which lines arrived, at
    18:00 UTC and at 06:00 on the next day."""
    midnight = F.unix_micros(utc_midnight("day"))
    times = F.array(*(F.timestamp_micros(midnight + n * HALF_DAY + SIX_HOURS) for n in (1, 2)))
    return arrival_days.select(F.explode(times).alias("run")).distinct()


def scheduled_snapshots(
    runs: DataFrame, slots: DataFrame, centroids: DataFrame, min_samples: int, source_dataset: str | None = None
) -> DataFrame:
    """Snapshot rows of every scheduled run over only the lines that it knows.

    ``slots`` holds daily partial sums per ``slot``, the ``next_run_time`` of their
    lines; a run knows the slots up to its own time.  Its window is the default one or,
    if that holds no known reading, the last seven days known.  Each run normalises only
    its own provinces, and ``detected_at`` is its time.
    """
    start, end = default_window(F.col("run"))
    first = slots.groupBy("date").agg(F.min("slot").alias("first"))
    asked = runs.select("run", F.explode(F.sequence(start, end)).alias("date"))
    filled = asked.join(first, "date").where("first <= run").select("run", F.lit(True).alias("filled")).distinct()
    # The newest day known at each run.  One row per day and run takes part, never a reading.
    moments = first.select(F.col("first").alias("run"), "date").unionByName(runs.select("run", F.lit(None).cast("date").alias("date")))
    latest = moments.withColumn("latest", F.max("date").over(Window.orderBy("run"))).where("date is null")
    bounds = latest.join(filled, "run", "left").select(
        "run",
        F.when(F.col("filled"), start).otherwise(F.date_sub("latest", FALLBACK_WINDOW_DAYS - 1)).alias("start"),
        F.when(F.col("filled"), end).otherwise(F.col("latest")).alias("end"),
    )
    spans = bounds.select("run", F.explode(F.sequence("start", "end")).alias("date"))
    stats = stats_from_daily(spans.join(slots, "date").where("slot <= run"), ["run", "province"])
    return score_snapshot(stats, centroids, ["run"], min_samples, F.col("run"), source_dataset).select(*SNAPSHOT_COLUMNS)
