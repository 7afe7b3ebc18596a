"""Snapshot jobs over a data folder: one run, many runs, publishing, backfill.

Parameters default to a scheduled run over the folder: the run happens when
the feed's newest line arrived (``as_of``), its requested window is the
eight days ending on that UTC date, at least 300 samples per province are
required, and the dataset is named after the feed table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodscope.functions.timeutil import fetch_instant, iso_utc_text, ntz_as_utc
from floodscope.operators import snapshot as snap
from floodscope.plans import inputs
from floodscope.plans import sqlparts as _sql
from floodscope.plans.history import current_risk_view
from floodscope.schema import DEFAULT_MIN_SAMPLES, SNAPSHOT_COLUMNS
from floodscope.session import run_folder
from floodscope.sources.geojson import write_snapshot_file
from floodscope.sources.history import NEW_HISTORY, HistoryTarget, append_history, ensure_history, read_history
from floodscope.sources.tables import path_exists, read_table

DEFAULT_DATASET = "observations.parquet"


def _window(spark, data_dir, start, end, as_of, resolve: bool = True):
    """Daily aggregates, the window row and as_of of a run.

    With ``resolve`` the window and as_of are fetched once (one row each)
    and returned as literals, so later plans hold no nested subqueries.
    """
    as_of_col = inputs.resolve_as_of(as_of, inputs.feed_as_of(spark, data_dir))
    lo, hi = snap.requested_window(start, end, as_of_col)
    daily = inputs.daily(spark, data_dir)
    window = snap.resolve_window(daily, lo, hi)
    if not resolve:
        return daily, window, as_of_col
    row = window.first()
    when = fetch_instant(spark.range(1), as_of_col)
    return daily, (row["effective_start"], row["effective_end"]), as_of_col if when is None else when


def window_or_latest(
    spark: SparkSession, data_dir: str, start=None, end=None, as_of=None
) -> DataFrame:
    """Requested and effective window of a run, with its row count."""
    _, window, _ = _window(spark, data_dir, start, end, as_of, resolve=False)
    return window


def province_stats(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Per-province statistics inside the effective window (no threshold)."""
    daily, bounds, _ = _window(spark, data_dir, start, end, as_of)
    return snap.province_stats(daily, bounds)


def risk_snapshot(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    as_of=None,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    source_dataset: str = DEFAULT_DATASET,
) -> DataFrame:
    """The 14-column province risk snapshot of one run."""
    daily, bounds, as_of_col = _window(spark, data_dir, start, end, as_of)
    return snap.risk_snapshot(daily, inputs.centroids(spark, data_dir), bounds, min_samples, as_of_col, source_dataset)


def _periodic(period: str):
    def job(
        spark: SparkSession,
        data_dir: str,
        min_samples: int = DEFAULT_MIN_SAMPLES,
        as_of=None,
        source_dataset: str = DEFAULT_DATASET,
    ) -> DataFrame:
        as_of_col = inputs.resolve_as_of(as_of, inputs.feed_as_of(spark, data_dir))
        return snap.calendar_snapshots(
            inputs.daily(spark, data_dir), inputs.centroids(spark, data_dir), period, min_samples, as_of_col, source_dataset
        )

    return job


daily_risk_snapshots = _periodic("day")
daily_risk_snapshots.__name__ = "daily_risk_snapshots"
daily_risk_snapshots.__doc__ = "A snapshot for every day holding data (start = end = that day)."
weekly_risk_snapshots = _periodic("week")
weekly_risk_snapshots.__name__ = "weekly_risk_snapshots"
weekly_risk_snapshots.__doc__ = "A snapshot for every Monday-to-Sunday week holding data."
monthly_risk_snapshots = _periodic("month")
monthly_risk_snapshots.__name__ = "monthly_risk_snapshots"
monthly_risk_snapshots.__doc__ = "A snapshot for every calendar month holding data."


def trailing_window_snapshots(
    spark: SparkSession, data_dir: str, min_samples: int = DEFAULT_MIN_SAMPLES, source_dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """The daily scheduled run replayed for every day holding data."""
    return snap.trailing_snapshots(inputs.daily(spark, data_dir), inputs.centroids(spark, data_dir), min_samples, source_dataset)


def per_file_risk_snapshots(
    spark: SparkSession, data_dir: str, min_samples: int = DEFAULT_MIN_SAMPLES, as_of=None
) -> DataFrame:
    """Every feed file scored as its own run over its last seven days."""
    as_of_col = inputs.resolve_as_of(as_of, inputs.feed_as_of(spark, data_dir))
    daily = inputs.daily(spark, data_dir, keys=("source_file", "province", "date"))
    return snap.per_file_snapshots(daily, inputs.centroids(spark, data_dir), min_samples, as_of_col)


# ------------------------------------------------------------- publishing

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("records_used", T.LongType()),
        T.StructField("province_points", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("db_status", T.StringType()),
        T.StructField("db_error", T.StringType()),
        T.StructField("strict_db", T.BooleanType()),
        T.StructField("flood_geojson", T.StringType()),
    ]
)


class SinkError(RuntimeError):
    """A strict run whose history sink failed (the GeoJSON file exists)."""


def publish(
    spark: SparkSession,
    observations: DataFrame,
    centroids: DataFrame,
    output_dir: str,
    target: HistoryTarget | None,
    start=None,
    end=None,
    as_of: dt.datetime | str | Column | None = None,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    source_dataset: str = DEFAULT_DATASET,
    strict: bool = False,
) -> DataFrame:
    """The whole batch run: clean, snapshot, GeoJSON file, history append,
    and a one-row run summary.

    The snapshot is persisted so the file and the table receive the same
    rows and the same detected_at.  The file is written before the table;
    in strict mode a table failure raises after the file exists.
    """
    from floodscope.operators.clean import clean_observations, require_columns

    require_columns(observations)
    if as_of is None:
        as_of = fetch_instant(observations.agg(F.max("ingested_at").alias("newest")), inputs.ntz_as_utc("newest"))
    as_of_col = inputs.as_instant(as_of)
    lo, hi = snap.requested_window(start, end, as_of_col)
    daily = snap.daily_stats(clean_observations(observations)).persist()
    try:
        window = snap.resolve_window(daily, lo, hi).first()
        eff_start, eff_end, records = window["effective_start"], window["effective_end"], window["rows"]
        stats = snap.province_stats(daily, (eff_start, eff_end))
        snapshot = snap.score_snapshot(stats, centroids, (), min_samples, as_of_col, source_dataset).persist()
        points = snapshot.count()
        path, _ = write_snapshot_file(snapshot, output_dir, eff_start, eff_end) if points else (None, 0)
        inserted, status, error = 0, "disabled", None
        if target is not None:
            try:
                inserted = append_history(snapshot, target)
                status = "ok"
            except Exception as exc:  # a sink failure is reported, or raised when strict
                status, error = "error", f"{type(exc).__name__}: {exc}".splitlines()[0]
                if strict:
                    raise SinkError(error) from exc
        elif strict:
            raise SinkError("strict run without a history target")
        row = (source_dataset, eff_start, eff_end, int(records or 0), int(points), int(inserted), status, error, bool(strict), path)
        snapshot.unpersist()
        return spark.createDataFrame([row], SUMMARY_SCHEMA)
    finally:
        daily.unpersist()


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: HistoryTarget | None = NEW_HISTORY,
    strict: bool = False,
    **params,
) -> DataFrame:
    """Publish the folder's scheduled run.  By default the file and a new history
    table go to a new folder under the work folder; a ``target`` of None disables
    the history, which a strict run does not allow."""
    folder = run_folder(spark, "publish")
    output_dir = output_dir or f"{folder}/output"
    target = target and target.within(folder)
    return publish(
        spark, inputs.observations(spark, data_dir), inputs.centroids(spark, data_dir), output_dir, target, strict=strict, **params
    )


def write_geojson_snapshot(spark: SparkSession, data_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Write the scheduled run's snapshot file; one row (file_name, feature_count)."""
    output_dir = output_dir or f"{run_folder(spark, 'geojson')}"
    summary = publish(
        spark, inputs.observations(spark, data_dir), inputs.centroids(spark, data_dir), output_dir, None, **params
    ).first()
    schema = "file_name string, feature_count bigint"
    if summary["flood_geojson"] is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(summary["flood_geojson"].rsplit("/", 1)[-1], summary["province_points"])], schema)


def append_snapshot_history(
    spark: SparkSession, data_dir: str, target: HistoryTarget | None = NEW_HISTORY, **params
) -> DataFrame:
    """Append the scheduled run's snapshot to a history table, creating it
    when absent; one row with rows_inserted.  By default that is a new table.
    Without a target nothing is computed or opened and no row inserted."""
    n = 0
    if target is not None:
        n = append_history(risk_snapshot(spark, data_dir, **params), target.within(run_folder(spark, "history")))
    return spark.createDataFrame([(n,)], "rows_inserted bigint")


# --------------------------------------------------------------- backfill

LEDGER_SCHEMA = "request_id bigint, status string, rows_appended bigint, finished_at timestamp"


def backfill(
    spark: SparkSession,
    observations: DataFrame,
    centroids: DataFrame,
    requests: DataFrame,
    target: HistoryTarget,
    ledger_path: str,
) -> DataFrame:
    """Run every request's snapshot, append the rows of unfinished requests
    to the history and record a status per request in a ledger.

    All pending requests are computed in one pass over the feed.  A rerun
    skips requests that the ledger lists.  Those it has begun are noted in a
    table beside it; of one begun but not listed (a stop between the writes),
    the rows are appended unless the history already holds them all.  Returns
    the rows of all requests with request_id.
    """
    from floodscope.operators.clean import clean_observations, require_columns

    require_columns(observations)
    daily = snap.daily_stats(clean_observations(observations)).persist()
    windows = snap.request_windows(requests.select(
            "request_id", "start_date", "end_date", "min_samples",
            F.col("as_of").cast("timestamp").alias("as_of"), "source_dataset",
        ), daily).persist()
    rows = snap.request_snapshots(windows, daily, centroids).persist()
    started_path = f"{ledger_path.rstrip('/')}-started"

    def listed(path: str) -> DataFrame:
        known = path_exists(spark, path)
        return spark.read.schema("request_id bigint").parquet(path) if known else spark.createDataFrame([], "request_id bigint")

    done = listed(ledger_path)
    pending = windows.join(done, "request_id", "left_anti")
    ensure_history(spark, target)
    # An earlier run that started but never finished may have appended already.
    begun = rows.join(listed(started_path).join(done, "request_id", "left_anti").distinct(), "request_id", "left_semi")
    present = read_history(spark, target).select(*(F.col(c).alias(f"_{c}") for c in SNAPSHOT_COLUMNS))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SNAPSHOT_COLUMNS))
    missing = begun.join(present, same, "left_anti").select("request_id")
    already = begun.select("request_id").distinct().join(missing, "request_id", "left_anti")

    # Stored first: what follows must not read the history that it appends to.
    folder = run_folder(spark, "backfill_rows")
    rows.join(pending.select("request_id"), "request_id", "left_semi").join(already, "request_id", "left_anti").write.parquet(f"{folder}/rows")
    pending.select("request_id", "status").write.parquet(f"{folder}/requests")
    to_append, pending = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/requests")

    pending.select("request_id").coalesce(1).write.mode("append").parquet(started_path)
    append_history(to_append.select(*SNAPSHOT_COLUMNS), target)
    # Also those of a request that an earlier run appended but did not list.
    present = rows.join(pending.select("request_id"), "request_id", "left_semi")
    per_request = present.groupBy("request_id").agg(F.count(F.lit(1)).alias("appended"))
    finished = pending.join(per_request, "request_id", "left").select(
        "request_id", "status", F.coalesce("appended", F.lit(0)).cast("long").alias("rows_appended"), F.current_timestamp().alias("finished_at")
    )
    finished.coalesce(1).write.mode("append").parquet(ledger_path)
    windows.unpersist()
    daily.unpersist()
    return rows.select("request_id", *SNAPSHOT_COLUMNS)


def backfill_snapshots(
    spark: SparkSession, data_dir: str, target: HistoryTarget = NEW_HISTORY, ledger_path: str | None = None
) -> DataFrame:
    """Backfill the folder's run requests into a history table.  By default a
    new table and ledger go under the work folder."""
    folder = run_folder(spark, "backfill")
    target = target.within(folder)
    ledger_path = ledger_path or f"{folder}/ledger"
    return backfill(
        spark,
        inputs.observations(spark, data_dir),
        inputs.centroids(spark, data_dir),
        read_table(spark, data_dir, "run_requests"),
        target,
        ledger_path,
    )


def restated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested run as it stood at run time beside the same run over the feed as it is now.

    One pass over the readings sums them per province, day and the number of run
    times before their arrival; both versions are added up from these sums.
    """
    requests = read_table(spark, data_dir, "run_requests").withColumn("as_of", F.col("as_of").cast("timestamp"))
    times = sorted(row[0] for row in requests.select(iso_utc_text("as_of")).distinct().collect())

    def steps() -> DataFrame:
        lines = inputs.clean(spark, data_dir).withColumn("step", snap.arrival_step(ntz_as_utc("ingested_at"), times))
        return snap.daily_stats(lines, ("step", "province", "date"))

    key = ("steps", inputs.table_version(spark, data_dir, "observations", "run_requests"))
    stored = inputs.materialise(spark, key, "daily_steps", steps)
    requests = requests.withColumn("step", snap.arrival_step(F.col("as_of"), times))
    return snap.restated_snapshots(requests, stored, inputs.centroids(spark, data_dir))


def publish_and_monitor(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the snapshots of all run requests to a history table of the session's
    catalog, read it back by name and rank the provinces by their current risk.

    ``table`` (``namespace.name``) is created when absent, by default under a new name.
    Every call appends all runs again, which leaves the ranking as it is.
    """
    target = HistoryTarget(table=table or f"floodscope.risk_history_{uuid.uuid4().hex[:12]}")
    requests = read_table(spark, data_dir, "run_requests")
    ledger = f"{run_folder(spark, 'publish_and_monitor')}/ledger"
    backfill(spark, inputs.observations(spark, data_dir), inputs.centroids(spark, data_dir), requests, target, ledger)
    newest = fetch_instant(requests.agg(F.max("as_of").alias("as_of")), F.col("as_of"))
    return current_risk_view(read_history(spark, target), newest).ranking


# ------------------------------------------------------- reference SQL (DuckDB)
# The scheduled run over a folder: as_of is the newest arrival (taken as
# UTC), the requested window the eight days ending on its date, 300 samples.

_AS_OF = "(SELECT max(ingested_at) FROM observations)"
_WINDOW = f"""{_sql.CLEAN_SNAPSHOT},
req AS (SELECT CAST({_AS_OF} AS DATE) - 7 AS requested_start, CAST({_AS_OF} AS DATE) AS requested_end),
win AS (
  SELECT requested_start, requested_end,
    (SELECT count(*) FROM clean WHERE date BETWEEN requested_start AND requested_end) AS n_in,
    (SELECT max(date) FROM clean) AS m
  FROM req),
eff AS (
  SELECT requested_start, requested_end,
    CASE WHEN n_in = 0 AND m IS NOT NULL THEN m - 6 ELSE requested_start END AS effective_start,
    CASE WHEN n_in = 0 AND m IS NOT NULL THEN m ELSE requested_end END AS effective_end,
    n_in = 0 AND m IS NOT NULL AS fallback
  FROM win)"""

WINDOW_OR_LATEST_SQL = f"""WITH {_WINDOW}
SELECT requested_start, requested_end, effective_start, effective_end,
  (SELECT count(*) FROM clean, eff e2 WHERE date BETWEEN e2.effective_start AND e2.effective_end) AS rows, fallback
FROM eff"""

_STATS = f"""{_WINDOW},
stats AS (
  SELECT province, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events, avg(rainfall_mm) AS rainfall_mm_mean,
    avg(water_level_m) AS water_level_m_mean, avg(temperature_c) AS temperature_c_mean,
    avg(humidity_percent) AS humidity_percent_mean, min(date) AS event_start, max(date) AS event_end
  FROM clean, eff WHERE date BETWEEN eff.effective_start AND eff.effective_end GROUP BY province)"""

PROVINCE_STATS_SQL = f"WITH {_STATS} SELECT * FROM stats"


def _score_sql(stats: str, keys: list[str], min_samples: str, detected_at: str, source: str) -> str:
    """SQL scoring a stats relation per run key (same rules as score_snapshot)."""
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    kcols = "".join(f"{k}, " for k in keys)
    bounds = ", ".join(
        f"min({c}) OVER ({part}) AS {c}_lo, max({c}) OVER ({part}) AS {c}_hi"
        for c in ("rainfall_mm_mean", "water_level_m_mean", "humidity_percent_mean")
    )
    n = {c: _sql.scaled(c, f"{c}_lo", f"{c}_hi", False) for c in ("rainfall_mm_mean", "water_level_m_mean", "humidity_percent_mean")}
    score = _sql.clip01(
        f"0.4 * {n['water_level_m_mean']} + 0.3 * {n['rainfall_mm_mean']} + 0.2 * flood_rate + 0.1 * {n['humidity_percent_mean']}"
    )
    return f"""kept AS (SELECT *, flood_events / sample_count AS flood_rate FROM {stats} WHERE sample_count >= {min_samples}),
normed AS (SELECT *, {bounds} FROM kept)
SELECT {kcols}n.province, sample_count, flood_events, flood_rate, rainfall_mm_mean, water_level_m_mean, temperature_c_mean,
  humidity_percent_mean, {score} AS risk_score, event_start, event_end, {detected_at} AS detected_at,
  {source} AS source_dataset, struct_pack(lon := c.lon, lat := c.lat) AS geometry
FROM normed n JOIN centroids c ON n.province = c.province"""


RISK_SNAPSHOT_SQL = f"""WITH {_STATS},
{_score_sql("stats", [], "300", f"timezone('UTC', {_AS_OF})", "'observations.parquet'")}"""

_DAILY = f"""{_sql.CLEAN_SNAPSHOT},
daily AS (
  SELECT province, date, count(*) AS n, sum(is_flood) AS floods, sum(rainfall_mm) AS r_s, count(rainfall_mm) AS r_c,
    sum(water_level_m) AS w_s, count(water_level_m) AS w_c, sum(temperature_c) AS t_s, count(temperature_c) AS t_c,
    sum(humidity_percent) AS h_s, count(humidity_percent) AS h_c
  FROM clean GROUP BY province, date)"""


def _stats_from(rel: str, keys: list[str]) -> str:
    k = ", ".join(keys + ["province"])
    return f"""SELECT {k}, sum(n)::BIGINT AS sample_count, sum(floods)::BIGINT AS flood_events,
    CASE WHEN sum(r_c) > 0 THEN sum(r_s) / sum(r_c) END AS rainfall_mm_mean,
    CASE WHEN sum(w_c) > 0 THEN sum(w_s) / sum(w_c) END AS water_level_m_mean,
    CASE WHEN sum(t_c) > 0 THEN sum(t_s) / sum(t_c) END AS temperature_c_mean,
    CASE WHEN sum(h_c) > 0 THEN sum(h_s) / sum(h_c) END AS humidity_percent_mean,
    min(date) AS event_start, max(date) AS event_end
  FROM {rel} GROUP BY {k}"""


def _periodic_sql(key: str, expr: str) -> str:
    return f"""WITH {_DAILY},
members AS (SELECT *, {expr} AS {key} FROM daily),
pstats AS ({_stats_from("members", [key])}),
{_score_sql("pstats", [key], "300", f"timezone('UTC', {_AS_OF})", "'observations.parquet'")}"""


DAILY_RISK_SNAPSHOTS_SQL = _periodic_sql("day", "date")
WEEKLY_RISK_SNAPSHOTS_SQL = _periodic_sql("week_start", "CAST(date_trunc('week', date) AS DATE)")
MONTHLY_RISK_SNAPSHOTS_SQL = _periodic_sql("month_start", "CAST(date_trunc('month', date) AS DATE)")
TRAILING_WINDOW_SNAPSHOTS_SQL = f"""WITH {_DAILY},
days AS (SELECT DISTINCT date AS run_day FROM daily),
members AS (SELECT d.*, r.run_day FROM daily d JOIN days r ON d.date BETWEEN r.run_day - 7 AND r.run_day),
pstats AS ({_stats_from("members", ["run_day"])}),
{_score_sql("pstats", ["run_day"], "300", "timezone('UTC', CAST(n.run_day + 1 AS TIMESTAMP))", "'observations.parquet'")}"""
PER_FILE_RISK_SNAPSHOTS_SQL = f"""WITH {_sql.CLEAN_SNAPSHOT},
fdaily AS (
  SELECT source_file, province, date, count(*) AS n, sum(is_flood) AS floods, sum(rainfall_mm) AS r_s, count(rainfall_mm) AS r_c,
    sum(water_level_m) AS w_s, count(water_level_m) AS w_c, sum(temperature_c) AS t_s, count(temperature_c) AS t_c,
    sum(humidity_percent) AS h_s, count(humidity_percent) AS h_c
  FROM clean GROUP BY source_file, province, date),
members AS (SELECT * FROM fdaily f WHERE date >= (SELECT max(date) FROM fdaily g WHERE g.source_file = f.source_file) - 6),
pstats AS ({_stats_from("members", ["source_file"])}),
{_score_sql("pstats", ["source_file"], "300", f"timezone('UTC', {_AS_OF})", "n.source_file")}"""
BACKFILL_SNAPSHOTS_SQL = f"""WITH {_DAILY},
totals AS (SELECT date, sum(n) AS n FROM daily GROUP BY date),
req AS (
  SELECT request_id, min_samples, as_of, source_dataset,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN start_date ELSE CAST(timezone('UTC', as_of) AS DATE) - 7 END AS rs,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN end_date ELSE CAST(timezone('UTC', as_of) AS DATE) END AS re
  FROM run_requests),
valid AS (
  SELECT r.*, (SELECT coalesce(sum(n), 0) FROM totals t WHERE t.date BETWEEN r.rs AND r.re) AS n_in,
    (SELECT max(date) FROM totals) AS m
  FROM req r WHERE rs <= re),
eff AS (
  SELECT request_id, min_samples, as_of, source_dataset,
    CASE WHEN n_in = 0 AND m IS NOT NULL THEN m - 6 ELSE rs END AS es,
    CASE WHEN n_in = 0 AND m IS NOT NULL THEN m ELSE re END AS ee
  FROM valid),
members AS (SELECT d.*, e.request_id FROM daily d JOIN eff e ON d.date BETWEEN e.es AND e.ee),
pstats0 AS ({_stats_from("members", ["request_id"])}),
pstats AS (SELECT p.*, e.min_samples AS _min, e.as_of AS _as_of, e.source_dataset AS _src FROM pstats0 p JOIN eff e USING (request_id)),
{_score_sql("pstats", ["request_id"], "_min", "n._as_of", "n._src")}"""
APPEND_SNAPSHOT_HISTORY_SQL = f"""WITH snap AS ({RISK_SNAPSHOT_SQL}) SELECT count(*) AS rows_inserted FROM snap"""

# Each version of a request: the daily figures of the lines it knows, its own window and fallback.
_RESTATED = f"""{_sql.CLEAN_SNAPSHOT},
asked AS (
  SELECT request_id, min_samples, as_of,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN start_date ELSE CAST(timezone('UTC', as_of) AS DATE) - 7 END AS rs,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN end_date ELSE CAST(timezone('UTC', as_of) AS DATE) END AS re
  FROM run_requests),
known AS (
  SELECT v.version, a.*, c.* FROM asked a CROSS JOIN (VALUES ('then'), ('now')) v(version)
  JOIN clean c ON rs <= re AND (v.version = 'now' OR c.ingested_at <= timezone('UTC', a.as_of))),
spans AS (
  SELECT version, request_id, max(date) AS latest, count(*) FILTER (WHERE date BETWEEN rs AND re) AS n_in FROM known GROUP BY ALL),
rstats AS (
  SELECT k.version, k.request_id, k.province, any_value(k.min_samples) AS _min, count(*) AS sample_count, sum(is_flood)::BIGINT AS flood_events,
    avg(rainfall_mm) AS rainfall_mm_mean, avg(water_level_m) AS water_level_m_mean, avg(temperature_c) AS temperature_c_mean,
    avg(humidity_percent) AS humidity_percent_mean, min(date) AS event_start, max(date) AS event_end
  FROM known k JOIN spans s USING (version, request_id)
  WHERE CASE WHEN n_in > 0 THEN date BETWEEN rs AND re ELSE date >= latest - 6 END GROUP BY k.version, k.request_id, k.province)"""
RESTATED_SNAPSHOTS_SQL = f"""WITH scores AS (
  WITH {_RESTATED}, {_score_sql("rstats", ["version", "request_id"], "_min", "NULL", "NULL")})
SELECT request_id, province, t.sample_count AS samples_then, n.sample_count AS samples_now, t.flood_rate AS flood_rate_then,
  n.flood_rate AS flood_rate_now, t.risk_score AS risk_score_then, n.risk_score AS risk_score_now
FROM (SELECT * FROM scores WHERE version = 'then') t FULL JOIN (SELECT * FROM scores WHERE version = 'now') n USING (request_id, province)"""
