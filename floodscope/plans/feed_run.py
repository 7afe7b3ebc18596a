"""A whole run from plain CSV feed files, which hold readings but no reading ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.parsing import parse_timestamp
from floodscope.functions.timeutil import fetch_instant, ntz_as_utc
from floodscope.operators.clean import EVENT, clean_observations
from floodscope.operators.events import SCORED_COLUMNS, mapped_events
from floodscope.operators.feed import line_id, numbered_lines
from floodscope.plans import inputs
from floodscope.plans.drilldown import drilldown
from floodscope.plans.snapshots import publish
from floodscope.schema import DEFAULT_SEED, OBSERVATION_REQUIRED
from floodscope.session import run_folder
from floodscope.sources.history import NEW_HISTORY, HistoryTarget
from floodscope.sources.tables import scan_observations_csv

FEED_SCORED_COLUMNS = ("row_id", *(c for c in SCORED_COLUMNS if c not in ("obs_id", "source_file", "ingested_at", "remarks")))


@dataclass
class FeedRun:
    """What a run delivers: scored readings, the publishing summary and the ranking
    of the drill-down, whose other tables lie beside it in ``view_dir``."""

    scored: DataFrame
    summary: DataFrame
    ranking: DataFrame
    view_dir: str


def run_csv_feed(
    spark: SparkSession,
    path: str,
    centroids: DataFrame,
    output_dir: str | None = None,
    target: HistoryTarget | None = NEW_HISTORY,
    as_of=None,
    seed: int = DEFAULT_SEED,
    snapshot: dict | None = None,
    selection: dict | None = None,
) -> FeedRun:
    """Score and place every reading of the CSV file or folder ``path``, publish the
    province snapshot and answer one drill-down selection.

    ``row_id`` takes the place of a reading id, also for the map positions and the
    sample of plotted readings, so results are the same however the lines are ordered
    or split into files.  ``as_of`` defaults to the latest reading time, taken as UTC.
    ``snapshot`` and ``selection`` hold further parameters of ``publish`` and
    ``drilldown``.
    """
    folder = run_folder(spark, "feed_run")
    numbered_lines(scan_observations_csv(spark, path)).write.parquet(f"{folder}/lines")
    numbered = spark.read.parquet(f"{folder}/lines")
    lines = numbered.select(*OBSERVATION_REQUIRED)
    if as_of is None:
        as_of = fetch_instant(lines.agg(F.max(parse_timestamp("date")).alias("latest")), ntz_as_utc("latest"))
    options = {"source_dataset": path.rstrip("/").rsplit("/", 1)[-1], **(snapshot or {})}
    target = target and target.within(folder)
    summary = publish(spark, lines, centroids, output_dir or f"{folder}/output", target, as_of=as_of, **options)

    # The text of each line is stored beside its values: it takes a fraction of the
    # room of the id, which is derived from it where it is read.
    texts = numbered.withColumn("line", F.struct(*OBSERVATION_REQUIRED))
    mapped = mapped_events(clean_observations(texts, EVENT), centroids)
    scored = inputs.scored_on_read(mapped, f"{folder}/mapped", seed, line_id(F.col("line"))).drop("line", "line_number")
    view_dir = f"{folder}/drilldown"
    view = drilldown(scored, seed=seed, keep=inputs.keep_in(spark, view_dir), **(selection or {}))
    ranking = inputs.store_view(spark, view, view_dir)
    return FeedRun(scored.withColumnRenamed("obs_id", "row_id").select(*FEED_SCORED_COLUMNS), summary, ranking, view_dir)
