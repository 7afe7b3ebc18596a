"""Feed monitoring: per-file quality, repeated deliveries, lateness and
province spellings.

All reports are aggregates with map-side combining; multi-level reports
aggregate first on the finer key so the coarser level sees few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodscope.functions.parsing import parse_timestamp, strip_outer
from floodscope.operators.clean import EVENT, SNAPSHOT, parsed_checks, require_columns, required_for
from floodscope.operators.repeats import split_repeats
from floodscope.schema import OBSERVATION_REQUIRED

_BAD = ("bad_date", "bad_province", "bad_rainfall", "bad_water_level", "bad_temperature", "bad_humidity", "bad_flag")
_RULE = {
    "date": "bad_date",
    "province": "bad_province",
    "rainfall_mm": "bad_rainfall",
    "water_level_m": "bad_water_level",
    "humidity_percent": "bad_humidity",
    "is_flood": "bad_flag",
}


def _kept(profile: str):
    cond = None
    for c in required_for(profile):
        ok = ~F.col(_RULE[c])
        cond = ok if cond is None else cond & ok
    return cond


def data_quality_by_file(raw: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per source_file: lines, failures per cleaning rule, unknown provinces
    and lines kept by each cleaning profile."""
    names = centroids.select(F.col("province").alias("clean_province"), F.lit(True).alias("_mapped"))
    checks = parsed_checks(raw).join(names, "clean_province", "left")
    unknown = F.col("clean_province").isNotNull() & F.col("_mapped").isNull()
    return checks.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[F.count_if(F.col(b)).cast("long").alias(b) for b in _BAD],
        F.count_if(unknown).cast("long").alias("unknown_province"),
        F.count_if(_kept(SNAPSHOT)).cast("long").alias("kept_snapshot"),
        F.count_if(_kept(EVENT)).cast("long").alias("kept_event"),
    )


_VALUE_COLS = ("date", "province", "rainfall_mm", "water_level_m", "temperature_c", "humidity_percent", "is_flood")


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """obs_ids delivered on two or more lines: copies, files, arrival span,
    exact copies and whether all copies agree on their values.

    Lines whose obs_id occurs once are left out before the shuffle.  First level: one
    row per distinct full line (copies collapse map-side); second level: per obs_id over
    those few rows.
    """
    _, repeated = split_repeats(raw, ["obs_id"])
    lines = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    values = F.struct(*[F.col(c) for c in _VALUE_COLS])
    per_id = lines.groupBy("obs_id").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("exact_copies"),
        (F.count_distinct(values) <= 1).alias("same_values"),
    )
    return per_id.where(F.col("copies") >= 2)


def late_readings(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per source_file: how late parseable readings arrive."""
    ts = parse_timestamp("date")
    delay_us = F.timestamp_diff("MICROSECOND", ts, F.col("ingested_at"))
    rows = raw.select("source_file", (delay_us / F.lit(3.6e9)).alias("delay_h")).where(F.col("delay_h").isNotNull())
    agg = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("delay_h") > late_hours).cast("long").alias("late_rows"),
        F.max("delay_h").alias("max_delay_hours"),
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def unknown_provinces(clean: DataFrame, centroids: DataFrame) -> DataFrame:
    """Cleaned province names with no centroid, with rows, first and last day
    and the centroid name they equal ignoring case."""
    per_name = clean.groupBy("province").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    unknown = per_name.join(centroids.select("province"), "province", "left_anti")
    lower = centroids.groupBy(F.lower("province").alias("_lower")).agg(F.min("province").alias("case_match"))
    return unknown.withColumn("_lower", F.lower("province")).join(lower, "_lower", "left").select(
        "province", "rows", "first_day", "last_day", "case_match"
    )


def province_variants(raw: DataFrame, centroids: DataFrame) -> DataFrame:
    """Raw spellings that equal a centroid name after stripping outer white
    space and lower-casing, but not exactly; ``kept`` tells whether
    stripping alone recovers the name."""
    per_value = raw.where(F.col("province").isNotNull()).groupBy(F.col("province").alias("raw_value")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    names = centroids.select(F.col("province"), F.lower("province").alias("_key"))
    exact = centroids.select(F.col("province").alias("raw_value"))
    candidates = per_value.join(exact, "raw_value", "left_anti").withColumn(
        "_key", F.lower(strip_outer("raw_value"))
    )
    matched = candidates.join(names, "_key", "inner")
    return matched.select(
        "raw_value", "province", "rows", (strip_outer("raw_value") == F.col("province")).alias("kept")
    )


COPIES_AT_ONCE = 10_000


def numbered_lines(raw: DataFrame) -> DataFrame:
    """The seven feed columns of each line and ``line_number``, a running number among
    identical lines.

    Lines that occur once pass through without a shuffle.  The others are counted, which
    Spark combines before the shuffle, and then written out again from their count: no
    task has to sort or number them.
    """
    once, repeated = split_repeats(require_columns(raw).select(*OBSERVATION_REQUIRED), OBSERVATION_REQUIRED)
    counted = repeated.groupBy(*OBSERVATION_REQUIRED).agg(F.count(F.lit(1)).alias("_copies"))
    block = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE))).alias("_first")
    blocks = counted.select(*OBSERVATION_REQUIRED, "_copies", block)
    last = F.least("_copies", F.col("_first") + COPIES_AT_ONCE)
    number = F.explode(F.sequence(F.col("_first") + 1, last)).alias("line_number")
    return once.withColumn("line_number", F.lit(1).cast("long")).unionByName(blocks.select(*OBSERVATION_REQUIRED, number))


def line_id(line: Column) -> Column:
    """An id for a line of a feed that carries none: a digest of its seven values, the
    fields of ``line``, and its ``line_number``.  It doesn't depend on how lines are
    ordered or split into files."""
    return F.concat_ws("-", F.sha2(F.to_json(line, {"ignoreNullFields": "false"}), 256), "line_number")


def identified_lines(raw: DataFrame) -> DataFrame:
    """The seven feed columns of each line with its ``line_id`` as ``obs_id``."""
    return numbered_lines(raw).select(line_id(F.struct(*OBSERVATION_REQUIRED)).alias("obs_id"), *OBSERVATION_REQUIRED)
