"""Cleaning the raw feed: required columns, typed profiles, quarantine, dedup.

Two cleaning profiles exist.  The snapshot profile keeps the day of a
reading and tolerates a missing humidity; the event profile keeps the time
of day and requires humidity.  Both are pure projections and filters (no
shuffle), so they fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodscope.functions.parsing import (
    binarize,
    finite,
    flag_candidate,
    null_tokens,
    number_candidate,
    parse_timestamp,
    strip_outer,
)
from floodscope.operators.repeats import split_repeats
from floodscope.schema import MEASURES, OBSERVATION_REQUIRED

SNAPSHOT = "snapshot"
EVENT = "event"


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; ``missing`` lists them sorted."""

    def __init__(self, missing: list[str], what: str = "table"):
        self.missing = missing
        super().__init__(f"{what} is missing required columns: {', '.join(missing)}")


def missing_columns(df: DataFrame, required: Iterable[str] = OBSERVATION_REQUIRED) -> list[str]:
    """Required names absent from the schema, sorted; reads no rows."""
    present = set(df.columns)
    return sorted(c for c in set(required) if c not in present)


def require_columns(
    df: DataFrame, required: Iterable[str] = OBSERVATION_REQUIRED, what: str = "observations"
) -> DataFrame:
    """Fail before any row is read when a required column is absent."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing, what)
    return df


def column_check(df: DataFrame, required: Iterable[str] = OBSERVATION_REQUIRED) -> DataFrame:
    """One row (missing array<string>, ok boolean) describing the required-column check."""
    missing = missing_columns(df, required)
    schema = T.StructType(
        [
            T.StructField("missing", T.ArrayType(T.StringType()), False),
            T.StructField("ok", T.BooleanType(), False),
        ]
    )
    return df.sparkSession.createDataFrame([(missing, not missing)], schema)


def _typed(df: DataFrame, profile: str) -> DataFrame:
    """The raw rows with typed values, each parsed once.

    Stage one computes the expensive parts (pattern checks, casts, trims);
    stage two only compares and branches on them.  Spark keeps the stages
    apart because stage-one values are referenced more than once.
    """
    stage1 = df.withColumns(
        {
            "_t": parse_timestamp("date"),
            "_p": strip_outer("province"),
            "_f": flag_candidate("is_flood"),
            **{f"_{m}": number_candidate(m) for m in MEASURES},
        }
    )
    time = F.to_date("_t") if profile == SNAPSHOT else F.col("_t")
    typed = {"date": time, "province": null_tokens(F.col("_p")), "is_flood": binarize(F.col("_f"))}
    typed.update({m: finite(F.col(f"_{m}")) for m in MEASURES})
    return stage1.withColumns({f"_typed_{k}": v for k, v in typed.items()})


def filter_once(df: DataFrame, cond, parsed: list[str]) -> DataFrame:
    """Filter without letting the optimizer push the condition below the
    parsing projection (which would parse every value twice): the ``parsed``
    columns pass through a one-element ``inline``, which predicates cannot
    cross.  The others stay outside, so unused ones are never read."""
    row = F.struct(*[F.col(c) for c in parsed])
    others = [F.col(c) for c in df.columns if c not in parsed]
    return df.select(*others, F.inline(F.array(row))).where(cond).select(*df.columns)


def required_for(profile: str) -> tuple[str, ...]:
    base = ("date", "province", "rainfall_mm", "water_level_m", "is_flood")
    return base + ("humidity_percent",) if profile == EVENT else base


def clean_observations(df: DataFrame, profile: str = SNAPSHOT) -> DataFrame:
    """Typed readings under a cleaning profile; repeats are kept.

    date becomes a DATE (snapshot) or TIMESTAMP_NTZ (event), province is
    stripped with missing tokens nulled, measures become finite doubles and
    the flag 0/1.  Rows lacking a required value are dropped; other columns
    pass through unchanged and in place.
    """
    require_columns(df)
    typed = _typed(df, profile)
    names = {"date", "province", "is_flood", *MEASURES}
    out = typed.select([F.col(f"_typed_{c}").alias(c) if c in names else F.col(c) for c in df.columns])
    cond = None
    for c in required_for(profile):
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return filter_once(out, cond, [c for c in df.columns if c in names])


def parsed_checks(df: DataFrame) -> DataFrame:
    """The raw rows with one boolean per cleaning rule, named ``bad_<column>``
    (true when the value is NULL after parsing), plus the cleaned province."""
    require_columns(df)
    typed = _typed(df, SNAPSHOT)
    checks = {
        "clean_province": F.col("_typed_province"),
        "bad_date": F.col("_typed_date").isNull(),
        "bad_province": F.col("_typed_province").isNull(),
        "bad_rainfall": F.col("_typed_rainfall_mm").isNull(),
        "bad_water_level": F.col("_typed_water_level_m").isNull(),
        "bad_temperature": F.col("_typed_temperature_c").isNull(),
        "bad_humidity": F.col("_typed_humidity_percent").isNull(),
        "bad_flag": F.col("_typed_is_flood").isNull(),
    }
    return typed.select(*df.columns, *[v.alias(k) for k, v in checks.items()])


_REASONS = (
    ("bad_date", "unparseable date"),
    ("bad_province", "missing province"),
    ("bad_rainfall", "bad rainfall_mm"),
    ("bad_water_level", "bad water_level_m"),
    ("bad_flag", "bad is_flood"),
)


def quarantine_rejected(df: DataFrame, profile: str = SNAPSHOT) -> DataFrame:
    """Raw rows the cleaning profile drops, unchanged, with a ``reason``."""
    checks = parsed_checks(df)
    reasons = list(_REASONS)
    if profile == EVENT:
        reasons.append(("bad_humidity", "missing humidity_percent"))
    rejected = None
    for flag, _ in reasons:
        rejected = F.col(flag) if rejected is None else rejected | F.col(flag)
    reason = F.concat_ws("; ", *[F.when(F.col(flag), F.lit(text)) for flag, text in reasons])
    return filter_once(checks, rejected, [c for c in checks.columns if c not in df.columns]).select(*df.columns, reason.alias("reason"))


DEDUP_ORDER = (
    "ingested_at",
    "source_file",
    "date",
    "province",
    "rainfall_mm",
    "water_level_m",
    "temperature_c",
    "humidity_percent",
    "is_flood",
    "remarks",
)


def dedup_observations(df: DataFrame) -> DataFrame:
    """One raw line per obs_id: the first delivered (earliest ingested_at,
    then the remaining columns ascending, nulls first, text by code point).

    Readings delivered once pass through without a shuffle.  The first of the others
    is a ``min`` of a struct, an aggregate Spark combines map-side: however many copies
    one reading has, each task ships at most one row per obs_id into the shuffle.
    """
    once, repeated = split_repeats(df, ["obs_id"])
    order = [c for c in DEDUP_ORDER if c in df.columns]
    rest = [c for c in df.columns if c not in order and c != "obs_id"]
    best = F.min(F.struct(*order, *rest)).alias("_first")
    first = repeated.groupBy("obs_id").agg(best).select("obs_id", *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != "obs_id"])
    return once.unionByName(first)
