"""The cleaning rules written as DuckDB SQL fragments.

The reference SQL of the jobs (``*_SQL`` constants beside each job) is
built from these, so every statement applies exactly the same parsing
rules as the Spark operators.  Tables are referred to by name.
"""

from __future__ import annotations

from floodscope.functions.parsing import DATE_PATTERN, NUMBER_PATTERN, WHITESPACE_CHARS
from floodscope.schema import FALSE_TOKENS, NULL_TOKENS, TRUE_TOKENS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_quote(v) for v in values)


WS = _quote(WHITESPACE_CHARS)
NUM = _quote(NUMBER_PATTERN.strip("^$"))
DATE_RE = _quote(DATE_PATTERN.strip("^$"))


def strip(col: str) -> str:
    return f"trim({col}, {WS})"


def number(col: str) -> str:
    s = strip(col)
    v = f"(CASE WHEN regexp_full_match({s}, {NUM}) THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def flag(col: str) -> str:
    s = strip(col)
    v = f"(CASE WHEN {s} IN ({_list(TRUE_TOKENS)}) THEN 1.0 WHEN {s} IN ({_list(FALSE_TOKENS)}) THEN 0.0 ELSE {number(col)} END)"
    return f"(CASE WHEN {v} >= 1 THEN 1 WHEN {v} IS NOT NULL THEN 0 END)"


def province(col: str = "province") -> str:
    s = strip(col)
    return f"(CASE WHEN {s} = '' OR {s} IN ({_list(NULL_TOKENS)}) THEN NULL ELSE {s} END)"


def timestamp(col: str = "date") -> str:
    return f"(CASE WHEN regexp_full_match({col}, {DATE_RE}) THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END)"


TYPED = f"""typed AS (
  SELECT obs_id, {timestamp()} AS ts, {province()} AS province,
    {number('rainfall_mm')} AS rainfall_mm, {number('water_level_m')} AS water_level_m,
    {number('temperature_c')} AS temperature_c, {number('humidity_percent')} AS humidity_percent,
    {flag('is_flood')} AS is_flood, source_file, ingested_at, remarks
  FROM observations)"""

CLEAN_SNAPSHOT = f"""{TYPED},
clean AS (
  SELECT obs_id, CAST(ts AS DATE) AS date, province, rainfall_mm, water_level_m, temperature_c,
    humidity_percent, is_flood, source_file, ingested_at, remarks
  FROM typed
  WHERE ts IS NOT NULL AND province IS NOT NULL AND rainfall_mm IS NOT NULL
    AND water_level_m IS NOT NULL AND is_flood IS NOT NULL)"""

CLEAN_EVENT = f"""{TYPED},
clean_event AS (
  SELECT obs_id, ts AS date, province, rainfall_mm, water_level_m, temperature_c,
    humidity_percent, is_flood, source_file, ingested_at, remarks
  FROM typed
  WHERE ts IS NOT NULL AND province IS NOT NULL AND rainfall_mm IS NOT NULL
    AND water_level_m IS NOT NULL AND is_flood IS NOT NULL AND humidity_percent IS NOT NULL)"""


def clip01(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IS NULL THEN NULL WHEN ({expr}) < 0 THEN 0.0 WHEN ({expr}) > 1 THEN 1.0 ELSE ({expr}) END)"


def scaled(x: str, lo: str, hi: str, empty_is_zero: bool) -> str:
    cond = f"({hi} - {lo}) < 1e-9"
    if empty_is_zero:
        cond = f"{hi} IS NULL OR {cond}"
    return f"(CASE WHEN {cond} THEN 0.0 ELSE ({x} - {lo}) / ({hi} - {lo}) END)"


# The scored population: event-profile rows with a centroid, scored with
# the event formula.  Jitter uses the keyed MD5 uniforms of the Spark side.
def _uniform(tag: str, seed: int = 42) -> str:
    h = f"CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT)"
    return f"(({h} + 0.5) / 4294967296.0)"


def _clamp(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END)"


_R = f"sqrt(-2.0 * ln({_uniform('u1')}))"
_A = f"(2.0 * pi() * {_uniform('u2')})"

SCORED = f"""{CLEAN_EVENT},
mapped AS (
  SELECT e.*, c.lon AS lon_center, c.lat AS lat_center
  FROM clean_event e JOIN centroids c ON e.province = c.province),
bounds AS (
  SELECT min(rainfall_mm) AS r_lo, max(rainfall_mm) AS r_hi, min(water_level_m) AS w_lo, max(water_level_m) AS w_hi,
    min(humidity_percent) AS h_lo, max(humidity_percent) AS h_hi, min(temperature_c) AS t_lo, max(temperature_c) AS t_hi
  FROM mapped),
scored AS (
  SELECT obs_id, date, province, rainfall_mm, water_level_m, temperature_c, humidity_percent, is_flood,
    source_file, ingested_at, remarks, lon_center, lat_center,
    {_clamp(f"lon_center + 0.12 * ({_R} * cos({_A}))", 97.0, 106.0)} AS lon,
    {_clamp(f"lat_center + 0.1 * ({_R} * sin({_A}))", 5.0, 21.0)} AS lat,
    {clip01(" + ".join([
        "0.42 * " + scaled("water_level_m", "w_lo", "w_hi", True),
        "0.3 * " + scaled("rainfall_mm", "r_lo", "r_hi", True),
        "0.15 * is_flood",
        "0.08 * " + scaled("humidity_percent", "h_lo", "h_hi", True),
        "0.05 * " + scaled("temperature_c", "t_lo", "t_hi", True),
    ]))} AS event_risk_score,
    CAST(date AS DATE) AS event_date, CAST(hour(date) AS INTEGER) AS event_hour,
    strftime(date, '%Y-%m-%d %H:%M') AS event_time_label
  FROM mapped, bounds)"""


def rint_round(expr: str, digits: int) -> str:
    return f"round_even({expr}, {digits})"


def rgb(score: str) -> dict[str, str]:
    """r, g, b of the colour ramp, NULL for a NULL score."""
    from floodscope.schema import RISK_COLOR_STOPS

    s = f"(CASE WHEN {score} < 0 THEN 0.0 WHEN {score} > 1 THEN 1.0 ELSE {score} END)"
    out = {}
    for i, name in enumerate(("r", "g", "b"), start=1):
        parts = []
        for lo, hi in zip(RISK_COLOR_STOPS[:-1], RISK_COLOR_STOPS[1:]):
            value = f"({float(lo[i])} + ({hi[i] - lo[i]}) * (({s} - {lo[0]}) / {hi[0] - lo[0]}))"
            parts.append(f"WHEN {s} <= {hi[0]} THEN {value}")
        out[name] = f"CAST(round_even(CASE {' '.join(parts)} END, 0) AS INTEGER)"
    return out


def risk_label(score: str) -> str:
    return f"(CASE WHEN {score} IS NOT NULL THEN printf('%.1f%%', round_even({score} * 100.0, 1)) END)"
