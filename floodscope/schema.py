"""Required columns, output schemas and the tunable constants of the scores."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every observation feed must carry (names are case-sensitive).
OBSERVATION_REQUIRED = (
    "date",
    "province",
    "rainfall_mm",
    "water_level_m",
    "temperature_c",
    "humidity_percent",
    "is_flood",
)

MEASURES = ("rainfall_mm", "water_level_m", "temperature_c", "humidity_percent")

# Columns of the raw feed, in table order.
RAW_COLUMNS = (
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
)

POINT_TYPE = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

# The 14 columns of a province risk snapshot, in table order.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("sample_count", T.LongType()),
        T.StructField("flood_events", T.LongType()),
        T.StructField("flood_rate", T.DoubleType()),
        T.StructField("rainfall_mm_mean", T.DoubleType()),
        T.StructField("water_level_m_mean", T.DoubleType()),
        T.StructField("temperature_c_mean", T.DoubleType()),
        T.StructField("humidity_percent_mean", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("event_start", T.DateType()),
        T.StructField("event_end", T.DateType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("source_dataset", T.StringType()),
        T.StructField("geometry", POINT_TYPE),
    ]
)
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT_SCHEMA.fields)
SNAPSHOT_PROPERTIES = SNAPSHOT_COLUMNS[:-1]

# What the current-state views need from a snapshot table.
CURRENT_RISK_REQUIRED = (
    "province",
    "sample_count",
    "flood_events",
    "flood_rate",
    "rainfall_mm_mean",
    "water_level_m_mean",
    "risk_score",
    "event_start",
    "event_end",
    "detected_at",
    "geometry",
)

# Province risk score: weights on the normalised province means and the
# raw flood rate.  Temperature is not used.
PROVINCE_WEIGHTS = {
    "water_level_m_mean": 0.40,
    "rainfall_mm_mean": 0.30,
    "flood_rate": 0.20,
    "humidity_percent_mean": 0.10,
}

# Event (per reading) risk score: weights on the normalised measures and the
# reading's own flood flag.
EVENT_WEIGHTS = {
    "water_level_m": 0.42,
    "rainfall_mm": 0.30,
    "is_flood": 0.15,
    "humidity_percent": 0.08,
    "temperature_c": 0.05,
}

# A measure whose max - min is below this is treated as constant.
DEGENERATE_RANGE = 1e-9

HIGH_RISK_THRESHOLD = 0.70
TOP_RISK_COUNT = 5
DEFAULT_MIN_SAMPLES = 300
DEFAULT_WINDOW_DAYS = 8  # requested window: the 8 days ending on the run date
FALLBACK_WINDOW_DAYS = 7  # fallback window: the last 7 days holding data
DEFAULT_LOOKBACK_DAYS = 90
DEFAULT_MAX_POINTS = 15000
DEFAULT_SEED = 42

# Jitter around a province centroid, in degrees, and the map's bounding box.
JITTER_SIGMA_LON = 0.12
JITTER_SIGMA_LAT = 0.10
LON_BOUNDS = (97.0, 106.0)
LAT_BOUNDS = (5.0, 21.0)

# Colour ramp of the risk score: (score, r, g, b) stops, interpolated linearly.
RISK_COLOR_STOPS = (
    (0.00, 245, 240, 24),
    (0.25, 122, 233, 28),
    (0.50, 42, 201, 92),
    (0.75, 64, 150, 205),
    (1.00, 120, 76, 190),
)

# Marker geometry: radius in metres, opacity and border width per score.
EVENT_MARKER = {"radius": (500, 2200), "alpha": (70, 110), "alpha_flood": 45,
                "alpha_clip": (70, 230), "border": (100, 90)}
PROVINCE_MARKER = {"radius": (4500, 18000), "alpha": (160, 90), "border": (110, 120)}

# Text a CSV writer uses for a missing value; after stripping outer white
# space such a province becomes null.  "Nan" (a real province) is not one.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TRUE_TOKENS = ("True", "true", "TRUE")
FALSE_TOKENS = ("False", "false", "FALSE")

GEOJSON_NAME_PATTERN = r"^flood_risk_.*\.geojson$"
