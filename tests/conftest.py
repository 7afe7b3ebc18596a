import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Without spark.checkpoint.dir, a local session's jobs use a private
    # temporary folder (floodscope.session.work_dir).
    session = (
        SparkSession.builder.master("local[4]")
        .appName("floodscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


# A hand-checkable feed.  All rows are made up for the tests.
GOLDEN_ROWS = [
    ("2024-01-01 06:00:00", "Bangkok", "10", "1.0", "30", "60", "0"),
    ("2024-01-02 06:00:00", " Bangkok ", "30", "3.0", "32", "80", "1"),
    ("2024-01-01 12:00:00", "Nan", "50", "4.0", "", "90", "2"),
    ("2024-01-07 23:30:00", "Nan", "70", "6.0", "26", "", "1"),
    ("2024-01-03 00:00:00", "Atlantis", "90", "9.0", "28", "95", "1"),
    ("2024-01-04 00:00:00", "Atlantis", "110", "11.0", "28", "85", "0.9"),
    ("2024-01-02 18:00:00", "Phrae", "500", "20.0", "25", "99", "-1"),
    ("2024-01-20 09:00:00", "Songkhla", "5", "0.5", "33", "55", "0"),
    ("not-a-date", "Bangkok", "1", "1", "1", "1", "0"),
    ("2024-01-02 07:00:00", "Bangkok", "abc", "1", "1", "1", "0"),
]

GOLDEN_CENTROIDS = [
    ("Bangkok", 100.5018, 13.7563),
    ("Nan", 100.7715, 18.7756),
    ("Phrae", 100.1417, 18.1459),
    ("Songkhla", 100.5997, 7.2003),
]

RAW_SCHEMA = (
    "obs_id bigint, date string, province string, rainfall_mm string, water_level_m string, "
    "temperature_c string, humidity_percent string, is_flood string, source_file string, "
    "ingested_at timestamp_ntz, remarks string"
)


@pytest.fixture(scope="session")
def golden(spark):
    import datetime as dt

    rows = [
        (i, *r, "feed00_20240101.csv", dt.datetime(2024, 1, 21, 0, 0), None) for i, r in enumerate(GOLDEN_ROWS)
    ]
    obs = spark.createDataFrame(rows, RAW_SCHEMA)
    cen = spark.createDataFrame(GOLDEN_CENTROIDS, "province string, lon double, lat double")
    return obs, cen
