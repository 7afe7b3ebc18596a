import pytest
from pyspark.sql import functions as F

from floodscope.functions import parsing as P
from floodscope.operators.clean import (
    EVENT,
    MissingColumnsError,
    clean_observations,
    column_check,
    dedup_observations,
    quarantine_rejected,
    require_columns,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_number_rule(spark):
    values = ["1.5", " 7.25 ", "1e3", "-0.0", "abc", "inf", "-inf", "NaN", "1,204.5", "12.5mm", "1d", "", None, ".5", "+3"]
    got = _eval(spark, values, P.parse_number)
    assert got == [1.5, 7.25, 1000.0, -0.0, None, None, None, None, None, None, None, None, None, 0.5, 3.0]


def test_flag_rule(spark):
    values = ["0", "1", "2", "-1", "0.9", "1.0", "True", "False", "yes", "", None, "TRUE", "false"]
    assert _eval(spark, values, P.parse_flag) == [0, 1, 1, 0, 0, 1, 1, 0, None, None, None, 1, 0]


def test_province_rule(spark):
    # Padded names use tab, no-break and ideographic spaces.
    values = ["\tBan Saeng \t", "　Nan　", " Phrae", "Nan", "nan", "NaN", "NA", "N/A", "-", "", None, "BAN SAENG"]
    got = _eval(spark, values, P.clean_province)
    assert got == ["Ban Saeng", "Nan", "Phrae", "Nan", None, None, None, None, "-", None, None, "BAN SAENG"]


def test_date_rule(spark):
    import datetime as dt

    values = ["2024-01-01 05:06:07", "2024-01-01T05:06:07", "2024-01-01 05:06", "2024-01-01", "2024-02-30 10:00:00",
              "31/12/2024 08:00", "", None, "2024-1-1"]
    got = _eval(spark, values, P.parse_timestamp)
    assert got == [dt.datetime(2024, 1, 1, 5, 6, 7), dt.datetime(2024, 1, 1, 5, 6, 7), dt.datetime(2024, 1, 1, 5, 6),
                   dt.datetime(2024, 1, 1), None, None, None, None, None]


def test_golden_snapshot_profile_keeps_eight_rows(golden):
    obs, _ = golden
    assert clean_observations(obs).count() == 8
    # Row 4 lacks humidity, so the event profile keeps seven.
    assert clean_observations(obs, EVENT).count() == 7


def test_quarantine_partitions_the_input(golden):
    obs, _ = golden
    rejected = quarantine_rejected(obs)
    assert rejected.count() + clean_observations(obs).count() == obs.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert set(rejected.columns) == set(obs.columns) | {"reason"}


def test_missing_columns_fail_before_reading(spark, golden):
    obs, _ = golden
    bad = obs.drop("humidity_percent", "date")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(bad)
    assert err.value.missing == ["date", "humidity_percent"]
    assert column_check(obs.withColumn("extra", F.lit(1))).first().asDict() == {"missing": [], "ok": True}
    assert column_check(bad).first().asDict() == {"missing": ["date", "humidity_percent"], "ok": False}


def test_reordered_and_extra_columns_give_same_rows(golden):
    obs, _ = golden
    shuffled = obs.select(*reversed(obs.columns)).withColumn("extra", F.lit("x"))
    a = sorted(map(tuple, clean_observations(obs).select(*obs.columns).collect()), key=str)
    b = sorted(map(tuple, clean_observations(shuffled).select(*obs.columns).collect()), key=str)
    assert a == b


def test_dedup_keeps_first_delivery(spark):
    import datetime as dt

    schema = "obs_id bigint, date string, province string, rainfall_mm string, water_level_m string, temperature_c string, humidity_percent string, is_flood string, source_file string, ingested_at timestamp_ntz, remarks string"
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)
    rows = [
        (1, "2024-01-01", "Nan", "1", "1", None, "1", "0", "feed01.csv", t1, None),
        (1, "2024-01-01", "Nan", "2", "1", None, "1", "0", "feed00.csv", t2, None),
        (1, "2024-01-01", "Nan", "2", "1", None, "1", "0", "feed00.csv", t2, None),
        (2, None, None, None, None, None, None, None, "feed00.csv", t1, "x"),
    ]
    out = {r["obs_id"]: r for r in dedup_observations(spark.createDataFrame(rows, schema)).collect()}
    assert len(out) == 2
    assert out[1]["rainfall_mm"] == "2" and out[1]["source_file"] == "feed00.csv"


def test_csv_feed_reads_by_header(spark, tmp_path):
    from tests.conftest import GOLDEN_ROWS
    from floodscope.sources.tables import read_observations

    # Made-up feed file with columns in a different order and one extra column.
    header = "province,date,extra,rainfall_mm,water_level_m,temperature_c,humidity_percent,is_flood"
    lines = [header] + [
        ",".join([f'"{p}"', d, "x", r, w, t, h, f]) for d, p, r, w, t, h, f in GOLDEN_ROWS
    ]
    path = tmp_path / "feed.csv"
    path.write_text("\n".join(lines) + "\n")
    raw = read_observations(spark, str(path))
    assert set(raw.columns) >= {"date", "province", "is_flood", "extra"}
    assert clean_observations(raw).count() == 8
