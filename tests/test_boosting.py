"""Boosted trees on small tables.  All readings are made up for the tests."""

import itertools

from pyspark.sql import functions as F

from floodscope.operators import boosting, models


def test_learns_interactions_missing_values_and_unknown_categories(spark):
    rows = [
        (i, float(level), place, None if i % 3 == 0 else 20.0, int((level > 6) == (place == "Nan")))
        for i, (level, place, _) in enumerate(itertools.product(range(10), ("Nan", "Phrae"), range(20)))
    ]
    known = spark.createDataFrame(rows, "id bigint, level double, place string, warmth double, flood int")
    binning = boosting.fit_binning(known, ["level", "warmth"], ["place"])
    trees = boosting.fit_trees(known, "flood", binning, max_iter=12, max_depth=3)
    asked = known.unionByName(spark.createDataFrame([(-1, None, "Tak", None, 0), (None, 1.0, None, None, 0)], known.schema))
    found = boosting.predict(asked, "id", binning, trees, "p").collect()
    assert len(found) == len(rows) + 2 and all(0 < r["p"] < 1 for r in found)
    chances = {r["id"]: r["p"] for r in found}
    assert all((chances[i] > 0.8) == bool(flood) and (chances[i] < 0.2) != bool(flood) for i, _, _, _, flood in rows)


def test_sums_of_blocks_are_those_of_all_readings(spark):
    """However the readings are spread over tasks, the model is the same."""
    readings = spark.range(3000).select(
        F.col("id").alias("obs_id"), F.timestamp_seconds(F.col("id") * 9000).alias("date"), F.concat(F.lit("P"), F.col("id") % 7).alias("province"),
        *((F.col("id") * k % 101 / 7.0).alias(m) for k, m in ((3, "rainfall_mm"), (5, "water_level_m"), (11, "temperature_c"), (13, "humidity_percent"))),
        (F.col("id") * 5 % 101 > 60).cast("int").alias("is_flood"), F.lit(0.5).alias("event_risk_score"),
    )
    one, many = ({r[0]: round(r[1], 9) for r in models.flood_probability(readings.repartition(n), max_iter=3).collect()} for n in (1, 6))
    assert one == many and len(one) == 600


def test_a_table_without_readings_gives_no_rows(spark):
    none = spark.createDataFrame([], "obs_id bigint, date timestamp_ntz, province string, rainfall_mm double, water_level_m double, "
                                 "temperature_c double, humidity_percent double, is_flood int, event_risk_score double")
    assert models.flood_probability(none, max_iter=2).collect() == []
