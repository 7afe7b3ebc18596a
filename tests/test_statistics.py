"""Approximate statistics against exact brute force, and the flood model
against held-out readings, on the sf0.01 tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodscope.plans import drilldown, modeling, reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_water_level_quantiles_within_rank_error(spark, folder):
    approx = {r["province"]: r for r in reports.approx_water_level_quantiles(spark, folder).collect()}
    clean = reports.clean_snapshot_observations(spark, folder).select("province", "water_level_m").toPandas()
    for province, values in clean.groupby("province")["water_level_m"]:
        v = np.sort(values.to_numpy())
        row = approx[province]
        assert row["readings"] == len(v)
        assert row["q50"] <= row["q90"] <= row["q99"]
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            share = np.searchsorted(v, row[name], side="right") / len(v)
            assert abs(share - q) <= 0.01 + 1.0 / len(v)


def test_distinct_readings_within_five_percent(spark, folder):
    approx = reports.approx_distinct_readings(spark, folder)
    exact = (
        reports.clean_snapshot_observations(spark, folder)
        .groupBy("province", F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("obs_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = approx.join(exact, ["province", "month"]).collect()
    assert rows and all(abs(r["distinct_readings"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert all(r["lines"] == r["n"] for r in rows)


def test_event_score_quantiles_ordered(spark, folder):
    rows = reports.approx_event_score_quantiles(spark, folder).collect()
    assert rows and all(r["p50"] <= r["p90"] for r in rows)


def test_flood_model_beats_chance_on_held_out_rows(spark, folder):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    preds = modeling.flood_probability_model(spark, folder)
    scored = drilldown.scored_events(spark, folder).where(F.col("event_risk_score").isNotNull())
    test = scored.where(F.col("obs_id") % 5 == 0)
    assert preds.count() == test.count()
    assert preds.where(~F.col("flood_probability").between(0, 1)).count() == 0
    labelled = preds.join(test.select("obs_id", F.col("is_flood").cast("double").alias("label")).dropDuplicates(["obs_id"]), "obs_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="flood_probability").evaluate(labelled)
    assert auc > 0.7
