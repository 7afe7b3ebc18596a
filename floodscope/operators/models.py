"""Learned flood models.

``flood_probability`` trains gradient-boosted trees on the
measures, the province and the month, holding out readings whose obs_id is
divisible by five.  ``fit_weights`` refits the hand-set weights of the two
risk formulas by logistic regression (MLlib) on the same normalised terms the
formulas use.  Training runs distributed; nothing is collected to the driver
but sums per bin and the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodscope.operators import boosting
from floodscope.schema import EVENT_WEIGHTS, PROVINCE_WEIGHTS

HOLDOUT_MODULUS = 5
MEASURES = ("rainfall_mm", "water_level_m", "temperature_c", "humidity_percent")


def split_holdout(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = scored.where(F.col("event_risk_score").isNotNull())
    test = F.col("obs_id") % HOLDOUT_MODULUS == 0
    return rows.where(~test), rows.where(test)


def flood_probability(scored: DataFrame, max_iter: int = 60, max_depth: int = 5) -> DataFrame:
    """Held-out rows with ``flood_probability`` from a model trained on the
    other rows (obs_id, flood_probability).

    Province and month are categorical features, which a tree splits into two groups of
    values.  A missing temperature has a bin of its own.
    """
    train, test = split_holdout(scored.withColumn("month", F.month("date")))
    binning = boosting.fit_binning(train, list(MEASURES), ["province", "month"])
    trees = boosting.fit_trees(train, "is_flood", binning, max_iter, max_depth)
    return boosting.predict(test, "obs_id", binning, trees, "flood_probability")


def holdout_auc(predictions: DataFrame, test: DataFrame) -> dict[str, float]:
    """ROC AUC of the model and of the event score on the held-out rows."""
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    joined = test.select("obs_id", F.col("is_flood").cast("double").alias("label"), "event_risk_score")
    model_rows = predictions.join(joined.dropDuplicates(["obs_id"]), "obs_id")
    return {
        "model": evaluator.setRawPredictionCol("flood_probability").evaluate(model_rows),
        "event_score": evaluator.setRawPredictionCol("event_risk_score").evaluate(joined),
    }


def _fit(df: DataFrame, cols: list[str]) -> list[float]:
    data = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="skip").transform(df)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0).fit(data)
    return [float(c) for c in model.coefficients]


def _normalise(coefs: list[float]) -> list[float]:
    positive = [max(c, 0.0) for c in coefs]
    total = sum(positive)
    return [c / total if total else 0.0 for c in positive]


def fit_weights(scored: DataFrame, snapshot_stats: DataFrame) -> DataFrame:
    """Fitted weights beside the current ones, for both formulas.

    Event terms are the normalised measures (the flood flag term is the
    label itself and keeps its weight); province terms are the normalised
    means and the flood rate, fitted against whether a province-window had
    a flood rate above the median.  Fitted weights are the positive
    logistic coefficients rescaled to the free weight mass.
    """
    spark = scored.sparkSession
    rows = []
    ev_terms = [c for c in EVENT_WEIGHTS if c != "is_flood"]
    ev_data = scored.where(F.col("event_risk_score").isNotNull())
    bounds = ev_data.agg(*[F.min(c).alias(f"{c}_lo") for c in ev_terms], *[F.max(c).alias(f"{c}_hi") for c in ev_terms]).first()
    normed = ev_data.select(
        F.col("is_flood").cast("double").alias("label"),
        *[
            ((F.coalesce(F.col(c), F.lit(bounds[f"{c}_lo"])) - bounds[f"{c}_lo"]) / F.lit((bounds[f"{c}_hi"] - bounds[f"{c}_lo"]) or 1.0)).alias(c)
            for c in ev_terms
        ],
    )
    free = 1.0 - EVENT_WEIGHTS["is_flood"]
    for term, w in zip(ev_terms, _normalise(_fit(normed, ev_terms))):
        rows.append(("event", term, EVENT_WEIGHTS[term], w * free))
    rows.append(("event", "is_flood", EVENT_WEIGHTS["is_flood"], EVENT_WEIGHTS["is_flood"]))

    pv_terms = [c for c in PROVINCE_WEIGHTS if c != "flood_rate"]
    median = snapshot_stats.select(F.percentile_approx("flood_rate", 0.5)).scalar()
    pv = snapshot_stats.select(
        (F.col("flood_rate") > median).cast("double").alias("label"),
        *[F.col(f"{c}_n").alias(c) for c in pv_terms],
    )
    free = 1.0 - PROVINCE_WEIGHTS["flood_rate"]
    for term, w in zip(pv_terms, _normalise(_fit(pv, pv_terms))):
        rows.append(("province", term, PROVINCE_WEIGHTS[term], w * free))
    rows.append(("province", "flood_rate", PROVINCE_WEIGHTS["flood_rate"], PROVINCE_WEIGHTS["flood_rate"]))
    return spark.createDataFrame(rows, "formula string, term string, current_weight double, fitted_weight double")
