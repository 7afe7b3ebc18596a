"""Only what repeats is shuffled.  All feed lines are made up."""

import datetime as dt

from floodscope.operators.clean import dedup_observations
from floodscope.operators.feed import duplicate_readings, numbered_lines
from floodscope.operators.repeats import split_repeats
from tests.conftest import RAW_SCHEMA


def feed(spark, singles=2000, repeated=50):
    """Readings delivered once, and some delivered three times, two of these alike."""
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(singles + repeated):
        time = start + dt.timedelta(hours=i)
        line = (i, str(time), "Nan", str(i), "1.0", "30", "60", "0")
        rows.append((*line, "a.csv", time, None))
        if i >= singles:
            rows += [(*line, "b.csv", time + dt.timedelta(days=1), None)] * 2
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(5)


def test_rows_that_occur_once_are_told_apart(spark):
    once, rest = split_repeats(feed(spark), ["obs_id"])
    assert rest.where("obs_id >= 2000").count() == 150
    assert once.where("obs_id >= 2000").count() == 0
    assert once.count() > 1950 and once.count() + rest.count() == 2150


def shuffled_rows(df):
    """The most rows with text columns that any shuffle of the finished query carried."""
    df.collect()
    found = []

    def visit(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return visit(node.plan())
        if name == "ShuffleExchangeExec" and "province" in node.output().mkString(","):
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))

    visit(df._jdf.queryExecution().executedPlan())
    return max(found, default=0)


def test_readings_delivered_once_pass_without_a_shuffle(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "feed"))
    first = dedup_observations(spark.read.parquet(str(tmp_path / "feed")))
    assert shuffled_rows(first) < 500
    assert {r["obs_id"]: r["source_file"] for r in first.collect()} == dict.fromkeys(range(2050), "a.csv")


def test_duplicates_report_shuffles_repeated_readings_only(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "feed"))
    report = duplicate_readings(spark.read.parquet(str(tmp_path / "feed")))
    assert shuffled_rows(report) < 500
    assert {tuple(r)[:3] + (r["exact_copies"], r["same_values"]) for r in report.collect()} == {(i, 3, 2, 1, True) for i in range(2000, 2050)}


def test_lines_that_occur_once_are_numbered_without_a_shuffle(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "feed"))
    numbered = numbered_lines(spark.read.parquet(str(tmp_path / "feed")))
    assert shuffled_rows(numbered) < 500
    assert sorted(r["line_number"] for r in numbered.where("rainfall_mm = '2049'").collect()) == [1, 2, 3]
    assert numbered.count() == 2150
