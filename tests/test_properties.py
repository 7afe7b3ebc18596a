"""Property tests: Spark expressions against plain-Python statements of the
same rules, on generated text."""

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodscope.functions import parsing as P
from floodscope.schema import FALSE_TOKENS, NULL_TOKENS, TRUE_TOKENS

_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPACES = P.WHITESPACE_CHARS


def py_number(text):
    if text is None:
        return None
    s = text.strip(_SPACES)
    if not _NUM.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_flag(text):
    if text is None:
        return None
    s = text.strip(_SPACES)
    v = 1.0 if s in TRUE_TOKENS else 0.0 if s in FALSE_TOKENS else py_number(text)
    return None if v is None else (1 if v >= 1 else 0)


def py_province(text):
    if text is None:
        return None
    s = text.strip(_SPACES)
    return None if s == "" or s in NULL_TOKENS else s


_pieces = st.sampled_from(["0", "1", "7", "25", ".", "-", "+", "e", "E", "5e3", "1e999", "inf", "NaN", "abc", "d",
                           ",", " ", "\t", "\xa0", "　", "True", "false", "Nan", "nan", "NA", "Ban", " Saeng"])
texts = st.one_of(st.none(), st.lists(_pieces, max_size=5).map("".join))


def _spark_eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_flag_and_province_rules(spark, values):
    assert _spark_eval(spark, values, P.parse_number) == [py_number(v) for v in values]
    assert _spark_eval(spark, values, P.parse_flag) == [py_flag(v) for v in values]
    assert _spark_eval(spark, values, P.clean_province) == [py_province(v) for v in values]


def test_scores_are_bounded_or_null(spark, data_root):
    from floodscope.plans import drilldown, snapshots

    d = os.path.join(data_root, "sf0.01")
    scored = drilldown.scored_events(spark, d)
    bad = scored.where(F.col("event_risk_score").isNotNull() & ~F.col("event_risk_score").between(0, 1)).count()
    assert bad == 0
    monthly = snapshots.monthly_risk_snapshots(spark, d, min_samples=1)
    assert monthly.where(F.col("risk_score").isNotNull() & ~F.col("risk_score").between(0, 1)).count() == 0
    assert monthly.count() > 0
