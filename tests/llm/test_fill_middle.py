"""Fill-in-the-middle texts against a plain version on code points.  All texts are made up."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodscope.llm import fill_middle as fim

TEXTS = [
    (1, "one\ntwo\nthree"), (2, "é\n北京\n\n😀x\n"), (3, None), (4, ""), (5, "\n"), (5, "\n"), (6, "a <S> b\nc"), (7, "no break"),
    (8, "é" * 5000 + "\n" + "line\n" * 3000), (None, "a\nb\nc\nd"), (9, "<\n<P\nS>\n<"), (-10, "x\r\ny"),
]
SCHEMA = "doc_id bigint, text string, form string, h1 string, output string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like the operator's own."""
    return spark.createDataFrame([(i, t, "f", "h", "o") for i, t in TEXTS], SCHEMA)


def plainly(doc_id, text, lines, changed=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if lines else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= changed:
        return (str(doc_id), len(units), "plain", None, None, text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < suffix_first else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (str(doc_id), len(units), form, len(prefix), len(middle), output)


@pytest.mark.parametrize("lines,changed", [(True, 100), (False, 100), (True, 40)])
def test_equals_the_plain_version(docs, lines, changed):
    filled = fim.fill_in_middle(docs, lines=lines, changed_percent=changed).withColumn("back", fim.restored(F.col("form"), F.col("output")))
    rows = filled.collect()
    expected = [plainly(i, t, lines, changed) for i, t in TEXTS]
    assert sorted(map(str, ((str(r[0]), *r[1:6]) for r in rows))) == sorted(map(str, expected))
    assert sorted(r["back"] for r in rows) == sorted(t or "" for _, t in TEXTS)


def test_empty_table(docs):
    assert fim.fill_in_middle(docs.where("false")).collect() == []


@given(st.text(max_size=40))
def test_positions_convert_both_ways(text):
    data = text.encode("utf-8", "ignore")
    text = data.decode()
    index = fim.CharacterIndex(np.frombuffer(data, np.uint8))
    characters = np.arange(len(text) + 1)
    positions = np.array([len(text[:i].encode()) for i in characters])
    assert index.to_bytes(characters).tolist() == positions.tolist()
    assert index.to_characters(positions).tolist() == characters.tolist()
