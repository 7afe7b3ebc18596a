"""Collocations against plain counting.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from floodscope.llm import phrases

COLUMNS = "doc_id bigint, text string, lang string, phrase string, key string, count string"


def plainly(rows, min_count, covered, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, phrases.LONGEST + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        ranked = []
        known = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        for phrase, a in known.items():
            longer = [b for p, b in known.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
            if any(100 * b >= covered * a for b in longer):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    draw = random.Random(5)
    words = ["the", "The", "a", "river", "RIVER", "rises", "é", "É", "北京", "x y", "\x01", "in", "town"]
    rows = [
        (i, "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(40)), draw.choice(["en", "fr", None, "und"]))
        for i in range(60)
    ]
    rows += [(100, None, "en"), (101, "", "en"), (102, " .,\n", "de"), (None, "high water comes", "fr"), (103, "again " * 3000, "en")]
    return rows + [(200, "high water comes soon", "en")] * 7


@pytest.mark.parametrize("min_count,covered,best,share", [(3, 100, 2000, 1 / 8), (5, 60, 7, 1 / 100), (2, 100, 50, 0.9999)])
def test_equals_plain_counting(spark, monkeypatch, min_count, covered, best, share):
    """With a small sample hardly anything is proposed, so that further passes must find it."""
    passes = []
    monkeypatch.setattr(phrases, "with_buckets", lambda bits, rows, own=phrases.with_buckets: passes.append(1) or own(bits, rows))
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "p", "k", "c") for row in rows], COLUMNS)
    found = phrases.collocations(docs.repartition(3), min_count, covered, best, share).collect()
    assert sorted(map(tuple, found)) == plainly(rows, min_count, covered, best)
    assert (len(passes) > 1) == (share < 0.5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert phrases.collocations(docs).collect() == []


def test_scores_beyond_64_bits(spark):
    a, n, left, right = 7 * 10**12 + 1, 10**16 + 7, 8 * 10**12 + 3, 9 * 10**12 + 5
    score = phrases._score(*(F.lit(value) for value in (a, n, left, right)))
    assert spark.range(1).select(score).first()[0] == 1000 * a * n // (left * right)
