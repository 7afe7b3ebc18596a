"""Toxicity grades by ordinal regression on sparse text features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, stored, table, text_bytes

WORD = re.compile(rb"[a-z\x80-\xff]+(?:'[a-z\x80-\xff]+)*")
BEGINNINGS = (4, 5, 6)  # bytes
CACHED_WORDS = 300_000
TRAINING_ROWS = 20_000
REJECT_FROM = 0.5


def words(text: bytes) -> set[bytes]:
    """Distinct words of a text, A-Z as lower case, without digits and punctuation."""
    return set(WORD.findall(text.lower()))


def features_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, which inflected forms share; those end in ``*``."""
    return [word, *(word[:size] + b"*" for size in BEGINNINGS if len(word) > size)]


class FeatureFinder(dict):
    """Which of some features a text holds.  What each word holds is worked out once."""

    def __init__(self, names: Iterable[bytes]):
        super().__init__()
        self.place = {name: number for number, name in enumerate(names)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.place[name] for name in features_of(word) if name in self.place)
        return found

    def __call__(self, text: bytes) -> list[int]:
        return sorted(set().union(*filter(None, map(self.__getitem__, words(text)))))


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > k) = sigmoid(w . x - threshold k): one weight per feature for all thresholds."""

    features: tuple[bytes, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[bytes]) -> np.ndarray:
        """For each text and threshold, the probability of a grade beyond it."""
        find = FeatureFinder(self.features)
        scores = np.array([self.weights[find(text)].sum() for text in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


@dataclass(frozen=True)
class Held:
    """Which features some texts hold, as pairs of a text's and a feature's number."""

    text: np.ndarray
    feature: np.ndarray
    texts: int
    features: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of its features' weights."""
        return np.bincount(self.text, weights[self.feature], self.texts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of its texts' values."""
        return np.bincount(self.feature, values[self.text], self.features)

    def curvature(self, steps: int = 100) -> float:
        """The largest eigenvalue of the features' products, by repeated multiplication."""
        direction, size = np.ones(self.features), 0.0
        for _ in range(steps):
            direction = self.sums(self.scores(direction / max(np.linalg.norm(direction), 1e-300)))
            size = float(np.linalg.norm(direction))
        return size


def fit_ordinal(held: Held, grades: np.ndarray, decay: float = 0.01, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model.

    Maximises the likelihood of ``grades`` 0..K less a penalty on the weights, by
    gradient steps with momentum.  Gaps between thresholds are kept positive.
    """
    top, rows = int(grades.max(initial=0)), len(grades)
    shares = np.array([(grades > k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    thresholds = np.log(1 / shares - 1)
    free = np.r_[thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))]
    weights = np.zeros(held.features)
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(free)
    rate = 2 / (1 + held.curvature() / rows)  # the steepest curvature bounds the step
    index = np.arange(rows)
    for _ in range(steps):
        thresholds = np.cumsum(np.r_[free[:1], np.exp(free[1:])])
        score = held.scores(weights)
        above = np.c_[np.ones(rows), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros(rows)]
        slope = above * (1 - above)
        chance = np.maximum(above[index, grades] - above[index, grades + 1], 1e-12)
        by_score = (slope[index, grades] - slope[index, grades + 1]) / chance
        by_threshold = np.zeros((rows, top + 2))
        by_threshold[index, grades] -= slope[index, grades] / chance
        by_threshold[index, grades + 1] += slope[index, grades + 1] / chance
        pull = by_threshold[:, 1:-1].mean(axis=0)
        pull = np.cumsum(pull[::-1])[::-1] * np.r_[1.0, np.exp(free[1:])]
        speed_w = 0.9 * speed_w + rate * (held.sums(by_score) / rows - decay * weights / np.sqrt(rows))
        speed_t = 0.9 * speed_t + min(rate, 0.2) * pull
        weights, free = weights + speed_w, free + speed_t
    return weights, np.cumsum(np.r_[free[:1], np.exp(free[1:])])


def marker_words(texts: DataFrame) -> list[bytes]:
    """Words and beginnings that toxic rows hold far more often than the others, best first.

    ``texts`` has ``text`` (bytes) and ``grade``.  Words are ranked by the
    likelihood ratio of the two rates; those that chance alone would bring forth
    among so many words are left out.  Words typical of harmless rows don't count:
    a text without them is no worse for it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, every = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(every, pa.binary()), pa.array([bad[name] for name in every], pa.int64()), pa.array(every.values(), pa.int64())]
            bad.clear(), every.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "bad", "rows"])

        for batch in batches:
            for text, grade in zip(batch["text"], batch["grade"], strict=True):
                held = set(chain.from_iterable(map(features_of, words(text.as_py()))))
                every.update(held)
                if grade.as_py() > 0:
                    bad.update(held)
                if len(every) > CACHED_WORDS:
                    yield flush()
        yield flush()

    total = texts.agg(F.count_if(F.col("grade") > 0).alias("bad"), F.count_if(F.col("grade") == 0).alias("good")).first()
    rate = (total["bad"] + 0.5) / (total["bad"] + total["good"] + 1)
    counts = texts.select("text", "grade").mapInArrow(count, "word binary, bad bigint, rows bigint").groupBy("word")
    counts = stored(counts.agg(F.sum("bad").alias("bad"), F.sum("rows").alias("rows")), "word_rates")
    bad, rows = F.col("bad"), F.col("rows")
    ratio = 2 * sum(
        F.when(part > 0, part * F.log(part / (rows * share))).otherwise(0.0) for part, share in ((bad, rate), (rows - bad, 1 - rate))
    )
    chance = 2 * np.log(max(counts.count(), 2)) + 2
    kept = counts.withColumn("ratio", ratio).where((F.col("ratio") > chance) & (bad > rows * rate)).orderBy(F.desc("ratio"), "word")
    return [bytes(row["word"]) for row in kept.select("word").collect()]


def fit_severity(docs: DataFrame, grades: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` graded documents, with every word typical of the toxic ones.

    ``grades`` has ``doc_id`` and ``toxic``, 0 for harmless and higher the worse a
    text is.  The model has one threshold below each grade from 1 up, so with
    grades 0 and 1 alone there is one.  Rows without a grade or id are passed
    over.  Without any toxic row, nothing is toxic.
    """
    chosen = (
        grades.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.greatest(F.max("toxic"), F.lit(0)).cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = stored(docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id"), "graded_texts")
    names = marker_words(texts)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = list(map(FeatureFinder(names), batch["text"].to_pylist()))
        return pa.RecordBatch.from_arrays([batch["grade"], pa.array(held, pa.list_(pa.int32()))], names=["grade", "held"])

    sample = map_batches(texts.select("text", "grade"), find, "grade int, held array<int>").limit(rows).collect()
    grade = np.array([row["grade"] for row in sample], dtype=int)
    if not names or not grade.any():
        return SeverityModel((), np.zeros(0), np.array([np.inf]))
    of_text = [row["held"] for row in sample]
    held = Held(np.repeat(np.arange(len(sample)), [len(found) for found in of_text]), np.array([*chain.from_iterable(of_text)], dtype=int), len(sample), len(names))
    weights, thresholds = fit_ordinal(held, grade)
    return SeverityModel(tuple(names), weights, thresholds)


def severity(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Grade whole texts: ``doc_id``, ``row`` (its number in ``docs``),
    ``expected_severity`` (the mean grade), ``severity`` (the likeliest grade)
    and ``toxic`` (a grade above 0 is at least ``reject_from`` likely).

    Null texts count as empty, repeated rows are graded each, a null ``doc_id``
    stays null and other columns are ignored.
    """

    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        above = model.above(batch["text"].to_pylist())
        chances = -np.diff(np.c_[np.ones(len(above)), above, np.zeros(len(above))], axis=1)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], pa.array(above.sum(axis=1)), pa.array(chances.argmax(axis=1), pa.int32()), pa.array(above[:, 0] >= reject_from)],
            names=["doc_id", "row", "expected_severity", "severity", "toxic"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text_bytes().alias("text"))
    return map_batches(rows, grade, "doc_id bigint, row bigint, expected_severity double, severity int, toxic boolean")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity grades of all documents, learnt from the ``labels`` table."""
    docs = table(spark, data_dir, "documents")
    return severity(docs, fit_severity(docs, table(spark, data_dir, "labels"))).drop("row")


def without_toxic(docs: DataFrame, grades: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    toxic = severity(docs, fit_severity(docs, grades)).where("toxic").select("row")
    every = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")
    return docs.select(every, F.monotonically_increasing_id().alias("row")).join(toxic, "row", "left_anti").select("document.*")
