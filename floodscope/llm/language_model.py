"""Document likelihood under a subword lattice whose weights and word counts the training texts give."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, stored, table, text_bytes
from floodscope.llm.vocabulary import load_ranks, rank_file

FOLDS, TEST_FOLD = 7, 2
FREQUENT_WORDS = 150_000
USUAL_BYTES = 8  # nearly all pieces are no longer
COUNTED_BYTES = 64  # word lengths from here on share one count
LONGER = 0.01  # chance that such a word ends at its next byte
ROOT = 1
FIRST_RANK = 100.0
PASSES = 3
SMOOTHING = 0.1
BORROWED = 0.05
CONCENTRATION = 3000.0
END = b""
WORDS_AT_ONCE = 500_000
CELLS_AT_ONCE = 1 << 18


@lru_cache(maxsize=2)
def word_pieces(path: str) -> dict[bytes, int]:
    """The vocabulary's pieces that a lower-case word can hold."""
    return {p: rank for p, rank in load_ranks(path).items() if p == p.lower() and p.split() == [p]}


def same_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers and the bytes of words of one length, some at a time."""
    lengths = np.array([len(word) for word in words], dtype=int)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, CELLS_AT_ONCE // (USUAL_BYTES * (length + 1)))
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            yield part, np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(len(part), length)


@dataclass(frozen=True)
class Lattice:
    """Log probabilities of pieces: a row for each language, a column for each piece and one for no piece."""

    path: str
    scores: np.ndarray

    @classmethod
    def weighted(cls, path: str, weights: np.ndarray) -> Lattice:
        scores = np.log(weights / weights.sum(axis=1, keepdims=True))
        return cls(path, np.hstack([scores, np.full((len(scores), 1), -np.inf)]))

    def spell(self, words: list[bytes], places: np.ndarray) -> np.ndarray:
        """Log probability of each word in its language, summed over all segmentations."""
        result = np.zeros(len(words))
        for part, text in same_length(words):
            result[part] = self.forward(*self.arcs(text), places[part])[-1]
        return result

    def count_pieces(self, words: list[bytes], places: np.ndarray, totals: np.ndarray) -> None:
        """Add to ``totals``, shaped like the scores, how often each piece is expected in the words."""
        for part, text in same_length(words):
            found, longer = self.arcs(text)
            place = places[part]
            before, after = self.forward(found, longer, place), self.backward(found, longer, place)
            whole = before[-1]
            for end in range(len(found)):
                chances = before[end : end + USUAL_BYTES][::-1] + self.scores[place, found[end].T] + after[end + 1] - whole
                np.add.at(totals, (np.broadcast_to(place, chances.shape), found[end].T), np.exp(chances))
                for size, row, piece in longer.get(end, ()):
                    chances = before[end + USUAL_BYTES - size, row] + self.scores[place[row], piece] + after[end + 1, row] - whole[row]
                    np.add.at(totals, (place[row], piece), np.exp(chances))

    def arcs(self, text: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """The pieces that end at each byte of some words.

        First an array with the piece of each usual length, or the last column of
        ``scores`` where there is none.  Then, for the bytes where longer pieces
        end, each length with the words and their pieces.
        """
        rows, length = text.shape
        steps, numbers = piece_tree(self.path)
        found = np.full((length, rows, USUAL_BYTES), self.scores.shape[1] - 1)
        node = np.full((rows, length + 1), ROOT, dtype=np.int32)
        for size in range(1, min(USUAL_BYTES, length) + 1):
            node = steps[node[:, : length - size + 1], text[:, size - 1 :]]
            found[size - 1 :, :, size - 1] = numbers[node].T
        longer: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        row, start = np.nonzero(node) if length > USUAL_BYTES else (np.zeros(0, dtype=int),) * 2
        node, size = node[row, start], USUAL_BYTES
        while len(row):
            size += 1
            inside = start + size <= length
            row, start, node = row[inside], start[inside], node[inside]
            node = steps[node, text[row, start + size - 1]]
            row, start, node = row[node > 0], start[node > 0], node[node > 0]
            whole = numbers[node] < self.scores.shape[1] - 1
            ends = start + size - 1
            for end in np.unique(ends[whole]).tolist():
                here = whole & (ends == end)
                longer.setdefault(end, []).append((size, row[here], numbers[node[here]]))
        return found, longer

    def forward(self, found: np.ndarray, longer: dict, place: np.ndarray) -> np.ndarray:
        """Forward recursion in log space over all byte positions.

        The start of the words is in row ``USUAL_BYTES - 1``, each later position one row further.
        """
        length, rows, _ = found.shape
        total = np.full((length + USUAL_BYTES, rows), -np.inf)
        total[USUAL_BYTES - 1] = 0
        for end in range(length):
            # Piece lengths 1, 2, ... start one, two, ... bytes before.
            now = _log_sum(total[end : end + USUAL_BYTES][::-1] + self.scores[place, found[end].T])
            for size, row, piece in longer.get(end, ()):
                now[row] = np.logaddexp(now[row], total[end + USUAL_BYTES - size, row] + self.scores[place[row], piece])
            total[end + USUAL_BYTES] = now
        return total

    def backward(self, found: np.ndarray, longer: dict, place: np.ndarray) -> np.ndarray:
        """The same from each position, a row each, to the end of the words."""
        length, rows, _ = found.shape
        total = np.full((length + 1, rows), -np.inf)
        total[length] = 0
        for end in range(length - 1, -1, -1):
            # All that follows ``end`` is known; hand it to where the pieces that end here start.
            sizes = min(USUAL_BYTES, end + 1)
            starts = total[end + 1 - sizes : end + 1][::-1]
            np.logaddexp(starts, total[end + 1] + self.scores[place, found[end].T[:sizes]], out=starts)
            for size, row, piece in longer.get(end, ()):
                total[end + 1 - size, row] = np.logaddexp(total[end + 1 - size, row], total[end + 1, row] + self.scores[place[row], piece])
        return total

    def length_chances(self) -> np.ndarray:
        """For each language, the log share of all strings of pieces that ever reach each number of bytes."""
        sizes = np.array([len(piece) for piece in word_pieces(self.path)])
        by_size = np.array([np.bincount(sizes, np.exp(row[:-1]), COUNTED_BYTES + 1)[: COUNTED_BYTES + 1] for row in self.scores])
        reached = np.zeros_like(by_size)
        reached[:, 0] = 1
        for size in range(1, COUNTED_BYTES + 1):
            reached[:, size] = (by_size[:, 1 : size + 1] * reached[:, size - 1 :: -1][:, :size]).sum(axis=1)
        return np.log(reached)


def _log_sum(paths: np.ndarray) -> np.ndarray:
    top = paths.max(axis=0)
    return top + np.log(np.exp(paths - top).sum(axis=0))


@lru_cache(maxsize=2)
def piece_tree(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as a tree of their bytes: the node that each byte leads to from each
    node, and each node's piece as a column of the scores.

    The tree starts at ``ROOT``; node 0 is where no piece goes on.  Nodes that end
    no piece have the column after the last piece.
    """
    pieces = word_pieces(path)
    places = {b"": ROOT}
    for piece in pieces:
        for size in range(1, len(piece) + 1):
            places.setdefault(piece[:size], ROOT + len(places))
    steps = np.zeros((ROOT + len(places), 256), dtype=np.int32)
    for beginning, place in places.items():
        if beginning:
            steps[places[beginning[:-1]], beginning[-1]] = place
    numbers = np.full(ROOT + len(places), len(pieces))
    numbers[[places[piece] for piece in pieces]] = np.arange(len(pieces))
    return steps, numbers


def _held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == TEST_FOLD, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the training texts: ``word``, ``place`` (the number of
    its language), ``n`` there, ``known`` over all languages, and ``head``, true in one row
    of each word.  Words of held-out texts are listed too, with 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, bool], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (place, held_out), counter in found.items():
                counts = pa.array([0] * len(counter) if held_out else counter.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.binary()), pa.array([place] * len(counter), pa.int32()), counts], names=["word", "place", "n"])
            found.clear()

        for batch in batches:
            for text, held_out, place in zip(*(batch[c].to_pylist() for c in ("text", "held_out", "place")), strict=True):
                counter = found.setdefault((place, held_out), Counter())
                counter.update(text.lower().split())
                counter[END] += 1
            if sum(map(len, found.values())) > WORDS_AT_ONCE:
                yield from flush()
        yield from flush()

    # Tasks have summed up their texts, so a word brings one row per task and language.
    words = docs.select("text", "held_out", "place").mapInArrow(count, "word binary, place int, n bigint").repartition("word")
    words = words.groupBy("word", "place").agg(F.sum("n").alias("n"))
    of_word = Window.partitionBy("word")
    return words.select("*", F.sum("n").over(of_word).alias("known"), (F.min("place").over(of_word) == F.col("place")).alias("head"))


def fit_lattice(words: DataFrame, languages: int, ranks: str) -> Lattice:
    """Piece probabilities of each language, learnt from its distinct training words.

    They start from the vocabulary's own order, in which frequent pieces come first.
    Each pass over the words then counts the pieces expected in all their segmentations.
    """
    pieces = word_pieces(ranks)
    lattice = Lattice.weighted(ranks, np.tile(1 / (FIRST_RANK + np.array([*pieces.values()])), (languages, 1)))
    for _ in range(PASSES):

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(lattice.scores.shape)
            for batch in batches:
                lattice.count_pieces(batch["word"].to_pylist(), batch["place"].to_numpy(), totals)
            place, piece = np.nonzero(totals[:, :-1])
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(piece), pa.array(totals[place, piece])], names=["place", "piece", "n"])

        sums = words.where("n > 0").select("word", "place").mapInArrow(expect, "place bigint, piece bigint, n double")
        # At most one row for each piece of the vocabulary and language reaches the driver.
        sums = sums.groupBy("place", "piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full((languages, len(pieces)), SMOOTHING)
        counts[sums["place"].to_numpy(), sums["piece"].to_numpy()] += sums["n"].to_numpy()
        lattice = Lattice.weighted(ranks, counts)
    return lattice


def word_lengths(words: DataFrame, languages: int) -> np.ndarray:
    """For each language, the log share of its distinct training words with each number of bytes."""
    size = F.least(F.octet_length("word"), F.lit(COUNTED_BYTES)).alias("size")
    counts = np.full((languages, COUNTED_BYTES + 1), SMOOTHING)
    for place, length, n in words.where("n > 0").groupBy("place", size).count().collect():
        counts[place, length] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def repeated(chances: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log weight of seeing each word ``times`` times, each time making it likelier."""
    total = np.log(chances)
    again = np.flatnonzero(times > 1)
    seen = 1
    while len(again):
        total[again] += np.log(chances[again] + seen)
        seen += 1
        again = again[times[again] > seen]
    return total


def score_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Log probability of whole texts, given their language, under a model of the training texts.

    Texts are words, with A-Z as lower case, and one end.  The lattice gives any word
    a probability: the sum over every way to spell it in the vocabulary's pieces, for
    a word of its length.  Training counts raise that of words seen before, most of all
    in the text's own language.  Within a text, each word makes its own return likelier.
    Every value of ``lang`` has a model of its own, and so have texts without one.

    Of all documents, those with crc32(doc_id) mod 7 = 2 are held out, the
    others train.  The counts of all words stay distributed: the most frequent
    ones, a fixed number, go to every task, and the rest are joined.  Tasks also hold
    the piece weights, 100 kB for each language.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10, add-one word counts) and
    ``score`` (log10).  Null texts count as empty and have the end alone.  Null
    ids train.  Repeated rows are scored each; an empty table gives no rows.
    """
    path = rank_file(ranks)
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    languages = {row["lang"]: number for number, row in enumerate(docs.select(language.alias("lang")).distinct().orderBy("lang").collect())}
    numbers = F.from_json(F.lit(json.dumps(languages)), "map<string,int>")
    docs = docs.select(
        F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), _held_out().alias("held_out"), numbers[language].alias("place"), text_bytes().alias("text")
    )
    places = max(len(languages), 1)
    words = stored(count_words(docs), "word_counts")
    lattice = fit_lattice(words, places, path)
    lengths = word_lengths(words, places) - lattice.length_chances()
    tokens, types = np.zeros(places), np.ones(places)
    for place, n, distinct in words.groupBy("place").agg(F.sum("n"), F.count_if(F.col("n") > 0)).collect():
        tokens[place], types[place] = n, max(distinct, 1)
    all_tokens, all_types = int(tokens.sum()), words.where("head and known > 0").count()

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, place, n, known = batch["word"].to_pylist(), *(batch[c].to_numpy() for c in ("place", "n", "known"))
        size = np.array([len(word) for word in texts], dtype=int)
        spelled = lattice.spell(texts, place) + lengths[place, np.minimum(size, COUNTED_BYTES)]
        spelled += np.where(size < COUNTED_BYTES, 0, np.log(LONGER) + (size - COUNTED_BYTES) * np.log(1 - LONGER))
        unseen = (1 - BORROWED) * np.exp(spelled) + BORROWED * known / max(all_tokens, 1)
        chance = np.maximum(CONCENTRATION * (n + types[place] * unseen) / (tokens[place] + types[place]), 1e-300)
        return pa.RecordBatch.from_arrays([batch["word"], batch["place"], batch["n"], batch["known"], pa.array(chance)], names=["word", "place", "n", "known", "chance"])

    words = stored(map_batches(words.drop("head"), spell, "word binary, place int, n bigint, known bigint, chance double"), "word_chances")
    frequent = words.orderBy(F.desc("n"), "place", "word").limit(FREQUENT_WORDS).toArrow()
    place_of: list[dict[bytes, int]] = [{} for _ in range(places)]
    for i, (word, place) in enumerate(zip(frequent["word"].to_pylist(), frequent["place"].to_pylist(), strict=True)):
        place_of[place][word] = i
    shared = docs.sparkSession.sparkContext.broadcast((place_of, frequent["known"].to_numpy(), frequent["chance"].to_numpy()))
    floor = np.log10(all_tokens + all_types + 1)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        place_of, known, chances = shared.value
        rows, rare, rare_times, ends = [], [], [np.zeros(0, np.int64)], [0]
        for text, place in zip(batch["text"].to_pylist(), batch["place"].to_pylist(), strict=True):
            counter = Counter(text.lower().split())
            counter[END] += 1
            find = place_of[place]
            at = np.fromiter(map(find.get, counter, repeat(-1)), dtype=np.int64, count=len(counter))
            times = np.fromiter(counter.values(), dtype=np.int64, count=len(counter))
            there = at >= 0
            rare.extend(compress(counter, (~there).tolist()))
            rare_times.append(times[~there])
            ends.append(len(rare))
            at, n = at[there], times[there]
            base = float((n * (np.log10(known[at] + 1) - floor)).sum())
            total = int(times.sum())
            rows.append((total, int(n[known[at] > 0].sum()), base, float(repeated(chances[at], n).sum() - np.log(CONCENTRATION + np.arange(total)).sum())))
        n_tokens, n_known, base, logs = zip(*rows, strict=True)
        columns = [pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base), pa.array(logs)]
        rare = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(np.concatenate(rare_times))], names=["word", "times"])
        rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)
        return pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "row", "held_out", "place")), *columns, rare], names=names)

    names = ["doc_id", "row", "held_out", "place", "n_tokens", "n_known", "base", "log", "rare"]
    schema = (
        "doc_id bigint, row bigint, held_out boolean, place int, n_tokens bigint, n_known bigint, base double, log double,"
        " rare array<struct<word: binary, times: bigint>>"
    )
    scored = stored(map_batches(docs, score, schema), "document_scores")

    rest = scored.select("row", "place", F.inline("rare")).join(words, ["word", "place"])
    times, chance = F.col("times"), F.col("chance")
    again = F.aggregate(F.sequence(F.lit(1).cast("long"), times - 1), F.log(chance), lambda a, k: a + F.log(chance + k))
    rest = rest.groupBy("row").agg(
        F.sum(F.when(F.col("known") > 0, times).otherwise(0)).alias("more_known"),
        F.sum(times * (F.log10(F.col("known") + 1) - F.lit(float(floor)))).alias("more_base"),
        F.sum(F.when(times == 1, F.log(chance)).otherwise(again)).alias("more_log"),
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        ((F.col("log") + F.coalesce("more_log", F.lit(0.0))) / float(np.log(10))).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its likelihood under the training documents."""
    return score_documents(table(spark, data_dir, "documents"))
