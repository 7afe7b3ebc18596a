"""Phrases whose words occur together more often than apart, mined from a sample and its border."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.llm.frames import stored, table, text_bytes

LONGEST = 5
MIN_COUNT = 100
COVERED_PERCENT = 100
BEST = 2000

SAMPLE_SHARE = 1 / 8
SAMPLE_CAUTION = 0.25  # share of the expected count that proposes a phrase
FILTER_BITS = 27
BORDER_BITS = 40  # of the hash that stands for a phrase of the border
BITMAP_BITS = 32_768  # of one value of Spark's bitmap_construct_agg
CHUNK_BYTES = 4_000_000
COPIES_OF_WORDS = 16

LETTER, SPACE, BREAK = range(3)
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
MIX = np.uint64(0x9E3779B97F4A7C15)

COUNT_SCHEMA = "phrase string, border bigint, count bigint"


class Words:
    """All words of some texts, in order, with the piece and the language of each."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        texts = texts.to_pylist()
        data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == LETTER, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        kept = kinds == LETTER
        kept[ends] = True
        data[ends] = ord(" ")
        self.text = data[kept]  # each word and one space
        self.places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        self.row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0))
        breaks = np.flatnonzero(kinds == BREAK)
        self.piece = np.searchsorted(breaks, starts)

        buffers = [None, pa.py_buffer(self.places), pa.py_buffer(self.text)]
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        distinct = np.array([xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()], np.uint64)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[self.row]
        names = np.array([xxhash.xxh64_intdigest(name) for name in self.langs.to_pylist()], np.uint64)
        word = coded.indices.to_numpy()
        self.hash, self.lang_hash = distinct[word], names[self.lang]
        self.id = word.astype(np.int64) * len(self.langs) + self.lang  # of the word in its language
        self.ids = len(distinct) * len(self.langs)

    def phrases(self, places: np.ndarray, words: int) -> pa.Array:
        """The text of the phrases of ``words`` words that start at ``places``."""
        starts = self.places[places]
        lengths = self.places[places + words] - 1 - starts
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        ends = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(self.text[at]))


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def holds(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)


def sampled_buckets(words: Words, keys: np.ndarray, share: float) -> Iterator[pa.RecordBatch]:
    """How often each filter bucket is hit by the phrases that start at sampled words.

    Each word is drawn on its own, so that a phrase which one text repeats all the
    time is sampled like any other.
    """
    place = np.arange(len(words.row)) - np.searchsorted(words.row, np.arange(len(keys)))[words.row]
    place = (keys.view(np.uint64)[words.row] + place.astype(np.uint64)) * MIX
    at = np.flatnonzero((place ^ place >> np.uint64(32)) * MIX < np.uint64(share * 2**64))
    phrase, found = words.lang_hash[at], [np.zeros(0, np.int32)]
    for size in range(LONGEST):
        inside = words.piece[np.minimum(at + size, len(words.piece) - 1)] == words.piece[at]
        inside &= at + size < len(words.piece)
        at = at[inside]
        phrase = (phrase[inside] ^ words.hash[at + size]) * MIX
        found.append(buckets(phrase))
    bucket, counts = np.unique(np.concatenate(found), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts)], names=["bucket", "count"])


def border_counts(words: Words, proposed: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases whose first and last words but one are ``proposed``.

    Those that are proposed themselves come as text behind their language and a tab.
    The others, the negative border, are many and nearly all rare, so their hash
    stands for them; two that share one are at worst proposed needlessly.  What was counted with the filter ``before`` is left out.  A
    language with no phrase behind it counts all its words.
    """

    def rows(phrases: pa.Array, border: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        phrases = pa.concat_arrays([phrases.cast(pa.string()), pa.nulls(len(border), pa.string())])
        border = pa.concat_arrays([pa.nulls(len(phrases) - len(border), pa.int64()), pa.array(border.view(np.int64))])
        return pa.RecordBatch.from_arrays([phrases, border, pa.array(counts, pa.int64())], names=["phrase", "border", "count"])

    size = len(words.id)
    if before is None:
        totals = np.bincount(words.lang, minlength=len(words.langs))
        yield rows(pc.binary_join_element_wise(words.langs, "", "\t"), np.zeros(0, np.uint64), totals)
    places, ids, phrase = np.arange(size), np.zeros(size, np.int64), words.lang_hash.copy()
    counted = np.full(size, before is not None)
    for length in range(1, LONGEST + 1):
        last = places + length - 1
        ids[places], distinct = pd.factorize(ids[places] * words.ids + words.id[last])
        phrase[places] = (phrase[places] ^ words.hash[last]) * MIX
        example = np.zeros(len(distinct), np.int64)
        example[ids[places]] = places
        counts = np.bincount(ids[places], minlength=len(distinct))
        member = holds(proposed, buckets(phrase[example]))
        was = member if before is None else holds(before, buckets(phrase[example]))
        text = np.flatnonzero(member & ~(counted[example] & was))
        border = np.flatnonzero(~member & ~counted[example])
        border = border[np.argsort(phrase[example[border]])]  # neighbours that share bytes shuffle smaller
        langs = words.langs.take(pa.array(words.lang[example[text]]))
        phrases = pc.binary_join_element_wise(langs, words.phrases(example[text], length), "\t")
        yield rows(phrases, phrase[example[border]] >> np.uint64(64 - BORDER_BITS), np.concatenate([counts[text], counts[border]]))

        inside, known = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        inside[places], known[places] = member[ids[places]], was[ids[places]]
        places = np.flatnonzero(inside[:-1] & inside[1:])
        if length == 1:
            places = places[words.piece[places] == words.piece[places + 1]]
        if before is not None:
            counted[places] = known[places] & known[places + 1]


def map_words(docs: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to the words of chunks of about ``CHUNK_BYTES`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            _, starts = np.unique(ends // CHUNK_BYTES, return_index=True)
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
                part = batch.slice(start, end - start)
                yield from function(Words(part["text"], part["lang"]), part["key"].to_numpy())

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(text_bytes().alias("text"), lang.alias("lang"), F.xxhash64("doc_id").alias("key")).mapInArrow(run, schema)


def with_buckets(bits: np.ndarray, rows: DataFrame) -> np.ndarray:
    """The filter ``bits`` with the ``bucket`` of each row set as well.

    What reaches the driver is the filter itself, of fixed size for any input.
    """
    place = F.col("bucket") + 1
    maps = rows.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = bits.copy()
    for number, part in maps.collect():
        start = (number - 1) * BITMAP_BITS // 8
        bits[start : start + len(part)] |= np.frombuffer(part, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of up to ``LONGEST`` words with at least ``min_count`` occurrences in
    its language: ``lang``, ``phrase``, ``words`` and its exact ``count``.  The empty
    phrase counts all words of the language.

    The phrases at a sample of all words are proposed.  One pass over all texts counts
    these and their negative border: phrases not proposed whose parts are.  If some of
    the border turn out frequent, they are proposed too, and a further pass counts them
    and the border that they open, until none is missed.  Proposals are kept as a filter
    of fixed size.  A phrase that it takes in by mistake costs a count; no frequent
    phrase is lost.
    """
    spark = docs.sparkSession

    def count(proposed: np.ndarray, before: Broadcast | None) -> tuple[DataFrame, Broadcast]:
        shared = spark.sparkContext.broadcast(proposed)
        rows = map_words(docs, lambda words, _: border_counts(words, shared.value, before and before.value), COUNT_SCHEMA)
        counts = rows.groupBy("phrase", "border").agg(F.sum("count").alias("count"))
        return stored(counts.where((F.col("count") >= min_count) | F.endswith("phrase", F.lit("\t"))), "phrase_counts"), shared

    sample = map_words(docs, lambda words, keys: sampled_buckets(words, keys, sample_share), "bucket int, count bigint")
    sample = sample.groupBy("bucket").agg(F.sum("count").alias("count"))
    least = max(1, int(min_count * sample_share * SAMPLE_CAUTION))
    bits, shared = with_buckets(np.zeros(2**FILTER_BITS // 8, np.uint8), sample.where(F.col("count") >= least)), None
    passes = []
    while True:
        found, shared = count(bits, shared)
        passes.append(found.where("phrase is not null"))
        missed = found.where("phrase is null").select(F.shiftright("border", BORDER_BITS - FILTER_BITS).cast("int").alias("bucket"))
        if missed.isEmpty():
            break
        bits = with_buckets(bits, missed)
    phrase = F.substring_index("phrase", "\t", -1)
    spaces = F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit("")))
    return reduce(DataFrame.unionByName, passes).select(
        F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1)").alias("lang"),
        phrase.alias("phrase"),
        F.when(phrase == "", 0).otherwise(spaces + 1).alias("words"),
        "count",
    )


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact up to 38 digits."""
    a, n, left, right = (value.cast("decimal(38,0)") for value in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(38,0)") * a * n, left * right)


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    best: int = BEST,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """The ``best`` phrases of each language whose words belong together.

    A to Z count as lower case.  Texts fall into pieces at ``. , ; : ! ?`` and line
    breaks, and pieces into words at spaces and tabs.  A phrase has 2 to ``LONGEST``
    words in one piece and at least ``min_count`` occurrences, overlapping ones
    included.  Cut in two, ``score`` is 1000 times the ratio of its count ``a`` to what
    the counts ``l`` and ``r`` of both parts among ``n`` words would suggest; the cut
    with the lowest score counts.  A phrase is dropped if one longer phrase around it has
    at least ``covered_percent`` of its occurrences.

    Null texts count as empty, a null ``lang`` as ``und``.  Repeated rows count each.
    An empty table gives no rows, other columns are ignored.
    """
    known = frequent_phrases(docs, min_count, sample_share)
    phrases = known.where("words > 1").withColumnRenamed("count", "a")

    # The two parts of each cut look up their counts.  Single words are asked for most,
    # so each has several copies to spread the questions over.
    parts = []
    for k in range(1, LONGEST):
        first = F.substring_index("phrase", " ", k)
        rest = F.expr(f"substring(phrase, length(substring_index(phrase, ' ', {k})) + 2)")
        for side, part, size in (("l", first, F.lit(k)), ("r", rest, F.col("words") - k)):
            parts.append(F.when(F.col("words") > k, F.struct(F.lit(f"{side}{k}").alias("side"), part.alias("part"), (size == 1).alias("single"))))
    spread = F.pmod(F.xxhash64("phrase"), F.lit(COPIES_OF_WORDS)).cast("int")
    asked = phrases.select("lang", "phrase", "words", "a", F.explode(F.filter(F.array(*parts), lambda part: part.isNotNull())).alias("cut"))
    asked = asked.select("lang", "phrase", "words", "a", "cut.side", "cut.part", F.when(F.col("cut.single"), spread).otherwise(0).alias("copy"))
    copies = F.sequence(F.lit(0), F.when(F.col("words") == 1, COPIES_OF_WORDS - 1).otherwise(0))
    answers = known.where(F.col("words").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias("part"), "count", F.explode(copies).alias("copy"))
    sides = [f"{side}{k}" for k in range(1, LONGEST) for side in "lr"]
    counts = asked.join(answers, ["lang", "part", "copy"]).groupBy("lang", "phrase", "words", "a")
    cut = counts.agg(*(F.max(F.when(F.col("side") == side, F.col("count"))).alias(side) for side in sides))

    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    left = cut.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))

    total = known.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    options = [
        F.when(
            F.col("words") > k,
            F.struct(_score(F.col("a"), F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")),
        )
        for k in range(1, LONGEST)
    ]
    scored = left.join(total, "lang").select("lang", "phrase", "a", "n", F.array_min(F.array(*options)).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(table(spark, data_dir, "documents"))
