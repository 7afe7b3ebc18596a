"""BPE with word ends: encoding by an index of where each pair occurs, and decoding."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodscope.llm.frames import map_batches, table, text_bytes

WORD_FILE = "word_bpe_49k.json"
KEPT_WORDS = 300_000
TEXTS_AT_ONCE = 500  # bounds the memory of a task beside the kept words
WORDS_AT_ONCE = 10_000
LATIN_END = "\u0250"
SHIFT = 20
GAP = (1 << SHIFT) - 1  # stands between two words
GONE = GAP - 1  # a symbol that its left neighbour has taken in
NAMED = b"\xff"  # leads a special token among words; no UTF-8 text holds this byte


def word_file(path: str | None = None) -> str:
    """The tokenizer file to use: ``path``, or the standard one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself
    where Latin-1 shows it, else the next one from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


class PairIndex:
    """Merges all words of a batch together, one merge rule after the other.

    For each rule, the index lists every place where its pair stands next to each
    other.  Only rules with places are active.  The one of lowest rank is applied
    at all its places; the pairs that this makes enter the lists of their rules.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + word_end] for c in characters], np.int64)
        self.rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {a << SHIFT | b: rank for rank, (a, b, _) in reversed(list(enumerate(self.rules)))}
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()], np.int64)

    def places(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """Rank of each active rule to the places of its pair."""
        pairs = symbols[:-1] << SHIFT | symbols[1:]
        nearest = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[nearest] == pairs)
        ranks = self.pair_ranks[nearest[at]]
        order = np.argsort(ranks, kind="stable")
        active, counts = np.unique(ranks, return_counts=True)
        return dict(zip(active.tolist(), map(np.ndarray.tolist, np.split(at[order], np.cumsum(counts))), strict=False))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers.  No word may be empty."""
        if not words:
            return []
        gaps = np.cumsum([len(word) + 1 for word in words]) - 1
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        symbols = self.inner[data]
        symbols[gaps - 1] = self.final[data[gaps - 1]]
        symbols[gaps] = GAP

        places, ranks = self.places(symbols), self.ranks
        symbols = symbols.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.rules[rank]
            waiting = sorted(places.pop(rank))
            for done, at in enumerate(waiting, 1):
                taken = after[at]
                if symbols[at] != left or symbols[taken] != right:
                    continue  # another merge was here first
                beyond, ahead = after[taken], before[at]
                symbols[at], symbols[taken] = merged, GONE
                after[at], before[beyond] = beyond, at
                sooner = False
                for place, pair in ((ahead, symbols[ahead] << SHIFT | merged), (at, merged << SHIFT | symbols[beyond])):
                    new = ranks.get(pair)
                    if new is None:
                        continue
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heappush(active, new)
                    sooner |= new < rank
                if sooner and done < len(waiting):  # the new pair comes before the places left
                    places[rank] = waiting[done:]
                    heappush(active, rank)
                    break
        left = np.array(symbols, np.int64)
        left = left[left != GONE]
        ends = np.flatnonzero(left == GAP)
        ids = memoryview(left.astype("<u4").tobytes())
        return [bytes(ids[4 * a : 4 * b]) for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)]


class WordTokenizer:
    """A tokenizer file's rules, with the ids of words kept for reuse."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, self.library = rules["model"], Tokenizer.from_file(path)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.index = PairIndex(model["vocab"], merges, model["end_of_word_suffix"])
        self.pattern = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.names = [token["content"] for token in rules["added_tokens"]]
        self.special = {b"": b""} | {NAMED + token["content"].encode(): np.array([token["id"]], "<u4").tobytes() for token in rules["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, self.names)) or r"(?!)")
        self.bytes_of = {ord(c): b for b, c in enumerate(byte_characters())}
        self.known: dict[bytes, bytes] = {}

    def words(self, text: str) -> bytes:
        """The words of a text without special tokens, in normal form, as UTF-8 with a space between two."""
        lower = text.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) < LATIN_END):  # one word, in normal form already
            return lower.encode()
        if text.isascii():
            return " ".join(self.pattern.findall(lower)).encode()
        parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return b" ".join([part.translate(self.bytes_of).encode("latin-1") for part, _ in parts])

    def parts(self, chunk: str) -> bytes:
        """The words and special tokens of a chunk, in order, with a space between two."""
        found, start = [], 0
        for special in self.cut.finditer(chunk):
            found += [self.words(chunk[start : special.start()]), NAMED + special.group().encode()]
            start = special.end()
        return b" ".join([*found, self.words(chunk[start:])])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers.

        A space never lies inside a word or a special token, so the chunks between
        spaces are taken apart on their own, and each distinct one once.  The ids
        of words are kept for later texts, those used last the longest.
        """
        apart = self.parts if any(special in text for text in texts for special in self.names) else self.words
        chunks = {chunk: apart(chunk) for chunk in {c for text in texts for c in text.split(" ")}}
        distinct = {word for words in chunks.values() for word in words.split(b" ")} - self.special.keys()
        ids = {word: self.known.pop(word, None) for word in distinct}
        new = [word for word, found in ids.items() if found is None]
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            ids.update(zip(some, self.index.encode(some), strict=True))
        self.known |= ids
        for word in list(islice(self.known, max(0, len(self.known) - KEPT_WORDS))):
            del self.known[word]
        ids |= self.special
        for chunk, words in chunks.items():
            chunks[chunk] = b"".join(map(ids.__getitem__, words.split(b" ")))
        return [b"".join(map(chunks.__getitem__, text.split(" "))) for text in texts]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@lru_cache(maxsize=2)
def token_table(path: str) -> pa.Array:
    """Each token as text with a space behind it, by id."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    names = {**rules["model"]["vocab"], **{token["content"]: token["id"] for token in rules["added_tokens"]}}
    return pa.array([f"{name} ".encode() for name in sorted(names, key=names.get)], pa.large_binary())


def encode_words(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids``, packed as little-endian
    32-bit integers (``numpy.frombuffer(ids, "<u4")``).

    A text that names a special token gets that token's id there.  A null or empty
    text, or one of white space alone, has no ids.  Repeated rows give repeated
    results, a null ``doc_id`` stays null, an empty table gives no rows and other
    columns are ignored.
    """
    path = word_file(tokenizer)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.decode("utf-8", "replace") for text in batch["text"].to_pylist()]
        ids = pa.array(word_tokenizer(path).encode_all(texts), pa.binary())
        return pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), encode, "doc_id bigint, ids binary", TEXTS_AT_ONCE)


def decode_words(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds ``decoded``: the tokens that each row's ``ids`` stand for, word ends and
    special tokens included, with one space between two tokens."""
    path = word_file(tokenizer)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["ids"].to_pylist()
        tokens = token_table(path).take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        _, ends, data = tokens.buffers()  # all tokens of the batch, a space behind each
        ends = np.frombuffer(ends, "<i8")[np.cumsum([0, *(len(row) // 4 for row in ids)])].tolist()
        data = memoryview(data or b"")
        texts = [str(data[start : end - 1], "utf-8") if end > start else "" for start, end in zip(ends, ends[1:])]
        return batch.append_column("decoded", pa.array(texts, pa.string()))

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids binary, decoded string", TEXTS_AT_ONCE)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, with digests to compare runs and libraries by:
    ``n_tokens``, ``ids_sha256`` (of the packed ids) and ``decoded_sha256``."""
    return decode_words(encode_words(table(spark, data_dir, "documents"))).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
