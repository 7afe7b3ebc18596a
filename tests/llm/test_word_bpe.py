"""BPE with word ends against the usual library and a plain merging loop.  All texts are made up."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floodscope.llm import word_bpe

SIGNS = ["a", "b", "é", "é", "Σ", "\x1c", "\x85", "　", "北", "1", "२", "😀", " ", "\n", "'s", "'LL", "İ", "ǅ", "\x00", " ́"]
NAMED = ["<|endoftext|>", "<|startoftext|>", "<|endoftext", "<|ENDOFTEXT|>"]
TEXTS = [
    (1, "The cat's  hat, isn't\tthe CAT'S hat."), (2, "x<|endoftext|>y <|startoftext|>"), (3, None), (4, ""), (5, " \n"), (5, " \n"),
    (None, "banana bananas bandana"), (6, "ab" * 20_000), (7, " ".join(f"word{i}" for i in range(20_000))),
]
SCHEMA = "doc_id bigint, text string, ids string, decoded string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_bpe.word_file())


def test_encodes_and_decodes_as_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "i", "d") for i, t in TEXTS], SCHEMA)
    rows = word_bpe.decode_words(word_bpe.encode_words(docs)).collect()
    found = sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in rows)
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in TEXTS]
    assert found == sorted((str(i), own, library.decode(own, skip_special_tokens=False)) for (i, _), own in zip(TEXTS, ids))
    assert word_bpe.encode_words(docs.where("false")).collect() == []


def test_odd_characters(library):
    draw = random.Random(3)
    texts = ["".join(draw.choices(SIGNS + NAMED, k=draw.randint(0, 25))) for _ in range(3000)]
    found = word_bpe.word_tokenizer(word_bpe.word_file()).encode_all(texts)
    for text, ids, expected in zip(texts, found, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text)


def merged_plainly(word, merges):
    parts = [*word[:-1], word[-1] + "$"]
    while True:
        ranked = [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        if not ranked:
            return parts
        _, at = min(ranked)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


@settings(max_examples=200)
@given(st.lists(st.text("abc", min_size=1, max_size=14), min_size=1, max_size=8), st.randoms(use_true_random=False))
def test_any_order_of_merges(words, draw):
    """A merge may bring a pair of lower rank than its own, which then goes first."""
    known, merges = ["a", "b", "c", "a$", "b$", "c$"], []
    for _ in range(25):
        pair = draw.choice([k for k in known if "$" not in k]), draw.choice(known)
        if pair not in merges:
            merges.append(pair)
            known.append("".join(pair))
    draw.shuffle(merges)
    names = dict.fromkeys([*word_bpe.byte_characters(), *(c + "$" for c in word_bpe.byte_characters()), *known])
    vocabulary = {name: i for i, name in enumerate(names)}
    found = word_bpe.PairIndex(vocabulary, merges, "$").encode([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[vocabulary[p] for p in merged_plainly(w, merges)] for w in words]


def test_words_are_encoded_once_for_many_batches(monkeypatch):
    """Words met in earlier texts are not merged again, also beside other signs; a full store forgets but stays right."""
    tokenizer = word_bpe.WordTokenizer(word_bpe.word_file())
    merged, encode = [], tokenizer.index.encode
    monkeypatch.setattr(tokenizer.index, "encode", lambda words: merged.extend(words) or encode(words))
    first = tokenizer.encode_all(["river level", "level, rain"])
    assert tokenizer.encode_all(["River! level", "level, rain"])[1] == first[1]
    assert sorted(merged) == [b"!", b",", b"level", b"rain", b"river"]
    monkeypatch.setattr(word_bpe, "KEPT_WORDS", 4)
    for _ in range(3):
        assert tokenizer.encode_all(["river level", "level, rain"]) == first
    assert len(tokenizer.known) <= 5 + len(tokenizer.special)


def test_words_used_last_stay_in_a_store_of_fixed_size(monkeypatch):
    """The store never outgrows its size, whatever a batch brings, and keeps what was used last."""
    monkeypatch.setattr(word_bpe, "KEPT_WORDS", 3)
    tokenizer = word_bpe.WordTokenizer(word_bpe.word_file())
    for text in ("river", "level", "rain", "river", "tide"):
        tokenizer.encode_all([text])
    assert list(tokenizer.known) == [b"rain", b"river", b"tide"]
    tokenizer.encode_all(["one two three four five six"])
    assert len(tokenizer.known) == 3
