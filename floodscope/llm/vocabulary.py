"""Byte-level BPE vocabularies: rank files, the split pattern and cached encoding."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

# Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space that another white-space character or the end follows.
OPEN_SPACE = re.compile(r" (?!\S)")

CACHED_WORDS = 400_000


def rank_file(path: str | None = None) -> str:
    """The rank file to use: ``path``, or the standard one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank; each line of the file holds a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def forget(known: dict, most: int) -> None:
    """Drop the half that was learnt first from a dict of more than ``most`` entries.

    Frequent entries are soon learnt again, so that a full cache stays useful.
    """
    if len(known) > most:
        for key in list(islice(known, len(known) // 2)):
            del known[key]


class WordCache(dict):
    """Ids of space-led words, as 32-bit integers, each encoded once.

    A piece of the split pattern never runs across a space that a visible
    character follows, so a text can be cut there and each part encoded alone.
    Texts with other runs of spaces are encoded whole.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = CACHED_WORDS):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.ids(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        if OPEN_SPACE.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> WordCache:
    """The vocabulary's usual encoder, without special tokens."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}
    )
    return WordCache(encoding.encode_ordinary)
