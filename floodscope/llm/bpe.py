"""Byte-level BPE encoding by dynamic programming over byte prefixes, and decoding."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, table, text_bytes
from floodscope.llm.vocabulary import SPLIT_PATTERN, WordCache, forget, load_ranks, rank_file

CACHED_PAIRS = 300_000
KEPT_WORDS = 400_000
MOST_WORDS = 1_000_000


class PrefixEncoder:
    """Encodes a piece by the last token of each of its byte prefixes.

    An encoding is valid exactly when merging would leave each two neighbouring
    tokens apart.  Every prefix has one valid encoding, so its last token alone
    is worth storing: the rest follows from the shorter prefix before it.
    Appending bytes never changes what is stored, and after an edit the stored
    tokens hold again soon behind it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.latest: tuple[bytes, list[bytes]] = (b"", [])
        self.edges: dict[bytes, tuple[list, list]] = {}

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """Repeatedly merge the lowest-ranked neighbours, until ``down_to`` parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes) -> tuple[list, list]:
        """The parts that stood at the left and the right edge of ``token`` while it
        was merged, each with the rank of the merge that ended it."""
        known = self.edges.get(token)
        if known is None:
            known = ([(token, len(self.ranks))], [(token, len(self.ranks))])
            if len(token) > 1:
                halves, rank = self.merge(token, 2), self.ranks[token]
                for side, half in ((0, halves[0]), (1, halves[-1])):
                    (_, _), *inner = self.edge(half)[side]
                    known[side].extend([(half, rank), *inner])
            self.edges[token] = known
        return known

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging keeps the two tokens apart: no part at the right edge of
        ``left`` meets one at the left edge of ``right`` that it would merge with
        before either is merged inwards.  With ``left`` empty: whether merging the
        bytes of ``right`` gives that token at all."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = (
                not any(
                    (rank := self.ranks.get(a + b)) is not None and rank < a_ends and rank <= b_ends
                    for a, a_ends in self.edge(left)[1]
                    for b, b_ends in self.edge(right)[0]
                )
                if left
                else self.merge(right) == [right]
            )
        return known

    def extend(self, piece: bytes, last: list[bytes]) -> list[bytes]:
        """Add the last tokens of the prefixes of ``piece`` longer than ``len(last)``."""
        ranks, fits, known, longest = self.ranks, self.fits, self.pairs.get, self.longest
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - longest), end):
                token = piece[start:end]
                if token in ranks:
                    left = last[start - 1] if start else b""
                    fit = known((left, token))
                    if fit or fit is None and fits(left, token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
        return last

    def edit(self, piece: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``piece[start:end]`` by ``new``, encoding anew only near the edit.

        Behind the edit, once as many stored tokens in a row as the longest
        token has bytes agree with the old ones, all later ones do.
        """
        changed = piece[:start] + new + piece[end:]
        shift, fresh, agreed = len(changed) - len(piece), last[:start], 0
        while len(fresh) < len(changed) and agreed < self.longest:
            self.extend(changed[: len(fresh) + 1], fresh)
            at = len(fresh) - 1 - shift
            agreed = agreed + 1 if at >= end and last[at] == fresh[-1] else 0
        return changed, fresh + last[len(fresh) - shift :]

    def tokens(self, last: list[bytes]) -> list[int]:
        """The ids of the whole piece, read from its end."""
        ids, end = [], len(last)
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """The ids of ``piece``; what it shares with the piece before is not encoded anew."""
        rank = self.ranks.get(piece)
        if rank is not None:
            return [rank]
        before, last = self.latest
        shared, most = 0, min(len(before), len(piece))
        while shared < most and before[shared] == piece[shared]:
            shared += 1
        self.latest = piece, self.extend(piece, last[:shared])
        return self.tokens(self.latest[1])


class PrefixWordCache(WordCache):
    """A word cache over a ``PrefixEncoder``, which learns new words in sorted order."""

    def __init__(self, encoder: PrefixEncoder):
        pieces = regex.compile(SPLIT_PATTERN)
        super().__init__(lambda text: [i for piece in pieces.findall(text) for i in encoder.encode(piece.encode())], MOST_WORDS)
        self.encoder = encoder

    def ids(self, text: str) -> bytes:
        if text[1:].isalpha() and text[0] == " ":  # a single piece
            return array("I", self.encoder.encode(text.encode())).tobytes()
        return super().ids(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  In sorted order, neighbouring words share long prefixes."""
        forget(self, KEPT_WORDS)
        for word in sorted({word for text in texts for word in text.split(" ")} - self.keys()):
            self[word]
        return [self(text) for text in texts]


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> PrefixWordCache:
    return PrefixWordCache(PrefixEncoder(load_ranks(path)))


@lru_cache(maxsize=2)
def token_table(path: str) -> pa.Array:
    """The bytes of each token, by rank."""
    ranks = load_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids``, an array of integers.

    A null text counts as empty and has no ids.  Repeated rows give repeated
    results, a null ``doc_id`` stays null, other columns are ignored.
    """
    path = rank_file(ranks)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = prefix_encoder(path).encode_all([text.decode("utf-8", "replace") for text in batch["text"].to_pylist()])
        ends = np.cumsum([0, *(len(part) // 4 for part in parts)])
        ids = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

    return map_batches(docs.select("doc_id", text_bytes().alias("text")), encode, "doc_id bigint, ids array<int>")


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for."""
    path = rank_file(ranks)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = token_table(path).take(batch["ids"].flatten())
        _, ends, data = tokens.buffers()  # all tokens of the batch, one behind the other
        rows = np.cumsum([0, *batch["ids"].value_lengths().to_numpy()])
        ends = np.frombuffer(ends, "<i8")[rows].astype("<i4")
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), data])
        return batch.append_column("decoded", texts)

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids array<int>, decoded binary")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, with digests to compare runs and libraries by:
    ``n_tokens``, ``ids_sha256`` (of the decimal ids, one space between) and
    ``decoded_sha256`` (of the decoded bytes)."""
    return decode_texts(encode_texts(table(spark, data_dir, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
