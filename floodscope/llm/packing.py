"""Packing documents into fixed-length token sequences, best fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, stored, table, text_bytes
from floodscope.llm.vocabulary import fast_encoder, rank_file

WINDOW = 2048
END_ID = 1
PIECES_PER_GROUP = 8192

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree.

    Leaf ``c`` counts the open windows with ``c`` free places; an inner node
    sums its leaves.  The tightest window that takes a piece is the first
    counted leaf at or above the piece's length.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest fit, if any fits."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece; ``lengths`` must not increase."""
    windows, offsets, opened, free = [], [], 0, OpenWindows(window)
    for length in lengths:
        found = free.take(length)
        if found is None:
            capacity, number = window, opened
            opened += 1
        else:
            capacity, number = found
        windows.append(number)
        offsets.append(window - capacity)
        if capacity > length:
            free.add(capacity - length, number)
    return windows, offsets


def cut_documents(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID, ranks: str | None = None) -> DataFrame:
    """Tokenise each document, add the end id and cut full windows off its front."""
    path = rank_file(ranks)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = fast_encoder(path), []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = memoryview(encode(text.decode("utf-8", "replace")) + end)
            total = len(ids) // 4
            for start in range(0, total, window):
                piece = ids[4 * start : 4 * (start + window)]
                rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID, ranks: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    Documents are cut into full windows and a shorter rest.  Groups of about
    ``PIECES_PER_GROUP`` pieces are then packed side by side: longest piece
    first, each into the open window it fills best.  A group wastes at most a
    few windows, so padding stays small at every table size.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence.

    A null or empty text is a document of one token, the end id.  Repeated rows
    are packed once each; a null ``doc_id`` stays null.  Other columns are
    ignored.  An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, window, end_id, ranks), "token_pieces")
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        group = list(batches)
        if not group:
            return
        rows = pd.concat(group).sort_values(
            ["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable"
        )
        windows, offsets = best_fit(rows["length"].tolist(), window)
        first = TaskContext.get().partitionId() << 32
        yield rows.assign(sequence_id=[first + number for number in windows], offset=offsets)

    return pieces.repartition(groups, F.xxhash64("doc_id", "start", "ids_crc32")).mapInPandas(
        pack, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens over the whole ``documents`` table."""
    return pack_documents(table(spark, data_dir, "documents"))
