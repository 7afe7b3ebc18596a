"""Near-duplicate documents by SimHash fingerprints, compared on bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.components import components
from floodscope.llm.frames import map_batches, stored, table, text_bytes

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
ROWS_PER_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if set in over half of the hashes of the text's shingles."""
    tokens = text.lower().split()  # bytes: only A-Z and ASCII white space count
    count = max(len(tokens) - words + 1, min(len(tokens), 1))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = tokens[start : start + SHINGLES_AT_ONCE + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if len(tokens) >= words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``i``: bit ``i`` of all values, packed into bytes."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def within_radius(planes: Iterable[np.ndarray], radius: int, count: int) -> np.ndarray:
    """Which of ``count`` distances are at most ``radius``.

    ``planes`` yields, bit by bit, where two fingerprints differ.  Each plane is
    added to all distances at once, in binary counters that are held as planes
    too, with the carries passed on.  Adding stops when all are out of reach.
    """
    width = radius.bit_length()
    counters = None
    for number, carry in enumerate(planes):
        if counters is None:
            # Start so high that a counter overflows just beyond the radius.
            start = (1 << width) - 1 - radius
            counters = [np.full_like(carry, 255 * (start >> i & 1)) for i in range(width)]
            beyond = np.zeros_like(carry)
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        beyond |= carry
        if number % 8 == 7 and (beyond == 255).all():
            return np.zeros(count, dtype=bool)
    return np.unpackbits(~beyond, count=count, bitorder="little").astype(bool)


def links_in_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs ``left[i]``, ``right[i]`` link."""
    parts = [
        within_radius(bit_planes(left[i : i + PAIRS_AT_ONCE] ^ right[i : i + PAIRS_AT_ONCE]), radius, len(left[i : i + PAIRS_AT_ONCE]))
        for i in range(0, len(left), PAIRS_AT_ONCE)
    ]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def links_in_block(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all members of ``values`` that are connected within it.

    Each value is compared with those that no link has reached yet, so a dense
    group takes few comparisons.
    """
    links, left, planes = [], values, bit_planes(values)
    reached: list[int] = []
    while len(left):
        value = reached.pop() if reached else int(left[0])
        flips = [255 * (value >> bit & 1) for bit in range(64)]
        near = within_radius((plane ^ np.uint8(flip) for plane, flip in zip(planes, flips, strict=True)), radius, len(left))
        if near.any():
            others = left[near].tolist()
            links += [(value, other) for other in others if other != value]
            reached += [other for other in others if other != value]
            left = left[~near]
            planes = bit_planes(left)
    return links


def bands(radius: int) -> Column:
    """For each pair of ``radius + 2`` blocks of bits, the bits of ``node`` in both.

    Fingerprints with at most ``radius`` differing bits agree in two blocks.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]
    return F.array(
        *(F.struct(F.lit(i).alias("band"), F.col("node").bitwiseAND(F.lit(mask).cast("long")).alias("bits")) for i, mask in enumerate(signed))
    )


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal ``key``; the rows come sorted by it."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None:
        return
    keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
        found += links_in_block(nodes[start : start + size], radius)
    short = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        at = np.flatnonzero(short[:-step] & (keys[:-step] == keys[step:])) if step < len(keys) else np.zeros(0, dtype=int)
        near = at[links_in_pairs(nodes[at], nodes[at + step], radius)]
        found += zip(nodes[near].tolist(), nodes[near + step].tolist(), strict=True)
    a, b = zip(*found, strict=True) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _compare(rows: DataFrame, radius: int) -> DataFrame:
    """Links inside each group of rows with one ``key``."""
    return (
        rows.repartition("key").sortWithinPartitions("key", "node").select("key", "node").mapInArrow(lambda batches: _links(batches, radius), "a bigint, b bigint")
    )


def linked_fingerprints(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Components of distinct fingerprints ``node``, linked at ``radius`` or fewer bits.

    Fingerprints that agree in a band are compared.  A large band group is first
    dealt into blocks at random, which joins nearly all of what belongs
    together.  Where a group then still has several components, all members
    outside its largest one are compared with every block, so no link is lost.

    Returns ``node`` and ``component`` for nodes with a link.
    """
    banded = nodes.select("node", F.inline(bands(radius)))
    groups = banded.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / ROWS_PER_BLOCK)
    banded = stored(banded.join(groups, ["band", "bits"]).withColumn("blocks", blocks), "fingerprint_bands")
    block = F.pmod(F.xxhash64("node", "band"), F.col("blocks"))
    links = stored(_compare(banded.select("node", F.xxhash64("band", "bits", block).alias("key")), radius), "links")
    large = banded.where("blocks > 1")
    if large.isEmpty():
        return components(links)

    found = components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    large = large.join(found.join(sizes, "component"), "node", "left").select(
        "node", "band", "bits", "blocks", F.coalesce("component", "node").alias("component"), F.coalesce("members", F.lit(1)).alias("members")
    )
    large = stored(large, "large_bands")
    main = large.groupBy("band", "bits").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    large = large.join(main.where("low <> high"), ["band", "bits"])
    outside = F.col("component") != F.col("main")
    everywhere = F.when(outside, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block))
    spread = large.select("node", "band", "bits", F.explode(everywhere).alias("block"))
    more = _compare(spread.select("node", F.xxhash64("band", "bits", "block").alias("key")), radius)
    return components(links.unionByName(more))


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint documents and group those that links of near fingerprints connect.

    Returns one row per document: ``doc_id``, ``row`` (its number in ``docs``),
    ``fingerprint`` (16 hexadecimal digits), ``group_node`` (one fingerprint of
    its group, as a long) and ``component_id``, the smallest ``doc_id`` there.

    Null texts count as empty; texts without words have fingerprint zero and
    link like any other.  Null ids are passed over for ``component_id``, which is
    null only where a whole group has none.  Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = pa.array([fingerprint(text, words) for text in batch["text"].to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], nodes], names=["doc_id", "row", "node"])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text_bytes().alias("text"))
    rows = stored(map_batches(rows, run, "doc_id bigint, row bigint, node bigint"), "fingerprints")
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("smallest")), "fingerprint_nodes")
    grouped = nodes.join(linked_fingerprints(nodes.select("node"), radius), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(smallest, "component").select("node", F.col("component").alias("group_node"), "component_id")
    fingerprint_text = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return rows.join(groups, "node").select("doc_id", "row", fingerprint_text, "group_node", "component_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, four bits."""
    return near_copies(table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The smallest id stays, of repeated rows with that id the first.
    """
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.col("row")).alias("place")
    found = stored(near_copies(docs, words, radius).select("group_node", place), "near_copies")
    first = found.groupBy("group_node").agg(F.min("place").alias("first"))
    dropped = found.join(first, "group_node").where("place <> first").select("place.row")
    every = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")
    return docs.select(every, F.monotonically_increasing_id().alias("row")).join(dropped, "row", "left_anti").select("document.*")
