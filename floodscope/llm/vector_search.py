"""Exact search for the highest inner products, with a KD-tree for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.llm.frames import stored, table

NEIGHBOURS = 20
SCALE = 64
SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256
EXACT_DOUBLE = 2**53


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors as whole numbers, floor(scale * x); rows with a null or non-finite part are left out."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.transform(parts, lambda x: F.floor(scale * x)).alias("parts")
    )


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf: halves at the median of the widest dimension, again and again."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        spread = np.ptp(points[rows], axis=0) if len(rows) > leaf_rows and points.shape[1] else np.zeros(1)
        if not spread.any():
            leaves += [rows[i : i + leaf_rows] for i in range(0, len(rows), leaf_rows)]
            continue
        order = rows[np.argpartition(points[rows, spread.argmax()], len(rows) // 2)]
        open_nodes += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return leaves


def search(points: pd.DataFrame, queries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The best points of one shard for each query.

    ``queries`` may bring ``kth``, a score that its result is known to reach.
    Each query visits the leaves by the highest inner product that their
    bounding boxes allow, and stops where that falls below its kth best score.
    """
    base, asked = np.stack(points["parts"]), np.stack(queries["parts"])
    largest = float(np.abs(base).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(base.shape[1], 1)
    number = np.float64 if largest < EXACT_DOUBLE else np.int64
    base, asked = base.astype(number), asked.astype(number)
    leaves = kd_leaves(base)
    low = np.array([base[rows].min(axis=0) for rows in leaves], dtype=number)
    high = np.array([base[rows].max(axis=0) for rows in leaves], dtype=number)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    ids, rows_of, own = points["vec_id"].to_numpy(), points["row"].to_numpy(), queries["row"].to_numpy()
    kth = queries["kth"].fillna(-np.inf).to_numpy(dtype=float)
    found: list[list[np.ndarray]] = [[] for _ in own]
    best = np.full((len(own), neighbours), -np.inf)
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        alive = bounds[np.arange(len(own)), leaf] >= kth
        if not alive.any():
            break
        for at in np.unique(leaf[alive]):
            who = np.flatnonzero(alive & (leaf == at))
            scores = asked[who] @ base[leaves[at]].T
            other = rows_of[leaves[at]][None, :] != own[who][:, None]
            merged = np.hstack([best[who], np.where(other, scores, -np.inf)])
            best[who] = np.partition(merged, -neighbours, axis=1)[:, -neighbours:]
            kth[who] = np.maximum(kth[who], best[who].min(axis=1))
            hit = other & (scores >= kth[who][:, None])
            for i, query in enumerate(who):
                if hit[i].any():
                    found[query].append(np.array([scores[i, hit[i]], ids[leaves[at]][hit[i]]], dtype=np.int64))
    columns = []
    for query, parts in enumerate(found):
        if parts:
            scores, candidates = np.hstack(parts)
            first = np.lexsort((candidates, -scores))[:neighbours]
            first = first[scores[first] >= kth[query]]
            columns.append(np.array([np.full(len(first), query), candidates[first], scores[first]]))
    query, candidate, score = np.hstack(columns) if columns else np.zeros((3, 0), dtype=np.int64)
    return pd.DataFrame({"query_row": own[query], "query_id": queries["vec_id"].to_numpy()[query], "vec_id": candidate, "score": score})


FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def _search_shards(points: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """Search each shard for each block of queries that comes to it."""

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search(shard, block, neighbours)

    keys = ["size", "shard", "block"]
    return points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, FOUND)


def _best(found: DataFrame, neighbours: int) -> DataFrame:
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours)


def top_matches(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """For each query row, the other rows with the highest inner products.

    ``is_query`` is an SQL condition on ``vec_id``.  Vectors are compared as
    whole numbers, floor(scale * x).  They are dealt into shards, each with a
    KD-tree.  Every block of queries first searches one shard; the kth best
    score found there spares it most of the work in all others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``.  Fewer rows give fewer matches.  Rows with a null
    id, a null vector or a null or non-finite part take no part, and only
    vectors of one length are compared.  Rows that share a ``vec_id`` count as
    different vectors.  Other columns are ignored.
    """
    whole = stored(quantised(vectors, scale).withColumn("size", F.size("parts")), "whole_vectors")
    # Two reads of one table, so that columns of points and queries stay apart.
    rows, asked = whole, whole.select(*(F.col(name).alias(name) for name in whole.columns)).where(is_query)
    shards = -(-rows.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    points = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)))

    def every(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    def at_home(block: Column, shard: Column) -> Column:
        return block % shards == shard

    first = _search_shards(
        points.withColumn("block", F.explode(F.filter(every(blocks), lambda block: at_home(block, F.col("shard"))))),
        asked.withColumns({"shard": F.col("block") % shards, "kth": F.lit(None).cast("double")}),
        neighbours,
    )
    first = stored(first, "first_matches")
    reached = first.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count(F.lit(1)) >= neighbours, F.min("score")).cast("double").alias("kth")
    )
    rest = _search_shards(
        points.withColumn("block", F.explode(F.filter(every(blocks), lambda block: ~at_home(block, F.col("shard"))))),
        asked.join(reached, "row", "left").withColumn(
            "shard", F.explode(F.filter(every(shards), lambda shard: ~at_home(F.col("block"), shard)))
        ),
        neighbours,
    )
    found = first.unionByName(rest)
    return _best(found, neighbours).select("query_id", "rank", "vec_id", "score")


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
