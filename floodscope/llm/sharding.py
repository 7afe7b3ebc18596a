"""Sharding documents under a byte limit by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import stored, table

SHARD_BYTES = 64 << 20
SMALL_SHARD_BYTES = 1 << 20
HASH_BITS = 128
BITS_PER_STEP = 8


def _prefix(bits: str, depth: Column) -> Column:
    return F.left(F.col(bits), depth)


def _bits(value: Column) -> Column:
    """The 64 bits of a long as text, most significant first."""
    return F.lpad(F.bin(value), 64, "0")


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shortest hash prefixes whose documents fit ``limit`` bytes together.

    ``rows`` has ``bits`` (HASH_BITS characters 0 and 1) and ``n_bytes``.
    Buckets are summed for some bits at a time; only those still too large then
    are looked at with more bits.  Returns ``shard`` (the prefix), ``depth`` and
    ``shard_bytes``.
    """
    levels, oversized = [], None
    for depth in range(0, HASH_BITS, BITS_PER_STEP):
        last = depth + BITS_PER_STEP
        inside = rows.withColumn("parent", _prefix("bits", F.lit(depth)))
        if oversized is not None:
            inside = inside.join(oversized, "parent", "left_semi")
        finest = inside.groupBy(_prefix("bits", F.lit(last)).alias("bits")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("members")
        )
        buckets = (
            finest.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last))))
            .groupBy(_prefix("bits", F.col("depth")).alias("shard"), "depth")
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("members").alias("members"))
            .withColumn("whole", (F.col("shard_bytes") <= limit) | (F.col("members") == 1) | (F.col("depth") == HASH_BITS))
        )
        buckets = stored(buckets, "shard_buckets")
        parents = buckets.where("not whole").select(F.col("shard").alias("parent"))
        wanted = buckets.where("whole").withColumn("parent", F.expr("left(shard, depth - 1)"))
        levels.append(wanted.where("depth > 0").join(parents, "parent", "left_semi"))
        levels.append(wanted.where("depth = 0"))
        oversized = parents.where(F.length("parent") == last)
        if oversized.isEmpty():
            break
    return reduce(DataFrame.unionByName, levels).select("shard", "depth", "shard_bytes")


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Assign each document to a shard of at most ``limit`` text bytes.

    Shards are the buckets of an extendible hash directory: the documents whose
    hashed ``doc_id`` starts with the same bits.  A bucket over the limit is
    split on its next bit, all others stay as they are.  The bits go on with a
    hash of the row number, so rows that share an id can be split as well.

    Returns ``doc_id``, ``row`` (its number in ``docs``), ``n_bytes``, ``shard``
    (the bits, empty for a single shard), ``depth`` and ``shard_bytes``.  Only a
    document that is larger than the limit exceeds it, alone in its shard.
    Null texts have no bytes, null ids are hashed like any other value, and an
    empty table gives no rows.
    """
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("n_bytes"),
    )
    rows = stored(rows, "document_sizes").withColumn(
        "bits", F.concat(_bits(F.xxhash64("doc_id")), _bits(F.xxhash64("row", "doc_id")))
    )
    shards = stored(directory(rows, limit), "shards")
    depths = [r["depth"] for r in shards.select("depth").distinct().collect()]  # at most the number of bits
    candidates = F.array(*(_prefix("bits", F.lit(depth)) for depth in sorted(depths)))
    placed = rows.withColumn("shard", F.explode(candidates)).join(shards, "shard")
    return placed.select("doc_id", "row", "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs``, a stored table, in one folder per shard, named by its bits."""
    shards = shard_documents(docs, limit).select(F.col("row").alias("_row"), F.concat(F.lit("b"), "shard").alias("shard"))
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).join(shards, "_row").drop("_row")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, at most 1 MB of text each.

    Shards of this size can be drawn in random order and shuffled in memory.
    """
    return shard_documents(table(spark, data_dir, "documents"), SMALL_SHARD_BYTES)
