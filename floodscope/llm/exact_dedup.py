"""Exact de-duplication by distributed radix partitioning on successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import ASCII_SPACE, stored, table

FIRST_BYTES = 64
WIDENING = 16


def normalised(text: Column) -> Column:
    """UTF-8 bytes of a text with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), ASCII_SPACE, " ").cast("binary")


def _split(rows: DataFrame, digit: list[str]) -> DataFrame:
    """Split groups by ``digit``: each row gets its new group's size and first row.

    Counting combines equal rows before the shuffle, and Spark can divide a
    large group in the join back, so a group of copies may be of any size.
    """
    groups = rows.groupBy(*digit).agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    return rows.join(groups.where("size > 1"), digit, "left")


def exact_copies(docs: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Group documents whose texts are identical but for the length of white-space runs.

    Texts are first split by length and their first bytes, then, while a group
    has several members and bytes left, by the bytes that follow, in ever wider
    steps.  Groups of one leave at once; no digest decides.

    Returns one row per document: ``document`` (its other columns), ``keep_id``
    (smallest ``doc_id`` of its group), ``group_size``, ``kept`` (true for one
    row of each group), ``text_sha256`` of the normalised text and ``text``,
    null for most rows unless ``keep_texts`` is set.

    Null texts count as empty, null ids come after all others, and of repeated
    rows with one id only the first is kept.  Other columns may have any names.
    ``docs`` must be a stored table, so that reading it twice gives the same rows.
    """
    place = F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")
    )
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    rows = docs.select(others.alias("document"), "text", place.alias("place"), normalised(F.col("text")).alias("bytes"))
    rows = rows.withColumns(
        {"length": F.octet_length("bytes"), "digit": F.substring("bytes", 1, FIRST_BYTES), "text_sha256": F.sha2("bytes", 256)}
    ).drop("bytes")
    split, used, width, levels = _split(rows, ["length", "digit"]), FIRST_BYTES, FIRST_BYTES, []
    while True:
        split = split.drop("digit").withColumn("open", F.col("size").isNotNull() & (F.col("length") > used))
        if not keep_texts:
            split = split.withColumn("text", F.when(F.col("open"), F.col("text")))
        level = stored(split, "radix_level")
        levels.append(level.where("not open"))
        opened = level.where("open")
        if opened.isEmpty():
            break
        width *= WIDENING
        digit = F.substring(normalised(F.col("text")), used + 1, width)
        opened = opened.withColumns({"group": F.col("first"), "digit": digit}).drop("size", "first", "open")
        split = _split(opened, ["group", "digit"]).drop("group")
        used += width
    first = F.coalesce("first", "place")
    return reduce(DataFrame.unionByName, levels).select(
        "document",
        "text",
        first["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (first == F.col("place")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy that stays and the size of its group."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies(docs).select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    columns = ["text" if name == "text" else F.col(f"document.`{name}`") for name in docs.columns]
    return exact_copies(docs, keep_texts=True).where("kept").select(*columns)
