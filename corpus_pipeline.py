"""From raw documents to training sequences, one stored table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodscope.llm.exact_dedup import without_copies
from floodscope.llm.frames import stored, table
from floodscope.llm.packing import pack_documents
from floodscope.llm.simhash import without_near_copies
from floodscope.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, learnt from ``labels``, accepts."""
    return without_toxic(docs, table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents with the same text."""
    return without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents with near fingerprints."""
    return without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each token of what is left goes in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
