"""Telling rows whose key occurs once from rows whose key may repeat.

Repeats are few in most feeds, yet grouping a table by a key shuffles every row of it.
Here only a hash of each key is shuffled and counted.  The hashes that occur twice or
more are marked in a bitmap of fixed size, which is broadcast, so that all other rows
stay where they are.  Two keys may share a mark: marked rows need an exact grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_IN_MAP = 32_768
MAPS = 4_096


def repeat_maps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The marks of all keys on two or more rows: ``_map`` (number) and ``_bits``."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    mark = F.pmod("_hash", F.lit(MAPS * BITS_IN_MAP))
    marks = counts.select(F.shiftright(mark, 15).alias("_map"), (mark % BITS_IN_MAP).alias("_bit"))
    return marks.groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def split_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs on no other row, and the rest, which holds every
    repeated key with all its rows."""
    mark = F.pmod(F.xxhash64(*keys), F.lit(MAPS * BITS_IN_MAP))
    placed = df.withColumns({"_map": F.shiftright(mark, 15), "_bit": (mark % BITS_IN_MAP).cast("int")})
    known = placed.join(F.broadcast(repeat_maps(df, keys)), "_map", "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, _bit div 8 + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 AS int))")) != 0, F.lit(False))
    return known.where(~marked).select(*df.columns), known.where(marked).select(*df.columns)
