"""Readers for the input tables and small filesystem helpers.

Observations arrive as text exactly as the feed wrote it, so every reader
yields strings for the measures; typing is the cleaning step's job.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodscope.operators.clean import MissingColumnsError
from floodscope.schema import OBSERVATION_REQUIRED
from floodscope.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; none for an empty file."""
    jvm = spark.sparkContext._jvm
    fs, p = hadoop_fs(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream = fs.open(p)
    try:
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


def scan_observations_csv(spark: SparkSession, path: str, required: Iterable[str] = OBSERVATION_REQUIRED) -> DataFrame:
    """Read a feed CSV file, or all CSV files below a folder, every column as text.

    Each file's own header says what its columns are, so files may order them
    differently; only the headers pass through the driver.  Files of one header are
    read together.  A column that some files lack is null there, but every file
    must have the ``required`` ones.  Malformed lines stay, with null fields.
    Without any file this raises FileNotFoundError.
    """
    files = data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no feed file at {path}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: csv_header(spark, file), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header or len(set(headers)) == 1:  # an empty file holds no lines to lose
            groups.setdefault(header, []).append(file)
    missing = sorted({name for header in groups for name in required if name not in header})
    if missing:
        raise MissingColumnsError(missing, "feed file")
    parts = []
    for header, members in groups.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        lines = spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "PERMISSIVE").csv(members)
        first = {name: i for i, name in reversed(list(enumerate(header)))}
        parts.append(lines.select(*(F.col(f"c{i}").alias(name) for name, i in first.items())))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observations from a Parquet table or a CSV file/folder (by extension)."""
    if path.rstrip("/").lower().endswith(".csv"):
        return scan_observations_csv(spark, path)
    return spark.read.parquet(path)


def centroid_lookup(centroids: DataFrame, prefix: str = "") -> DataFrame:
    """The centroid dimension as (province, lon, lat), optionally renamed."""
    return centroids.select(
        "province",
        F.col("lon").cast("double").alias(f"{prefix}lon"),
        F.col("lat").cast("double").alias(f"{prefix}lat"),
    )


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that owns ``path`` (works for any URI scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or all files below that folder whose names don't start
    with ``_`` or ``.``, sorted; none when the path doesn't exist."""
    fs, p = hadoop_fs(spark, path)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName()[0] not in "_.":
                found.append(file.toString())
    return sorted(found)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def move_path(spark: SparkSession, src: str, dst: str, replace: bool = True) -> None:
    """Rename ``src`` to ``dst`` on the same filesystem, replacing ``dst``."""
    jvm = spark.sparkContext._jvm
    fs, s = hadoop_fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    if replace and fs.exists(d):
        fs.delete(d, False)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this process created in the same run."""
    fs, p = hadoop_fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)
