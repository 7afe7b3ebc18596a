"""The snapshot history table: create when absent, append, read back.

A target is a Parquet folder, a catalog table (``namespace.table``) or a
JDBC table.  Appends never update or remove rows; a rerun doubles them and
readers resolve that (latest row per province, deduplicated runs).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from floodscope.sources.tables import path_exists

_SQL_TYPES = {
    "string": "STRING",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "struct<lon:double,lat:double>": "STRUCT<lon: DOUBLE, lat: DOUBLE>",
}


@dataclass(frozen=True)
class HistoryTarget:
    """Where snapshots are appended: exactly one of ``path``, ``table`` (with
    ``jdbc_url`` for a JDBC table).  Jobs take None for no target, and
    ``NEW_HISTORY`` for a new Parquet table in the run's own folder."""

    path: str | None = None
    table: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)

    def within(self, folder: str) -> HistoryTarget:
        """This target, or a table in ``folder`` if it names none."""
        return self if self.path or self.table else HistoryTarget(path=f"{folder}/history")


NEW_HISTORY = HistoryTarget()


def snapshot_ddl() -> str:
    return ", ".join(f"{f.name} {_SQL_TYPES[f.dataType.simpleString()]}" for f in SNAPSHOT_SCHEMA.fields)


def _jdbc_frame(df: DataFrame) -> DataFrame:
    # JDBC tables hold plain columns: the point becomes lon and lat.
    return df.select(
        *[c for c in SNAPSHOT_COLUMNS if c != "geometry"],
        F.col("geometry.lon").alias("lon"),
        F.col("geometry.lat").alias("lat"),
    )


def ensure_history(spark: SparkSession, target: HistoryTarget) -> None:
    """Create the namespace and the 14-column table when they are absent."""
    if target.path:
        if not path_exists(spark, target.path):
            spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("ignore").parquet(target.path)
        return
    if target.jdbc_url:
        # A JDBC append creates a missing table from the frame's schema.
        return
    parts = target.table.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target.table} ({snapshot_ddl()}) USING parquet")


def append_history(snapshot: DataFrame, target: HistoryTarget | None) -> int:
    """Append every snapshot row unchanged; returns the number appended.

    Nothing is opened when there is no target or the snapshot is empty.  The
    snapshot is small (one row per province), so it is written as one
    partition and commits as one unit.
    """
    if target is None:
        return 0
    rows = snapshot.select(*SNAPSHOT_COLUMNS).persist()
    try:
        n = rows.count()
        if n == 0:
            return 0
        spark = snapshot.sparkSession
        ensure_history(spark, target)
        out = rows.coalesce(1)
        if target.path:
            out.write.mode("append").parquet(target.path)
        elif target.jdbc_url:
            _jdbc_frame(out).write.mode("append").jdbc(target.jdbc_url, target.table, properties=target.jdbc_properties)
        else:
            out.write.insertInto(target.table)
        return int(n)
    finally:
        rows.unpersist()


def read_history(spark: SparkSession, target: HistoryTarget) -> DataFrame:
    """The history rows with the 14 snapshot columns."""
    if target.path:
        return spark.read.schema(SNAPSHOT_SCHEMA).parquet(target.path)
    if target.jdbc_url:
        raw = spark.read.jdbc(target.jdbc_url, target.table, properties=target.jdbc_properties)
        cols = {c.lower(): c for c in raw.columns}

        def pick(name: str):
            return F.col(cols[name.lower()])

        return raw.select(
            *[pick(c).cast(SNAPSHOT_SCHEMA[c].dataType).alias(c) for c in SNAPSHOT_COLUMNS if c != "geometry"],
            F.when(pick("lon").isNotNull() | pick("lat").isNotNull(),
                   F.struct(pick("lon").cast("double").alias("lon"), pick("lat").cast("double").alias("lat"))).alias("geometry"),
        )
    return spark.table(target.table).select(*SNAPSHOT_COLUMNS)
