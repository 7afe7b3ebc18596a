"""floodscope: flood-risk analytics on Spark.

The library turns raw hydrological readings (rainfall, water level,
temperature, humidity and a flood flag per province) into province risk
snapshots, per-reading risk scores, drill-down summaries, map-ready marker
tables and a queryable snapshot history.  Every step is a DataFrame
transformation, so Catalyst plans it and the work scales with the cluster.

Packages:

- ``functions``  column expressions: parsing, scoring, styling, keyed randomness
- ``operators``  DataFrame -> DataFrame steps: cleaning, snapshots, events,
  history, feed quality, trends, approximate statistics, models
- ``sources``    readers and writers: tables, GeoJSON, the history table
- ``plans``      whole jobs over a data folder: publish, backfill, drill-down,
  current risk and the reports
- ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
