"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodscope.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has ``a`` and ``b``.  In each round a node takes the smallest
    component among its neighbours, and then that component's own, so long
    chains shrink fast.  Minimums combine before the shuffle, and every round is
    a stored table.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(found, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        nearest = near.unionByName(found).groupBy("node").agg(F.min("component").alias("component"))
        nearest = stored(nearest, "components")
        own = nearest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = nearest.join(own, "component").select("node", F.col("further").alias("component"))
        jumped = stored(jumped, "components")
        if jumped.join(found, ["node", "component"], "left_anti").isEmpty():
            return jumped
        found = jumped
